"""The individual building blocks as jobs over the stored tables.

Each step applies one operator to the stored tables and returns its output,
so a step can be inspected, tested or reused on its own (the end-to-end jobs
chain the same operators).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions import rules as R
from casebook.operators import features as feat
from casebook.operators import ingest as I
from casebook.operators.quality import file_names_in_folder
from casebook.functions.text import preview
from casebook.plans import sqlparts as S
from casebook.session import run_dir
from casebook.sources import files as io
from casebook.sources import tables as tb
from casebook.sources.tables import UNTYPED_DOCUMENT_SCHEMA

RAW_FOLDER = "file:/archive/raw_pdfs/"
LOCAL_PREFIX = "/home/ingest/raw_pdfs/"
ARCHIVE_PREFIX = "/corpus/raw_pdfs/"


def manifest_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents to ingest, with the fixed three-string schema."""
    return tb.read_manifest(spark, tables_dir)


MANIFEST_SCAN_SQL = "SELECT dataset_id, file_id, document_category FROM manifest"


def raw_file_scan(spark: SparkSession, tables_dir: str, raw_folder: str = RAW_FOLDER) -> DataFrame:
    """Files lying directly in the raw folder: ``file_name, length, content``."""
    files = tb.read_raw_files(spark, tables_dir).select("path", "length", "content")
    return file_names_in_folder(files, raw_folder).select("file_name", "length", "content")


def derive_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows with their file name and both provenance paths."""
    return I.derive_paths(tb.read_manifest(spark, tables_dir), LOCAL_PREFIX, ARCHIVE_PREFIX)


DERIVE_PATHS_SQL = f"""
SELECT dataset_id, file_id, document_category, file_id || '.pdf' AS file_name,
       '{LOCAL_PREFIX}' || file_id || '.pdf' AS local_raw_path, '{ARCHIVE_PREFIX}' || file_id || '.pdf' AS hdfs_raw_path
FROM manifest
"""


def match_manifest_files(spark: SparkSession, tables_dir: str, raw_folder: str = RAW_FOLDER) -> DataFrame:
    """Every manifest row, marked with whether its non-empty file is in the folder."""
    return I.match_manifest_files(tb.read_manifest(spark, tables_dir), tb.read_raw_files(spark, tables_dir), raw_folder)


MATCH_MANIFEST_FILES_SQL = f"""
WITH files AS (SELECT DISTINCT substr(path, length('{RAW_FOLDER}') + 1) AS file_name FROM raw_files
               WHERE starts_with(path, '{RAW_FOLDER}') AND NOT contains(substr(path, length('{RAW_FOLDER}') + 1), '/')
                 AND substr(path, length('{RAW_FOLDER}') + 1) <> '' AND length > 0)
SELECT m.file_id || '.pdf' AS file_name, m.dataset_id, m.file_id, m.document_category, f.file_name IS NOT NULL AS file_found
FROM manifest m LEFT JOIN files f ON f.file_name = m.file_id || '.pdf'
"""


def cast_text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document row's stored length read as an integer."""
    docs = tb.read_documents(spark, tables_dir)
    return feat.with_length(docs.select("file_name", "text_length_chars")).select("file_name", "text_length_chars", "text_length_int")


CAST_TEXT_LENGTH_SQL = f"SELECT file_name, text_length_chars, {S.length()} AS text_length_int FROM extracted_docs"


def classify_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document row's role from the ordered keyword rules."""
    docs = tb.read_documents(spark, tables_dir).select("file_name", "document_category")
    return feat.with_role(docs, tb.role_rules(spark, tables_dir))


CLASSIFY_ROLE_SQL = f"SELECT d.file_name, d.document_category, {S.role()} AS doc_role FROM extracted_docs d"


def redaction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document row's glyph count, marker-word hits and their sum."""
    docs = tb.read_documents(spark, tables_dir).select("file_name", "extracted_text")
    counted = feat.with_redaction(docs, tb.redaction_terms(spark, tables_dir))
    return counted.select("file_name", "black_box_count", "redaction_word_hits", "redaction_signal")


def entity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document row with one 0/1 presence column per dictionary entity."""
    patterns = tb.entity_patterns(spark, tables_dir)
    docs = tb.read_documents(spark, tables_dir).select("file_name", "extracted_text")
    lowered = F.lower(F.col("extracted_text"))
    return docs.select(
        "file_name", *[R.entity_present(lowered, pattern).cast("int").alias(entity) for entity, pattern, _ in patterns]
    )


def entity_pair_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document row with one 0/1 column per chosen pair: 1 when both entities are present."""
    patterns = tb.entity_patterns(spark, tables_dir)
    known = {entity for entity, _, _ in patterns}
    pairs = [(a, b) for a, b in tb.entity_pairs(spark, tables_dir) if a in known and b in known]
    docs = tb.read_documents(spark, tables_dir).select("file_name", "extracted_text")
    flagged = feat.with_pair_flags(feat.with_entity_flags(docs, patterns), pairs)
    return flagged.select("file_name", *[F.col(f"`{a}_{b}`") for a, b in pairs])


def chart_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart columns with the redaction signal counted from each text (no override table)."""
    docs = tb.read_documents(spark, tables_dir)
    scored = feat.with_redaction_signal(
        feat.with_length(docs.select("file_name", "document_category", "text_length_chars", "extracted_text")),
        tb.redaction_terms(spark, tables_dir),
    )
    return scored.select("file_name", "document_category", "text_length_int", "redaction_signal")


CHART_DATASET_SQL = f"""
SELECT d.file_name, d.document_category, {S.length('d.text_length_chars')} AS text_length_int, {S.signal()} AS redaction_signal
FROM extracted_docs d
"""


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document table loaded from its Parquet files as stored."""
    return io.parquet_scan(spark, tb.table_path(tables_dir, "extracted_docs"))


PARQUET_SCAN_SQL = "SELECT * FROM extracted_docs"


def catalog_table_scan(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """The document table registered in the catalog over its Parquet files (no copy) and read by name."""
    path = tb.table_path(tables_dir, "extracted_docs")
    name = name or io.documents_table_name(path)
    io.register_catalog_table(spark, name, path)
    return io.catalog_table_scan(spark, name)


CATALOG_TABLE_SCAN_SQL = PARQUET_SCAN_SQL


def parquet_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The document table written as a fresh Parquet copy, read back from that copy."""
    target = out_dir or run_dir(spark, "parquet_copy")
    io.parquet_sink(tb.read_documents(spark, tables_dir), target)
    return io.parquet_scan(spark, target)


PARQUET_SINK_SQL = PARQUET_SCAN_SQL


def _documents_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = tb.read_documents(spark, tables_dir)
    return docs.select(*[F.col(f.name).cast("string").alias(f.name) for f in UNTYPED_DOCUMENT_SCHEMA.fields])


def documents_csv_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The document table written as the extractor's multi-line CSV, in parallel parts each with a header.

    Returns ``part, records``: how many document records each written part
    holds, read back with the CSV scan, so the rows of all parts add up to
    the table's rows.
    """
    target = out_dir or run_dir(spark, "documents_csv")
    io.documents_csv_sink(_documents_as_text(spark, tables_dir), target)
    read = io.documents_csv_scan(spark, target).select(F.input_file_name().alias("_file"))
    return read.groupBy("_file").agg(F.count(F.lit(1)).alias("records")).select(
        F.regexp_extract("_file", r"([^/]+)$", 1).alias("part"), "records"
    )


def documents_csv_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The document table written as the extractor's CSV and read back: every value as it was stored."""
    target = out_dir or run_dir(spark, "documents_csv")
    io.documents_csv_sink(_documents_as_text(spark, tables_dir), target)
    return io.documents_csv_scan(spark, target)


DOCUMENTS_CSV_SCAN_SQL = PARQUET_SCAN_SQL


def single_csv_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chart columns written as exactly one headed CSV part, read back from that file."""
    target = out_dir or run_dir(spark, "single_csv")
    io.single_csv_sink(chart_dataset(spark, tables_dir), target)
    schema = "file_name string, document_category string, text_length_int int, redaction_signal int"
    return io.documents_csv_scan(spark, target, schema)


SINGLE_CSV_SINK_SQL = CHART_DATASET_SQL


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document row's text lower-cased, the form that words and entities are matched in."""
    docs = tb.read_documents(spark, tables_dir).select("file_name", "extracted_text")
    return feat.with_lower_text(docs).select("file_name", "text_lower")


def text_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document row's preview rebuilt from its text: the first 300 characters, line breaks as spaces."""
    docs = tb.read_documents(spark, tables_dir)
    return docs.select("file_name", preview(F.col("extracted_text")).alias("text_preview"))


TEXT_PREVIEW_SQL = (
    "SELECT file_name, translate(substring(extracted_text, 1, 300), chr(10) || chr(13), '  ') AS text_preview "
    "FROM extracted_docs"
)


def black_box_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document row's count of redaction glyphs."""
    return redaction_counts(spark, tables_dir).select("file_name", "black_box_count")


BLACK_BOX_COUNT_SQL = """
SELECT d.file_name, COALESCE((SELECT SUM((length(d.extracted_text) - length(replace(d.extracted_text, t.term, ''))) // length(t.term))
                              FROM redaction_terms t WHERE t.kind = 'glyph'), 0) AS black_box_count
FROM extracted_docs d
"""


def redaction_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document row's count of redaction marker words in its lower-cased text."""
    return redaction_counts(spark, tables_dir).select("file_name", "redaction_word_hits")


REDACTION_WORD_HITS_SQL = """
SELECT d.file_name,
       COALESCE((SELECT SUM((length(lower(d.extracted_text)) - length(replace(lower(d.extracted_text), t.term, ''))) // length(t.term))
                 FROM redaction_terms t WHERE t.kind <> 'glyph'), 0) AS redaction_word_hits
FROM extracted_docs d
"""


def redaction_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document row's redaction signal: glyphs plus marker words, unweighted."""
    docs = tb.read_documents(spark, tables_dir).select("file_name", "extracted_text")
    scored = feat.with_redaction_signal(docs, tb.redaction_terms(spark, tables_dir))
    return scored.select("file_name", "redaction_signal")


REDACTION_SIGNAL_SQL = f"SELECT d.file_name, {S.signal()} AS redaction_signal FROM extracted_docs d"
