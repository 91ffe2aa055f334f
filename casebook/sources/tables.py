"""Readers for the corpus tables stored as Parquet below one folder.

Every table is read lazily with ``spark.read.parquet`` so that Catalyst prunes
columns and pushes filters into the scan; callers select what they need.
Small rule tables (roles, redaction terms, entity dictionary, chosen pairs)
are configuration: :func:`collect_rules` brings them to the driver only after
checking that they are within a stated bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

DOCUMENT_COLUMNS = [
    "dataset_id",
    "file_id",
    "file_name",
    "local_raw_path",
    "hdfs_raw_path",
    "document_category",
    "extraction_method",
    "ocr_needed",
    "extraction_success",
    "text_length_chars",
    "text_preview",
    "extracted_text",
]

# The typed document table built by ingest.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("file_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("local_raw_path", T.StringType()),
        T.StructField("hdfs_raw_path", T.StringType()),
        T.StructField("document_category", T.StringType()),
        T.StructField("extraction_method", T.StringType()),
        T.StructField("ocr_needed", T.IntegerType()),
        T.StructField("extraction_success", T.IntegerType()),
        T.StructField("text_length_chars", T.IntegerType()),
        T.StructField("text_preview", T.StringType()),
        T.StructField("extracted_text", T.StringType()),
    ]
)

# The same table as the extractor's CSV hands it over: every column text.
UNTYPED_DOCUMENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in DOCUMENT_COLUMNS])

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("file_id", T.StringType()),
        T.StructField("document_category", T.StringType()),
    ]
)

# Rule tables are fixed-size configuration; refuse anything far larger.
MAX_RULE_ROWS = 10_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one stored table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_documents(spark: SparkSession, tables_dir: str, name: str = "extracted_docs") -> DataFrame:
    """The stored document table (typed or all-string)."""
    return read_table(spark, tables_dir, name)


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest with the fixed three-string schema."""
    df = read_table(spark, tables_dir, "manifest")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in MANIFEST_SCHEMA.fields])


def read_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored binary file listing ``path, modification_time, length, content``."""
    return read_table(spark, tables_dir, "raw_files")


def read_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_replies")


def collect_rules(df: DataFrame, what: str, max_rows: int = MAX_RULE_ROWS) -> list[Row]:
    """Bring a small configuration table to the driver, with a size check."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} holds more than {max_rows} rows; it is meant to be a small rule table")
    return rows


# Rule tables already read in this process, keyed by path and file status, so
# a rule table is read again only when its files change.
_RULE_CACHE: dict[tuple, list[Row]] = {}


def _file_stamp(spark: SparkSession, path: str) -> tuple:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return (int(status.getModificationTime()), int(summary.getLength()), int(summary.getFileCount()))


def read_rules(spark: SparkSession, tables_dir: str, name: str) -> list[Row]:
    """Rows of a small rule table (size-checked), re-read only when its files change."""
    path = table_path(tables_dir, name)
    try:
        key = (path, _file_stamp(spark, path))
    except Exception:
        # Without access to the file system's status the table is simply read again.
        return collect_rules(spark.read.parquet(path), name)
    if key not in _RULE_CACHE:
        _RULE_CACHE[key] = collect_rules(spark.read.parquet(path), name)
    return _RULE_CACHE[key]


def role_rules(spark: SparkSession, tables_dir: str) -> list[tuple[int, str, str]]:
    """``(rule_order, keyword, doc_role)`` sorted by rule order."""
    rows = read_rules(spark, tables_dir, "role_rules")
    return sorted((int(r["rule_order"]), r["keyword"], r["doc_role"]) for r in rows)


def redaction_terms(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    """``(term, kind)``; kind ``glyph`` counts in the original text, ``word`` in lower-cased text."""
    rows = read_rules(spark, tables_dir, "redaction_terms")
    return sorted((r["term"], r["kind"]) for r in rows)


def entity_patterns(spark: SparkSession, tables_dir: str) -> list[tuple[str, str, str]]:
    """``(entity, pattern, kind)`` sorted by entity name."""
    rows = read_rules(spark, tables_dir, "entity_patterns")
    return sorted((r["entity"], r["pattern"], r["kind"]) for r in rows)


def entity_pairs(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    rows = read_rules(spark, tables_dir, "entity_pairs")
    return [(r["entity_a"], r["entity_b"]) for r in rows]
