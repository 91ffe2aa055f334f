"""Quality jobs: manifest checks before ingest and audits of the stored document table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import quality as Q
from casebook.plans import sqlparts as S
from casebook.session import run_dir
from casebook.sources import tables as tb

# Folder of the raw file listing that ingest reads.
RAW_FOLDER = "file:/archive/raw_pdfs/"


def missing_files_report(spark: SparkSession, tables_dir: str, raw_folder: str = RAW_FOLDER) -> DataFrame:
    """Manifest rows whose raw file is absent or empty: the rows ingest marks FILE_NOT_FOUND."""
    return Q.missing_files(tb.read_manifest(spark, tables_dir), tb.read_raw_files(spark, tables_dir), raw_folder)


def unlisted_files_report(spark: SparkSession, tables_dir: str, raw_folder: str = RAW_FOLDER) -> DataFrame:
    """Raw files ingest ignores: named by no manifest row, outside the folder or not PDFs by name."""
    return Q.unlisted_files(tb.read_manifest(spark, tables_dir), tb.read_raw_files(spark, tables_dir), raw_folder)


def validate_manifest(
    spark: SparkSession, tables_dir: str, raw_folder: str = RAW_FOLDER, quarantine_dir: str | None = None
) -> DataFrame:
    """Manifest rows with problems; the flagged rows are also written to a quarantine table."""
    problems = Q.manifest_problems(tb.read_manifest(spark, tables_dir), tb.read_raw_files(spark, tables_dir), raw_folder)
    target = quarantine_dir or run_dir(spark, "manifest_quarantine")
    problems.write.parquet(target)
    return spark.read.parquet(target)


def ocr_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents needing OCR, with the reason, for re-processing."""
    return Q.ocr_queue(tb.read_documents(spark, tables_dir))


def extraction_outcomes_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: succeeded, missing, unreadable and too-short documents."""
    return Q.outcomes_by_dataset(tb.read_documents(spark, tables_dir))


def document_table_checks(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rows breaking the extraction rules, counted per file and problem.

    The offending rows themselves (all columns plus ``problems``) go to a
    quarantine table; the returned counts are read from that table, so the
    document text is scanned once.
    """
    flagged = Q.document_problems(tb.read_documents(spark, tables_dir)).where(F.size("problems") > 0)
    target = quarantine_dir or run_dir(spark, "document_quarantine")
    flagged.write.parquet(target)
    return Q.document_problem_counts(spark.read.parquet(target))


def approx_distinct_files_by_dataset(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimated number of distinct files per batch (HyperLogLog++, about 1% error)."""
    docs = tb.read_documents(spark, tables_dir).select("dataset_id", "file_id")
    return docs.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("file_id", rsd).alias("distinct_files")
    )


def approx_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile length per category."""
    docs = tb.read_documents(spark, tables_dir)
    from casebook.functions.text import text_length_int

    lens = docs.select("document_category", text_length_int(docs).alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    agg = lens.groupBy("document_category").agg(F.count("len").alias("docs"), q.alias("_q"))
    return agg.select(
        "document_category",
        "docs",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


_FILES_SQL = """
files AS (SELECT substr(path, length('{folder}') + 1) AS file_name, length FROM raw_files
          WHERE starts_with(path, '{folder}') AND NOT contains(substr(path, length('{folder}') + 1), '/')
            AND substr(path, length('{folder}') + 1) <> '')
""".format(folder=RAW_FOLDER)

MISSING_FILES_REPORT_SQL = f"""
WITH {_FILES_SQL},
m AS (SELECT dataset_id, file_id, document_category, count(*) AS listed FROM manifest GROUP BY ALL)
SELECT dataset_id, file_id, document_category, listed FROM m
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.length > 0 AND f.file_name = m.file_id || '.pdf')
"""

UNLISTED_FILES_REPORT_SQL = f"""
WITH r AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name, length, modification_time,
                  starts_with(path, '{RAW_FOLDER}') AND NOT contains(substr(path, length('{RAW_FOLDER}') + 1), '/') AS inside
           FROM raw_files)
SELECT path, file_name, length, modification_time,
       CASE WHEN NOT ends_with(file_name, '.pdf') THEN 'not_pdf' WHEN NOT inside THEN 'outside' ELSE 'unlisted' END AS reason
FROM r WHERE NOT (inside AND EXISTS (SELECT 1 FROM manifest m WHERE m.file_id || '.pdf' = r.file_name))
"""

_WS_SQL = f"'{S.WHITESPACE_CLASS}'"

VALIDATE_MANIFEST_SQL = f"""
WITH {_FILES_SQL},
m AS (SELECT dataset_id, file_id, document_category, count(*) AS occurrences FROM manifest GROUP BY ALL),
c AS (SELECT m.*, count(*) OVER (PARTITION BY file_id) AS variants,
             EXISTS (SELECT 1 FROM files f WHERE f.length > 0 AND f.file_name = m.file_id || '.pdf') AS found FROM m),
p AS (
  SELECT *, 'repeated' AS problem FROM c WHERE occurrences > 1
  UNION ALL SELECT *, 'id_not_trimmed' FROM c
    WHERE regexp_matches(file_id, '^' || {_WS_SQL}) OR regexp_matches(file_id, {_WS_SQL} || '$')
  UNION ALL SELECT *, 'no_category' FROM c
    WHERE document_category IS NULL OR regexp_full_match(document_category, {_WS_SQL} || '*')
  UNION ALL SELECT *, 'file_missing' FROM c WHERE NOT found
  UNION ALL SELECT *, 'id_conflict' FROM c WHERE variants > 1)
SELECT dataset_id, file_id, document_category, problem, occurrences FROM p
"""

OCR_QUEUE_SQL = f"""
SELECT DISTINCT file_name, dataset_id, document_category,
       CASE WHEN extracted_text = 'FILE_NOT_FOUND' THEN 'missing' WHEN {S.length()} > 0 THEN 'too_short' ELSE 'unreadable' END AS reason,
       {S.length()} AS text_length_int
FROM extracted_docs WHERE ocr_needed = '1'
"""

EXTRACTION_OUTCOMES_BY_DATASET_SQL = f"""
WITH l AS (SELECT dataset_id, extraction_success, extracted_text, {S.length()} AS len FROM extracted_docs)
SELECT dataset_id, count(*) AS docs, count(*) FILTER (WHERE extraction_success = '1') AS succeeded,
       count(*) FILTER (WHERE extracted_text = 'FILE_NOT_FOUND') AS missing,
       count(*) FILTER (WHERE extracted_text = 'OCR_NEEDED' AND (len IS NULL OR len = 0)) AS unreadable,
       count(*) FILTER (WHERE extracted_text = 'OCR_NEEDED' AND len > 0) AS too_short
FROM l GROUP BY dataset_id
"""

DOCUMENT_TABLE_CHECKS_SQL = f"""
WITH l AS (SELECT *, {S.length()} AS len, extracted_text IN ('OCR_NEEDED', 'FILE_NOT_FOUND') AS sentinel FROM extracted_docs),
p AS (
  SELECT file_name, 'file_name_mismatch' AS problem FROM l WHERE file_name IS DISTINCT FROM file_id || '.pdf'
  UNION ALL SELECT file_name, 'flags_inconsistent' FROM l
    WHERE NOT COALESCE((CASE WHEN sentinel THEN ocr_needed = '1' ELSE ocr_needed = '0' END)
                       AND ((ocr_needed = '1' AND extraction_success = '0') OR (ocr_needed = '0' AND extraction_success = '1')), false)
  UNION ALL SELECT file_name, 'length_unreadable' FROM l WHERE len IS NULL
  UNION ALL SELECT file_name, 'length_mismatch' FROM l WHERE extraction_success = '1' AND len <> length(extracted_text)
  UNION ALL SELECT file_name, 'preview_mismatch' FROM l
    WHERE text_preview IS DISTINCT FROM translate(substr(extracted_text, 1, 300), chr(10) || chr(13), '  '))
SELECT file_name, problem, count(*) AS rows FROM p GROUP BY file_name, problem
"""
