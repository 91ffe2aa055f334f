"""Profiling jobs over the stored document table.

Each function takes the session and the folder holding the tables and
returns a lazy DataFrame.  ``profile_documents`` also writes the full set of
load reports; it reads the narrow metadata columns once, keeps them
persisted (they hold no text, so they stay small at any corpus size) and
derives every report from that copy.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from casebook.operators import profiling as P
from casebook.plans import sqlparts as S
from casebook.session import run_dir
from casebook.sources.files import write_tables
from casebook.sources.tables import read_documents


def document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the document table, repeats included."""
    return P.document_count(read_documents(spark, tables_dir))


DOCUMENT_COUNT_SQL = "SELECT count(*) AS doc_count FROM extracted_docs"


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the stored document table with types and nullability."""
    return P.schema_report(spark, read_documents(spark, tables_dir))


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First twenty rows by file name with extraction fields and integer length."""
    return P.sample_rows(read_documents(spark, tables_dir))


SAMPLE_ROWS_SQL = f"""
SELECT file_name, document_category, extraction_method, ocr_needed, extraction_success,
       {S.length()} AS text_length_int
FROM extracted_docs
ORDER BY file_name NULLS FIRST, document_category NULLS FIRST, extraction_method NULLS FIRST,
         ocr_needed NULLS FIRST, extraction_success NULLS FIRST, text_length_int NULLS FIRST
LIMIT 20
"""


def etl_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty converted rows by file name, as stored."""
    return P.etl_preview(read_documents(spark, tables_dir))


ETL_PREVIEW_SQL = """
SELECT file_name, document_category, extraction_method, ocr_needed, text_length_chars
FROM extracted_docs
ORDER BY file_name NULLS FIRST, document_category NULLS FIRST, extraction_method NULLS FIRST,
         ocr_needed NULLS FIRST, text_length_chars NULLS FIRST
LIMIT 20
"""


def count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.value_counts(read_documents(spark, tables_dir), "document_category")


def count_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.value_counts(read_documents(spark, tables_dir), "extraction_method")


def count_by_ocr_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.value_counts(read_documents(spark, tables_dir), "ocr_needed")


def count_by_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.value_counts(read_documents(spark, tables_dir), "extraction_success")


def _value_counts_sql(column: str) -> str:
    return f"SELECT {column}, count(*) AS count FROM extracted_docs GROUP BY {column}"


COUNT_BY_CATEGORY_SQL = _value_counts_sql("document_category")
COUNT_BY_METHOD_SQL = _value_counts_sql("extraction_method")
COUNT_BY_OCR_NEEDED_SQL = _value_counts_sql("ocr_needed")
COUNT_BY_SUCCESS_SQL = _value_counts_sql("extraction_success")


def length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.length_stats(read_documents(spark, tables_dir))


LENGTH_STATS_SQL = f"""
WITH l AS (SELECT {S.length()} AS len FROM extracted_docs)
SELECT min(len) AS min_text_length, max(len) AS max_text_length, {S.rounded_mean('len')} AS avg_text_length FROM l
"""


def category_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.category_length_stats(read_documents(spark, tables_dir))


CATEGORY_LENGTH_STATS_SQL = f"""
WITH l AS (SELECT document_category, {S.length()} AS len FROM extracted_docs)
SELECT document_category, count(*) AS doc_count, min(len) AS min_len, max(len) AS max_len,
       {S.rounded_mean('len')} AS avg_len
FROM l GROUP BY document_category
"""


def category_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.category_analysis(read_documents(spark, tables_dir))


CATEGORY_ANALYSIS_SQL = f"""
WITH l AS (SELECT document_category, {S.length()} AS len FROM extracted_docs)
SELECT document_category, count(*) AS doc_count, avg(len) AS avg_length FROM l GROUP BY document_category
"""


def longest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.longest_documents(read_documents(spark, tables_dir), 20)


def top10_longest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.longest_documents(read_documents(spark, tables_dir), 10)


def shortest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.shortest_documents(read_documents(spark, tables_dir), 20)


def _top_sql(direction: str, nulls: str, k: int) -> str:
    return f"""
SELECT file_name, document_category, {S.length()} AS text_length_int FROM extracted_docs
ORDER BY text_length_int {direction} NULLS {nulls}, file_name ASC NULLS FIRST, document_category ASC NULLS FIRST
LIMIT {k}
"""


LONGEST_DOCUMENTS_SQL = _top_sql("DESC", "LAST", 20)
TOP10_LONGEST_SQL = _top_sql("DESC", "LAST", 10)
SHORTEST_DOCUMENTS_SQL = _top_sql("ASC", "FIRST", 20)


def length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.length_histogram(read_documents(spark, tables_dir))


LENGTH_HISTOGRAM_SQL = f"""
WITH b AS (SELECT * FROM (VALUES ('0-199'), ('200-999'), ('1000-9999'), ('10000-99999'), ('100000+'), ('unknown')) v(bucket)),
l AS (SELECT {S.length()} AS len FROM extracted_docs),
t AS (SELECT CASE WHEN len IS NULL OR len < 0 THEN 'unknown' WHEN len <= 199 THEN '0-199' WHEN len <= 999 THEN '200-999'
                  WHEN len <= 9999 THEN '1000-9999' WHEN len <= 99999 THEN '10000-99999' ELSE '100000+' END AS bucket FROM l)
SELECT b.bucket, count(t.bucket) AS doc_count FROM b LEFT JOIN t ON b.bucket = t.bucket GROUP BY b.bucket
"""


def length_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters held by the longest 1, 5, 10, 20, 50 and 100 percent of documents."""
    return P.length_concentration(read_documents(spark, tables_dir))


LENGTH_CONCENTRATION_SQL = f"""
WITH k AS (SELECT len FROM (SELECT {S.length()} AS len FROM extracted_docs) WHERE len >= 0),
r AS (SELECT len, row_number() OVER (ORDER BY len DESC) AS rn FROM k),
n AS (SELECT count(*) AS n, COALESCE(sum(len), 0) AS total FROM k),
b AS (SELECT v.p, (v.p * n.n + 99) // 100 AS documents, n.total FROM (VALUES (1), (5), (10), (20), (50), (100)) v(p), n)
SELECT b.p AS top_percent, b.documents,
       COALESCE((SELECT sum(len) FROM r WHERE r.rn <= b.documents), 0) AS characters,
       CASE WHEN b.total > 0 THEN COALESCE((SELECT sum(len) FROM r WHERE r.rn <= b.documents), 0) / b.total END AS character_share,
       (SELECT min(len) FROM r WHERE r.rn <= b.documents) AS shortest_length
FROM b
"""


def profile_reports(docs: DataFrame) -> dict[str, DataFrame]:
    """All load reports over one document table, keyed by report name."""
    spark = docs.sparkSession
    return {
        "schema_report": P.schema_report(spark, docs),
        "sample_rows": P.sample_rows(docs),
        "count_by_category": P.value_counts(docs, "document_category"),
        "count_by_method": P.value_counts(docs, "extraction_method"),
        "count_by_ocr_needed": P.value_counts(docs, "ocr_needed"),
        "count_by_success": P.value_counts(docs, "extraction_success"),
        "length_stats": P.length_stats(docs),
        "longest_documents": P.longest_documents(docs),
        "shortest_documents": P.shortest_documents(docs),
        "category_length_stats": P.category_length_stats(docs),
    }


def profile_documents(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Headline load profile; the individual reports are written beside it.

    The metadata columns are read once and persisted; the text column is
    never read.  Reports go to ``reports_dir`` (a fresh run folder below the
    shared work folder by default), one Parquet table per report.
    """
    docs = read_documents(spark, tables_dir)
    narrow = docs.select(
        "file_name",
        "document_category",
        "extraction_method",
        "ocr_needed",
        "extraction_success",
        "text_length_chars",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    target = reports_dir or run_dir(spark, "profile_documents")
    reports = profile_reports(narrow)
    reports["schema_report"] = P.schema_report(spark, docs)
    reports["summary"] = P.profile_summary(narrow)
    write_tables(reports, target)
    narrow.unpersist()
    return spark.read.parquet(f"{target}/summary")


PROFILE_DOCUMENTS_SQL = f"""
WITH l AS (SELECT document_category, ocr_needed, extraction_success, {S.length()} AS len FROM extracted_docs)
SELECT count(*) AS doc_count, count(DISTINCT document_category) AS category_count,
       count(*) FILTER (WHERE ocr_needed = '1') AS ocr_needed_count,
       count(*) FILTER (WHERE extraction_success = '1') AS success_count,
       min(len) AS min_len, max(len) AS max_len, {S.rounded_mean('len')} AS avg_len
FROM l
"""

