"""File sources and sinks: binary raw files, the extractor's CSV, Parquet, JSON Lines, catalog.

The CSV options are chosen so a write followed by a read gives back every
value exactly, including commas, doubled quotes, embedded newlines, form
feeds, outer spaces and a trailing backslash (Spark's defaults escape with a
backslash and trim values, which would split or change such records).

A sink writes a new copy below the folder that it is given and returns the
copy's own folder.  The scans read the newest complete copy, so writing again
replaces what they return, while no earlier file is touched.
"""

from __future__ import annotations

import hashlib
import re
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from casebook.functions.replies import task_schema
from casebook.sources.loads import newest_folder, next_folder
from casebook.sources.tables import UNTYPED_DOCUMENT_SCHEMA

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

SUMMARY_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("document_category", T.StringType()),
        T.StructField("summary", task_schema("summary")),
    ]
)


def raw_file_scan(spark: SparkSession, folder: str, glob: str = "*.pdf") -> DataFrame:
    """Raw files as ``path, modificationTime, length, content`` rows (Spark's binary file source)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)


def raw_files_at(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The raw files at exactly these paths; no other file is listed or opened."""
    return spark.read.format("binaryFile").load([re.sub(r"([\\*?\[\]{}])", r"\\\1", p) for p in paths])


def manifest_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """A manifest kept as headed CSV, read with the fixed three-string schema."""
    from casebook.sources.tables import MANIFEST_SCHEMA

    return spark.read.schema(MANIFEST_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def documents_csv_sink(docs: DataFrame, path: str) -> str:
    """Write a new copy of the document table as headed UTF-8 CSV with doubled quotes."""
    copy = next_folder(docs.sparkSession, path)
    docs.write.options(**CSV_WRITE_OPTIONS).csv(copy)
    return copy


def documents_csv_scan(spark: SparkSession, path: str, schema: T.StructType = UNTYPED_DOCUMENT_SCHEMA) -> DataFrame:
    """Read the newest copy of a headed CSV back; records may span lines."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(newest_folder(spark, path))


def parquet_sink(df: DataFrame, path: str) -> str:
    """Write a new Parquet copy."""
    copy = next_folder(df.sparkSession, path)
    df.write.parquet(copy)
    return copy


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest Parquet copy."""
    return spark.read.parquet(newest_folder(spark, path))


def single_csv_sink(df: DataFrame, path: str) -> str:
    """Write a new copy as exactly one headed CSV part file.

    ``repartition(1)`` keeps the upstream stage parallel and funnels only the
    final rows into the one writing task.
    """
    copy = next_folder(df.sparkSession, path)
    df.repartition(1).write.options(**CSV_WRITE_OPTIONS).csv(copy)
    return copy


def documents_table_name(path: str) -> str:
    """The catalog name of the document table stored at ``path``; each path has its own."""
    return f"casebook_documents_{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def register_catalog_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register stored Parquet as a catalog table (external, no copy) and read it by name.

    A table of that name stays as it is: it is read if it lies at ``path``, and an error otherwise.
    """
    if spark.catalog.tableExists(name):
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        held = to_path(rows[0]["data_type"]).toUri().getPath() if rows else None
        if held != to_path(path).toUri().getPath():
            raise ValueError(f"table {name} already exists at {held}")
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def catalog_table_scan(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def write_summaries_jsonl(records: DataFrame, path: str) -> str:
    """Write a new copy as JSON Lines of ``file_name, document_category, summary``; null fields are written, not dropped."""
    copy = next_folder(records.sparkSession, path)
    records.write.option("ignoreNullFields", "false").option("encoding", "UTF-8").json(copy)
    return copy


def read_summaries_jsonl(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_RECORD_SCHEMA).option("mode", "FAILFAST").json(newest_folder(spark, path))


def write_tables(tables: dict[str, DataFrame], target: str, max_parallel: int = 8) -> None:
    """Write several independent results as Parquet folders below ``target``.

    The writes are submitted from a few driver threads so that Spark runs
    these small jobs side by side instead of one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.parquet(f"{target}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        list(pool.map(write, tables.items()))
