"""Ingest jobs: build, batch, merge and convert the document table.

Every job takes the extractor as a parameter (``pdftotext_extractor()`` for
real PDFs) and writes its result before returning it read back, so that
extraction -- a side effect in a lazy plan -- runs once per row and never
again when the caller runs further actions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import extract as X
from casebook.operators import ingest as I
from casebook.operators import profiling as P
from casebook.operators.quality import MANIFEST_KEY
from casebook.session import run_dir
from casebook.sources import files as io
from casebook.sources import loads
from casebook.sources.tables import DOCUMENT_SCHEMA, UNTYPED_DOCUMENT_SCHEMA

RAW_FOLDER = "file:/archive/raw_pdfs/"
LOCAL_PREFIX = "/home/ingest/raw_pdfs/"
ARCHIVE_PREFIX = "/corpus/raw_pdfs/"


def ingest_documents(
    spark: SparkSession,
    manifest: DataFrame,
    files: DataFrame,
    extractor: X.Extractor,
    target: str | None = None,
    raw_folder: str = RAW_FOLDER,
    local_prefix: str = LOCAL_PREFIX,
    archive_prefix: str = ARCHIVE_PREFIX,
    read_files: I.ReadFiles | None = None,
) -> DataFrame:
    """Build the document table, write it as the newest Parquet copy at ``target`` and return it read back."""
    out = target or run_dir(spark, "documents")
    staging = run_dir(spark, "extracted")
    docs = I.build_documents(manifest, files, extractor, raw_folder, local_prefix, archive_prefix, staging, read_files=read_files)
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(io.parquet_sink(docs, out))


def ingest_folder(spark: SparkSession, manifest: DataFrame, folder: str, extractor: X.Extractor, target: str | None = None) -> DataFrame:
    """:func:`ingest_documents` for the PDF files of a real folder; only files that the manifest lists are opened."""
    listing = io.raw_file_scan(spark, folder)
    return ingest_documents(spark, manifest, listing, extractor, target, raw_folder=folder, read_files=lambda paths: io.raw_files_at(spark, paths))


def pending_rows(manifest: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct manifest rows with ``_copies``: how many of them the stored table does not hold yet."""
    done = I.counted(stored).select(*[F.col(c).alias(f"_{c}") for c in MANIFEST_KEY], F.col("_copies").alias("_done"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MANIFEST_KEY]
    left = F.col("_copies") - F.coalesce("_done", F.lit(0))
    return I.counted(manifest).join(done, same, "left").select(*MANIFEST_KEY, left.alias("_copies")).where(F.col("_copies") > 0)


def incremental_ingest(
    spark: SparkSession,
    manifest: DataFrame,
    files: DataFrame,
    extractor: X.Extractor,
    table_root: str,
    batch_files: int = I.BATCH_FILES,
    stop_after: int | None = None,
    raw_folder: str = RAW_FOLDER,
    local_prefix: str = LOCAL_PREFIX,
    archive_prefix: str = ARCHIVE_PREFIX,
    read_files: I.ReadFiles | None = None,
) -> DataFrame:
    """Ingest the manifest into ``table_root`` in batches of about ``batch_files`` file names, resuming after any stop.

    Each batch is a load of its own, which counts once all of it is written.  The
    stored rows themselves record which manifest rows are done, so a rerun takes up exactly the others, also when the
    manifest has grown or the batch size has changed.  All rows of a file are in one
    batch, so a run extracts it once.  ``stop_after`` ends the run after that many batches (to stop a
    long ingest on purpose).  Returns every stored row.

    ``read_files`` reads the files of a real folder at a batch's exact paths, such as
    ``sources.files.raw_files_at``; without it they are rows of ``files``.
    """
    stored = lambda: loads.read_all(spark, table_root, DOCUMENT_SCHEMA).drop("load")
    pending = pending_rows(manifest, stored())
    batches = -(-pending.select("file_id").distinct().count() // batch_files)
    if not batches:
        return stored()
    listing = I.present_files(files, raw_folder).select("file_name", F.col("path").alias("_path"))
    batch = F.pmod(F.xxhash64("file_id"), F.lit(batches)).cast("int")
    todo = f"{table_root}/_staging/pending-{uuid.uuid4().hex}"
    extract = lambda found: X.gate(X.extract_text(I.folder_files(found, raw_folder), extractor))
    # Sorted by batch, so that each batch reads only its own row groups.
    named = pending.withColumns({"_batch": batch, "file_name": F.concat("file_id", F.lit(".pdf"))}).join(listing, "file_name", "left")
    named.drop("file_name").orderBy("_batch").write.parquet(todo)
    for i in range(batches if stop_after is None else min(batches, stop_after)):
        rows = spark.read.parquet(todo).where(F.col("_batch") == i)
        paths = [r[0] for r in rows.where(F.col("_path").isNotNull()).select("_path").distinct().orderBy("_path").collect()]  # a batch's files
        staging = f"{table_root}/_staging/extracted-{uuid.uuid4().hex}"
        if paths:
            loads.append(extract(read_files(paths) if read_files else I.files_at(files, paths)), staging)
        gated = loads.read_newest(spark, staging, X.GATED_SCHEMA)
        loads.append(I.assemble(rows.drop("_batch", "_path"), gated, local_prefix, archive_prefix), table_root)
    return stored()


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of the document table at ``root``: for each file name those of the newest load that holds it."""
    return loads.read_by_key(spark, root, DOCUMENT_SCHEMA, "file_name")


def upsert_documents(spark: SparkSession, root: str, fresh: DataFrame) -> DataFrame:
    """Merge freshly ingested rows into the document table at ``root``, keyed by exact file name; returns its current rows.

    The fresh rows are stored as a load of their own and take the place of all earlier rows of
    their files.  Stored rows are not written again, and a merge that fails leaves the table as it was.
    """
    loads.append(fresh.select(*DOCUMENT_SCHEMA.fieldNames()), root)
    return stored_documents(spark, root)


def convert_documents_csv(
    spark: SparkSession,
    docs: DataFrame,
    csv_dir: str,
    parquet_dir: str,
    reports_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the extractor's multi-line CSV, read it back and store it as the newest Parquet copy.

    The CSV is one headed dataset written as parts, each with the header, so
    that writing and reading stay parallel (a multi-line CSV file cannot be
    split, so each part is read by one task).  ``single_file`` funnels it into
    one file, as a single hand-over file for small tables.
    The load checks (row count, 20-row preview, schema) are written to
    ``reports_dir`` when given.
    """
    as_text = docs.select(*[F.col(f.name).cast("string").alias(f.name) for f in UNTYPED_DOCUMENT_SCHEMA.fields])
    if single_file:
        io.single_csv_sink(as_text, csv_dir)
    else:
        io.documents_csv_sink(as_text, csv_dir)
    loaded = io.documents_csv_scan(spark, csv_dir)
    stored = spark.read.schema(UNTYPED_DOCUMENT_SCHEMA).parquet(io.parquet_sink(loaded, parquet_dir))
    if reports_dir is not None:
        checks = {
            "document_count": P.document_count(stored),
            "etl_preview": P.etl_preview(stored),
            "schema_report": P.schema_report(spark, stored),
        }
        io.write_tables(checks, reports_dir)
    return stored


def convert_documents_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the stored document table through the extractor's CSV into a fresh Parquet copy."""
    from casebook.sources.tables import read_documents

    base = run_dir(spark, "convert_documents_csv")
    return convert_documents_csv(
        spark, read_documents(spark, tables_dir), f"{base}/csv", f"{base}/parquet", reports_dir=f"{base}/reports"
    )
