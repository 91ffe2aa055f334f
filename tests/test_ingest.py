"""Ingest outcomes built from small hand-made files, and the commit helpers."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from casebook.plans import ingest as J
from casebook.sources import loads
from casebook.sources.tables import DOCUMENT_SCHEMA, MANIFEST_SCHEMA

FOLDER = "file:/archive/raw_pdfs/"
T0 = dt.datetime(2025, 7, 1)


CASES = {
    "unavailable": b"UNAVAILABLE",
    "failed": b"FAIL",
    "blank": b" \x0c\n\x0c \t",
    "short": b"\n" * 25 + b"x" * 199 + b"\n" * 25,
    "exact": b"y" * 200,
    "accents": "é".encode() * 150,
    "mixed": b"\x0c a\r\nb\rc\xff\x0cd\n\x0c",
    "long": b"z" * 150 + b"\r\n" + b"w" * 150,
    "with space": b"q" * 250,
    "empty": b"",
    "unlisted": b"u" * 300,
}


def test_half_written_loads_are_not_read(spark):
    root = tempfile.mkdtemp(prefix="loads-")
    assert loads.read_newest(spark, root, DOCUMENT_SCHEMA).count() == 0
    good = spark.createDataFrame([("01", "a", "a.pdf", "/l", "/h", "memo", "none", 1, 0, 0, "x", "x")], DOCUMENT_SCHEMA)
    loads.append(good, root)
    with pytest.raises(Exception):
        loads.append(good.withColumn("text_length_chars", F.raise_error("disk full").cast("int")), root)
    assert loads.complete(spark, root) == [1]
    for read in (loads.read_newest, loads.read_all, lambda *args: loads.read_by_key(*args, "file_name")):
        assert [r["file_name"] for r in read(spark, root, DOCUMENT_SCHEMA).collect()] == ["a.pdf"]
    loads.append(good.withColumn("file_name", F.lit("b.pdf")), root)
    assert loads.complete(spark, root) == [1, 3]
    assert [r["file_name"] for r in loads.read_newest(spark, root, DOCUMENT_SCHEMA).collect()] == ["b.pdf"]
    assert loads.read_all(spark, root, DOCUMENT_SCHEMA).count() == 2


def test_incremental_ingest_extracts_each_listed_file_once(spark):
    import os

    from casebook.sources import files as io

    folder, calls = tempfile.mkdtemp(prefix="raw-pdfs-"), tempfile.mkdtemp(prefix="calls-")
    for i in range(20):
        with open(os.path.join(folder, f"f[{i}] {{a}}*.pdf"), "wb") as handle:
            handle.write(f"{i:03d}".encode() * 100)

    def make():
        def noting(content: bytes) -> bytes:
            tempfile.mkstemp(prefix=content[:3].decode() + "-", dir=calls)
            return content

        return noting

    manifest = spark.createDataFrame([(d, f"f[{i}] {{a}}*", "memo") for i in range(0, 20, 2) for d in ("01", "02")], MANIFEST_SCHEMA)
    raw = io.raw_file_scan(spark, folder)
    docs = J.incremental_ingest(
        spark, manifest, raw, make(), tempfile.mkdtemp(), batch_files=3, raw_folder="file:" + folder, read_files=lambda paths: io.raw_files_at(spark, paths)
    )
    assert docs.where("extraction_success = 1").count() == 20
    assert sorted(n[:3] for n in os.listdir(calls)) == [f"{i:03d}" for i in range(0, 20, 2)]


def test_upsert_replaces_whole_files_and_fails_atomically(spark):
    def row(name, text):
        return ("01", name[:-4], name, "/l", "/h", "memo", "pdftotext", 0, 1, len(text), text, text)

    table = tempfile.mkdtemp(prefix="documents-")
    J.upsert_documents(spark, table, spark.createDataFrame([row("a.pdf", "old a"), row("a.pdf", "old a"), row("b.pdf", "old b")], DOCUMENT_SCHEMA))
    fresh = spark.createDataFrame([row("a.pdf", "new a"), row("c.pdf", "new c")], DOCUMENT_SCHEMA)
    merged = sorted((r["file_name"], r["extracted_text"]) for r in J.upsert_documents(spark, table, fresh).collect())
    assert merged == [("a.pdf", "new a"), ("b.pdf", "old b"), ("c.pdf", "new c")]
    broken = fresh.withColumn("extracted_text", F.raise_error("merge failed").cast("string"))
    with pytest.raises(Exception):
        J.upsert_documents(spark, table, broken)
    assert sorted((r["file_name"], r["extracted_text"]) for r in J.stored_documents(spark, table).collect()) == merged
    again = J.upsert_documents(spark, table, spark.createDataFrame([row("a.pdf", "newest a")] * 2, DOCUMENT_SCHEMA))
    assert sorted(r["extracted_text"] for r in again.collect()) == ["new c", "newest a", "newest a", "old b"]


def test_work_folders_follow_the_session(spark):
    from casebook.session import WORK_DIR_CONF, run_dir, work_dir

    assert work_dir(spark).endswith("/casebook")
    spark.conf.set(WORK_DIR_CONF, "/shared/jobs")
    try:
        assert work_dir(spark) == "/shared/jobs"
        assert run_dir(spark, "x").startswith("/shared/jobs/x/run-")
    finally:
        spark.conf.unset(WORK_DIR_CONF)
