"""Sources and sinks: CSV round trip, chart export, JSON Lines and catalog tables."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from casebook.plans import content, ingest
from casebook.plans import replies as R
from casebook.sources import files as io
from casebook.sources.tables import UNTYPED_DOCUMENT_SCHEMA, read_documents
from table_checks import assert_same_rows, spark_rows, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_round_trip_keeps_every_value(spark, scale):
    folder = tables_dir(scale)
    got = spark_rows(ingest.convert_documents_csv_job(spark, folder))
    want = spark_rows(read_documents(spark, folder))

    def nullify(row):
        return tuple(None if v == "" else v for v in row)

    assert [nullify(r) for r in got] == sorted((nullify(r) for r in want), key=repr)


def test_csv_round_trip_of_awkward_values(spark):
    # Made-up values: commas, quotes, line breaks, a trailing backslash, outer spaces, a form feed and a glyph.
    awkward = ['a,b', 'say "hi"', "two\nlines", "crlf\r\nend", "back\\", "  padded  ", "page\x0cbreak", "■■"]
    rows = [tuple([v] * len(UNTYPED_DOCUMENT_SCHEMA.fields)) for v in awkward]
    docs = spark.createDataFrame(rows, UNTYPED_DOCUMENT_SCHEMA)
    base = tempfile.mkdtemp(prefix="csv-")
    back = ingest.convert_documents_csv(spark, docs, f"{base}/csv", f"{base}/parquet", single_file=True)
    assert sorted(r[0] for r in back.collect()) == sorted(awkward)
    assert len(glob.glob(f"{base}/csv/*/*.csv")) == 1
    parts = ingest.convert_documents_csv(spark, docs.repartition(3), f"{base}/csv2", f"{base}/parquet2")
    assert sorted(r[0] for r in parts.collect()) == sorted(awkward)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chart_export_is_one_headed_csv(spark, scale):
    out = tempfile.mkdtemp(prefix="chart-") + "/out"
    chart = content.export_chart_data(spark, tables_dir(scale), out_dir=out)
    assert_same_rows(chart, content.EXPORT_CHART_DATA_SQL, scale)
    parts = glob.glob(os.path.join(out, "*", "*.csv"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as handle:
        assert handle.readline().strip() == '"file_name","document_category","text_length_int","redaction_signal"'
    back = io.documents_csv_scan(spark, out, chart.schema)
    assert back.count() == chart.count()


def test_jsonl_keeps_null_fields(spark):
    out = tempfile.mkdtemp(prefix="jsonl-") + "/out"
    records = R.write_summaries_jsonl_job(spark, tables_dir("odd"), out_dir=out)
    assert records.count() > 0
    with open(sorted(glob.glob(os.path.join(out, "*", "*.json")))[0], encoding="utf-8") as handle:
        line = handle.readline()
    assert '"summary"' in line and '"document_category"' in line


def test_a_second_run_replaces_what_is_read(spark, tmp_path):
    schema = UNTYPED_DOCUMENT_SCHEMA
    table = lambda *values: spark.createDataFrame([(v,) * len(schema.fields) for v in values], schema)
    for rows in (table("a", "b"), table("c")):
        ingest.convert_documents_csv(spark, rows, f"{tmp_path}/csv", f"{tmp_path}/parquet")
        io.single_csv_sink(rows, f"{tmp_path}/single")
    for read, name in ((io.documents_csv_scan, "csv"), (io.parquet_scan, "parquet"), (io.documents_csv_scan, "single")):
        assert [r[0] for r in read(spark, f"{tmp_path}/{name}").collect()] == ["c"]
    records = R.write_summaries_jsonl_job(spark, tables_dir("odd"), out_dir=f"{tmp_path}/jsonl")
    assert R.write_summaries_jsonl_job(spark, tables_dir("odd"), out_dir=f"{tmp_path}/jsonl").count() == records.count() > 0
