"""Building-block steps over the stored tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from casebook.plans import content, steps
from table_checks import assert_same_rows, duck_rows, spark_rows, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [
        "manifest_scan",
        "derive_paths",
        "match_manifest_files",
        "cast_text_length",
        "classify_role",
        "chart_dataset",
        "parquet_scan",
        "catalog_table_scan",
        "parquet_sink",
        "documents_csv_scan",
        "single_csv_sink",
        "text_preview",
        "black_box_count",
        "redaction_word_hits",
        "redaction_signal",
    ],)
def test_steps_match_reference_sql(spark, scale, name):
    assert_same_rows(getattr(steps, name)(spark, tables_dir(scale)), getattr(steps, f"{name.upper()}_SQL"), scale)


def test_counts_and_flags_agree_with_the_reports(spark):
    folder = tables_dir("sf0.01")
    counts = spark_rows(steps.redaction_counts(spark, folder))
    annotated = spark_rows(content.analyze_case_content(spark, folder).select("file_name", "black_box_count", "redaction_word_hits", "redaction_signal"))
    assert counts == annotated
    flags = steps.entity_flags(spark, folder)
    pairs = steps.entity_pair_flags(spark, folder)
    cooc = {(r["entity_a"], r["entity_b"]): r["doc_count"] for r in content.entity_cooccurrence(spark, folder).collect()}
    totals = pairs.groupBy().sum().first().asDict()
    for (a, b), n in cooc.items():
        assert totals.get(f"sum({a}_{b})", 0) == n
    assert flags.count() == duck_rows("SELECT count(*) FROM extracted_docs")[0][0]


def test_raw_file_scan_keeps_folder_files_only(spark):
    names = [r["file_name"] for r in steps.raw_file_scan(spark, tables_dir("odd")).collect()]
    assert names and all("/" not in n for n in names)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_sink_parts_hold_every_record_once(spark, scale):
    parts = steps.documents_csv_sink(spark, tables_dir(scale)).collect()
    assert sum(r["records"] for r in parts) == duck_rows("SELECT count(*) FROM extracted_docs", scale)[0][0]
    assert len({r["part"] for r in parts}) == len(parts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lowercase_text_matches_python_lower(spark, scale):
    docs = pd.read_parquet(os.path.join(tables_dir(scale), "extracted_docs.parquet"), columns=["file_name", "extracted_text"])
    want = sorted(((f, t.lower() if t is not None else None) for f, t in docs.itertuples(index=False)), key=repr)
    got = sorted(((r["file_name"], r["text_lower"]) for r in steps.lowercase_text(spark, tables_dir(scale)).collect()), key=repr)
    assert got == want
