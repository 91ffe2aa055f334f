"""Profiling jobs against their reference SQL, recorded golden figures and edge cases."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from casebook.functions.text import parse_int
from casebook.operators import profiling as P
from casebook.plans import profile as J
from table_checks import assert_same_rows, tables_dir

SQL_JOBS = [
    "document_count",
    "sample_rows",
    "etl_preview",
    "count_by_category",
    "count_by_method",
    "count_by_ocr_needed",
    "count_by_success",
    "length_stats",
    "category_length_stats",
    "category_analysis",
    "longest_documents",
    "shortest_documents",
    "top10_longest",
    "length_histogram",
    "profile_documents",
]

# Invented rows; the expected figures below are worked out by hand.
GOLDEN = [
    ("P1.pdf", "field_notes", "1000"),
    ("P2.pdf", "field_notes", "3000"),
    ("P3.pdf", "exhibit", "500"),
    ("P4.pdf", "exhibit", "1500"),
    ("P5.pdf", "order", "8000"),
    ("P6.pdf", "letter", "2800"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_matches_reference_sql(spark, scale, name):
    job = getattr(J, name)
    sql = getattr(J, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, tables_dir(scale)), sql, scale)


def test_schema_report_lists_stored_columns(spark):
    rows = J.schema_report(spark, tables_dir("sf0.01")).collect()
    assert [r["position"] for r in rows] == list(range(1, 13))
    assert rows[0]["column_name"] == "dataset_id"
    assert {r["data_type"] for r in rows} == {"string"}
    assert all(r["nullable"] for r in rows)


def _golden(spark):
    rows = [(name, cat, "pdftotext", "0", "1", length) for name, cat, length in GOLDEN]
    return spark.createDataFrame(
        rows,
        "file_name string, document_category string, extraction_method string, ocr_needed string, "
        "extraction_success string, text_length_chars string",
    )


def test_golden_profile(spark):
    docs = _golden(spark)
    assert P.document_count(docs).first()[0] == 6
    assert tuple(P.length_stats(docs).first()) == (500, 8000, 2800.0)
    longest = [r["file_name"] for r in P.longest_documents(docs).collect()]
    assert longest == ["P5.pdf", "P2.pdf", "P6.pdf", "P4.pdf", "P1.pdf", "P3.pdf"]
    assert [r["file_name"] for r in P.shortest_documents(docs).collect()] == longest[::-1]
    stats = {r["document_category"]: tuple(r)[1:] for r in P.category_length_stats(docs).collect()}
    assert stats["field_notes"] == (2, 1000, 3000, 2000.0)
    assert stats["exhibit"] == (2, 500, 1500, 1000.0)
    assert stats["order"] == (1, 8000, 8000, 8000.0)
    counts = {r[0]: r[1] for r in P.value_counts(docs, "extraction_method").collect()}
    assert counts == {"pdftotext": 6}


def test_length_parsing_and_half_up_rounding(spark):
    df = spark.createDataFrame(
        [(" 12 ",), ("+7",), ("-3",), ("12.5",), ("\t4",), ("99999999999",), ("",), (None,), ("0041",)], "s string"
    )
    got = [r[0] for r in df.select(parse_int(F.col("s"))).collect()]
    assert got == [12, 7, -3, None, None, None, None, None, 41]
    # 41 / 40 = 1.025 must round up to 1.03.
    lens = spark.createDataFrame([("1",)] * 39 + [("2",)], "text_length_chars string")
    assert P.length_stats(lens).first()["avg_text_length"] == 1.03


def test_empty_table_profile(spark):
    empty = spark.createDataFrame([], "file_name string, document_category string, text_length_chars string")
    assert tuple(P.length_stats(empty).first()) == (None, None, None)
    hist = {r["bucket"]: r["doc_count"] for r in P.length_histogram(empty).collect()}
    assert len(hist) == 6 and set(hist.values()) == {0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_length_concentration_matches_reference_sql(spark, scale):
    assert_same_rows(J.length_concentration(spark, tables_dir(scale)), J.LENGTH_CONCENTRATION_SQL, scale)


def brute_concentration(lengths, percents):
    def as_int(v):
        if v is None or not re.fullmatch(r"[+-]?[0-9]+", v.strip(" ")):
            return None
        n = int(v.strip(" "))
        return n if -(2**31) <= n < 2**31 else None

    kept = sorted((n for n in map(as_int, lengths) if n is not None and n >= 0), reverse=True)
    total = sum(kept)
    out = {}
    for p in percents:
        k = -(-p * len(kept) // 100)
        chars = sum(kept[:k])
        out[p] = (k, chars, chars / total if total else None, kept[k - 1] if k else None)
    return out


def test_length_concentration_with_a_hot_repeated_row(spark):
    # Made-up rows: one row repeated a third of the time, ties, nulls, a negative and a non-integer length.
    rows = [("hot.pdf", "500")] * 300 + [(f"d{i}.pdf", str(1000 - i)) for i in range(560)]
    rows += [("tie-a.pdf", "700"), ("tie-b.pdf", "700"), (None, "650"), ("x.pdf", None), ("y.pdf", "-3"), ("z.pdf", "12a"), ("s.pdf", " 42 ")]
    docs = spark.createDataFrame(rows, "file_name string, text_length_chars string").repartition(16)
    percents = (1, 5, 10, 20, 50, 66, 67, 100)
    got = {
        r["top_percent"]: (r["documents"], r["characters"], r["character_share"], r["shortest_length"])
        for r in P.length_concentration(docs, percents).collect()
    }
    want = brute_concentration([r[1] for r in rows], percents)
    assert got.keys() == want.keys()
    for p in percents:
        assert got[p][:2] == want[p][:2] and got[p][3] == want[p][3], p
        assert abs(got[p][2] - want[p][2]) < 1e-12


def test_length_concentration_of_an_empty_table(spark):
    docs = spark.createDataFrame([("a.pdf", None)], "file_name string, text_length_chars string")
    got = sorted(tuple(r) for r in P.length_concentration(docs, (10, 100)).collect())
    assert got == [(10, 0, 0, None, None), (100, 0, 0, None, None)]


def test_running_totals_across_many_partitions(spark):
    values = [(i, (i * 7919) % 101) for i in range(5000)]
    df = spark.createDataFrame(values, "k int, v long").repartition(23)
    got = {r["k"]: r["cum_v"] for r in P.running_totals(df, [F.col("k").desc()], ["v"]).collect()}
    running, want = 0, {}
    for k, v in sorted(values, reverse=True):
        running += v
        want[k] = running
    assert got == want
