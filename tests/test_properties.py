"""Property tests: column expressions against plain Python, and partition independence."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casebook.functions import rules as R
from casebook.functions.text import normalise_line_ends, normalise_name, parse_int, strip_unicode
from casebook.operators import content as C
from casebook.operators import features as feat
from table_checks import spark_rows, tables_dir

TERMS = [("■", "glyph"), ("redacted", "word"), ("privileged", "word"), ("confidential", "word")]
PIECES = ["■", "█", "REDACTED", "redacted", "Privileged", "confidential", "unredacted", "x", " ", "\n", "é", "\x0c"]
texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=25)
spaced = st.text(alphabet=st.sampled_from(list("ab \t\n\r\x0b\x0c\x1c\x85\xa0 　é\U0001F600")), max_size=20)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_redaction_counts_equal_python_counts(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    boxes, words = R.redaction_counts(F.col("t"), F.lower(F.col("t")), TERMS)
    got = [tuple(r) for r in df.select(boxes, words).collect()]
    want = [(t.count("■"), sum(t.lower().count(w) for w in ("redacted", "privileged", "confidential"))) for t in batch]
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(spaced, min_size=1, max_size=25))
def test_cleaning_equals_python_strip(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(strip_unicode(normalise_line_ends(F.col("t")))).collect()]
    assert got == [t.replace("\r\n", "\n").replace("\r", "\n").strip() for t in batch]
    names = [r[0] for r in df.select(normalise_name(F.col("t"))).collect()]
    assert names == [" ".join(t.split()).lower() for t in batch]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 +-.x\t", max_size=12)), min_size=1, max_size=25))
def test_length_parsing_equals_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(parse_int(F.col("t"))).collect()]

    def expected(value):
        if value is None:
            return None
        trimmed = value.strip(" ")
        if not re.fullmatch(r"[+-]?[0-9]+", trimmed):
            return None
        number = int(trimmed)
        return number if -(2**31) <= number < 2**31 else None

    assert got == [expected(t) for t in batch]


def test_reports_do_not_depend_on_partitioning(spark):
    from casebook.sources import tables as tb

    folder = tables_dir("sf0.01")
    docs = tb.read_documents(spark, folder)
    rules, terms = tb.role_rules(spark, folder), tb.redaction_terms(spark, folder)
    results = [spark_rows(C.role_summary(feat.annotate(docs.repartition(n), rules, terms))) for n in (1, 3, 11)]
    assert results[0] == results[1] == results[2]


def test_flags_are_complementary_after_ingest_rules(spark):
    from casebook.sources import tables as tb

    docs = tb.read_documents(spark, tables_dir("sf0.01"))
    bad = docs.where(~(((F.col("ocr_needed") == "1") & (F.col("extraction_success") == "0")) | ((F.col("ocr_needed") == "0") & (F.col("extraction_success") == "1"))))
    assert bad.count() == 0


def _brute_concentration(rows, percents):
    kept = []
    for _, length in rows:
        text = (length or "").strip(" ")
        if length is not None and re.fullmatch(r"[+-]?[0-9]+", text) and int(text) >= 0:
            kept.append(int(text))
    kept.sort(reverse=True)
    total = sum(kept)
    out = {}
    for p in percents:
        k = -(-p * len(kept) // 100)
        chars = sum(kept[:k])
        out[p] = (k, chars, None if total == 0 else chars / total, kept[k - 1] if k else None)
    return out


lengths = st.one_of(st.none(), st.integers(-5, 400).map(str), st.sampled_from(["", " 7 ", "x", "1e3"]))
names = st.sampled_from(["a.pdf", "b.pdf", "c.pdf", None])


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(names, lengths), max_size=60),
    st.integers(1, 9),
    st.lists(st.integers(1, 100), min_size=1, max_size=4, unique=True),
)
def test_length_concentration_equals_brute_force(spark, rows, parts, percents):
    from casebook.operators.profiling import length_concentration

    docs = spark.createDataFrame(rows, "file_name string, text_length_chars string").repartition(parts)
    got = {
        r["top_percent"]: (r["documents"], r["characters"], r["character_share"], r["shortest_length"])
        for r in length_concentration(docs, tuple(percents)).collect()
    }
    want = _brute_concentration(rows, percents)
    assert got.keys() == want.keys()
    for p, (k, chars, share, shortest) in want.items():
        assert got[p][0] == k and got[p][1] == chars and got[p][3] == shortest
        assert (got[p][2] is None) == (share is None)
        if share is not None:
            assert abs(got[p][2] - share) < 1e-12
