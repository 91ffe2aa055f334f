"""Content-analysis jobs against their reference SQL and hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casebook.functions import rules as R
from casebook.plans import content as J
from table_checks import assert_same_rows, tables_dir

SCALES = ["sf0.01", "odd"]

ROLE_RULES = [
    (1, "investigation", "internal_investigation"),
    (2, "prosecution", "criminal_prosecution"),
    (3, "assistant", "assistant_liability"),
    (4, "corporate", "corporate_liability"),
    (5, "senate", "public_oversight"),
]
TERMS = [("■", "glyph"), ("redacted", "word"), ("privileged", "word"), ("confidential", "word")]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "name",
    [
        "role_summary",
        "redaction_ranking",
        "analyze_case_content",
        "entity_cooccurrence",
        "document_entities",
        "entity_document_frequency",
        "entity_cooccurrence_all_pairs",
        "entity_prevalence_by_role",
        "entity_role_lift",
        "entity_redaction_profile",
        "entity_pairs_by_role",
        "role_category_matrix",
        "role_redaction_contrast",
        "redaction_by_category",
        "score_override_audit",
    ],
)
def test_matches_reference_sql(spark, scale, name):
    job = getattr(J, name)
    sql = getattr(J, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, tables_dir(scale)), sql, scale)


def test_roles_follow_rule_order_and_case(spark):
    df = spark.createDataFrame(
        [("Corporate_INVESTIGATION",), ("superseding_prosecution",), ("misc_note",), ("",), (None,)],
        "document_category string",
    )
    got = [r[0] for r in df.select(R.role_of(F.col("document_category"), ROLE_RULES)).collect()]
    assert got == ["internal_investigation", "criminal_prosecution", "other", "other", "other"]


def test_redaction_counts_edge_cases(spark):
    rows = [("a■■■",), ("█ UNREDACTED confidentiality ■ Privileged",), ("",), (None,), ("redactedredacted",)]
    df = spark.createDataFrame(rows, "t string")
    boxes, words = R.redaction_counts(F.col("t"), F.lower(F.col("t")), TERMS)
    got = [tuple(r) for r in df.select(boxes, words, (boxes + words)).collect()]
    assert got == [(3, 0, 3), (1, 3, 4), (0, 0, 0), (0, 0, 0), (0, 2, 2)]


def test_entity_presence_is_substring_regex_and_not_across_lines(spark):
    df = spark.createDataFrame([("ORIONIDS orion",), ("wire\ntransfer",), (None,), ("a minority",)], "t string")
    lowered = F.lower(F.col("t"))
    got = [
        tuple(r)
        for r in df.select(
            R.entity_present(lowered, "orion"), R.entity_present(lowered, "wire transfer"), R.entity_present(lowered, "minor")
        ).collect()
    ]
    assert got == [(True, False, False), (False, False, False), (False, False, False), (False, False, True)]


def test_components_and_pagerank_on_dictionary_network(spark):
    comps = {r["entity"]: (r["component"], r["component_size"]) for r in J.entity_network_components(spark, tables_dir("sf0.01")).collect()}
    ranks = {r["entity"]: r["rank"] for r in J.entity_pagerank(spark, tables_dir("sf0.01")).collect()}
    assert set(comps) == set(ranks)
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    for entity, (component, size) in comps.items():
        assert component <= entity
        assert sum(1 for c, _ in comps.values() if c == component) == size


def test_literal_patterns_match_like_regular_expressions(spark):
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from casebook.functions.rules import literal_alternatives

    words = st.text(alphabet="ab c", min_size=1, max_size=4)

    @settings(max_examples=60, deadline=None)
    @given(st.lists(words, min_size=1, max_size=3), st.text(alphabet="abc \n", max_size=30))
    def check(alternatives, text):
        pattern = "|".join(alternatives)
        assert literal_alternatives(pattern) == alternatives
        assert any(a in text for a in alternatives) == bool(re.search(pattern, text))

    check()
    df = spark.createDataFrame([("a tessaline b",), ("holdings",), ("dr venn",), ("dr. venn",)], "t string")
    got = [
        tuple(r)
        for r in df.select(
            R.entity_present(F.col("t"), "tessaline holdings|tessaline"), R.entity_present(F.col("t"), r"dr\.? venn")
        ).collect()
    ]
    assert got == [(True, False), (False, False), (False, True), (False, True)]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", ["entity_mentions_by_dataset", "redaction_by_dataset", "category_variants"])
def test_batch_audits_match_reference_sql(spark, scale, name):
    assert_same_rows(getattr(J, name)(spark, tables_dir(scale)), getattr(J, f"{name.upper()}_SQL"), scale)


def test_pair_flags_count_documents_not_mentions(spark):
    from casebook.operators import features as feat

    patterns = [("orion", "orion", "person"), ("vega", "vega", "person")]
    docs = spark.createDataFrame([("orion vega orion vega",), ("orion",), (None,)], "extracted_text string")
    flagged = feat.with_pair_flags(feat.with_entity_flags(docs, patterns), [("orion", "vega")])
    assert [r["orion_vega"] for r in flagged.collect()] == [1, 0, 0]


def test_entity_role_lift_on_made_up_rows(spark):
    from casebook.operators import entities as E

    # Made-up rows: two roles, a repeated row, a null text and a null category.
    docs = spark.createDataFrame(
        [
            ("Prosecution memo", "quint and halvard"),
            ("Prosecution memo", "quint and halvard"),
            ("Prosecution memo", "nothing"),
            ("Internal investigation", "halvard"),
            ("Internal investigation", None),
            (None, "quint"),
        ],
        "document_category string, extracted_text string",
    )
    rules = [(1, "investigation", "internal_investigation"), (2, "prosecution", "criminal_prosecution")]
    patterns = [("halvard", "halvard", "person"), ("quint", "quint", "person")]
    got = {(r["doc_role"], r["entity"]): (r["doc_count"], r["role_share"], r["corpus_share"], r["lift"]) for r in E.entity_role_lift(docs, rules, patterns).collect()}
    assert got == {
        ("criminal_prosecution", "halvard"): (2, 2 / 3, 3 / 6, (2 / 3) / (3 / 6)),
        ("criminal_prosecution", "quint"): (2, 2 / 3, 3 / 6, (2 / 3) / (3 / 6)),
        ("internal_investigation", "halvard"): (1, 1 / 2, 3 / 6, (1 / 2) / (3 / 6)),
        ("other", "quint"): (1, 1.0, 3 / 6, 1.0 / (3 / 6)),
    }


def test_entity_redaction_profile_edges(spark):
    from casebook.operators import entities as E

    # Made-up rows: a marked and an unmarked mention, a null text, and an entity nobody mentions.
    docs = spark.createDataFrame(
        [("quint ■■ redacted",), ("quint",), (None,), ("nothing",)], "extracted_text string"
    )
    terms = [("■", "glyph"), ("redacted", "word")]
    patterns = [("quint", "quint", "person"), ("nobody", "zzz", "person")]
    got = {r["entity"]: tuple(r)[1:] for r in E.entity_redaction_profile(docs, terms, patterns).collect()}
    assert got["quint"] == ("person", 2, 1, 1.5, 3, 0.75, 2.0)
    assert got["nobody"] == ("person", 0, 0, None, None, 0.75, None)
    plain = spark.createDataFrame([("quint",), ("none",)], "extracted_text string")
    flat = {r["entity"]: r["signal_ratio"] for r in E.entity_redaction_profile(plain, terms, patterns).collect()}
    assert flat == {"quint": None, "nobody": None}


def test_graph_paths_with_a_proven_bound_match_the_checked_paths(spark):
    from casebook.operators import graph as G

    # Made-up graph: duplicate and reversed edges, a self-loop, a null end and a node without edges.
    edges = spark.createDataFrame(
        [("a", "b", 2.0), ("b", "a", 1.0), ("a", "b", 2.0), ("b", "c", 1.0), ("c", "c", 5.0), ("d", None, 1.0), ("e", "f", 3.0)],
        "src string, dst string, weight double",
    )
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    checked = sorted(map(tuple, G.connected_components(nodes, edges).collect()))
    proven = sorted(map(tuple, G.connected_components(nodes, edges, max_nodes=7, max_edges=7).collect()))
    assert proven == checked
    for undirected in (False, True):
        want = {r["node"]: r["rank"] for r in G.pagerank(nodes, edges.where("dst IS NOT NULL"), undirected=undirected).collect()}
        got = {r["node"]: r["rank"] for r in G.pagerank(nodes, edges.where("dst IS NOT NULL"), undirected=undirected, max_nodes=7).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_role_redaction_contrast_edges(spark):
    import math

    from casebook.operators import content as CO

    # Made-up rows: prosecution texts with 2, 4 and 6 markers, investigation texts with 1 and 1, one other text.
    rows = [("prosecution memo", "■" * k) for k in (2, 4, 6)] + [("investigation", "■"), ("investigation", "■"), (None, "")]
    docs = spark.createDataFrame(rows, "document_category string, extracted_text string")
    rules = [(1, "investigation", "internal_investigation"), (2, "prosecution", "criminal_prosecution")]
    got = {r["doc_role"]: r for r in CO.role_redaction_contrast(docs, rules, [("■", "glyph")]).collect()}
    p = got["criminal_prosecution"]
    assert (p["doc_count"], p["avg_signal"], p["rest_count"]) == (3, 4.0, 3)
    assert abs(p["stddev_signal"] - 2.0) < 1e-12
    assert abs(p["rest_avg_signal"] - 2 / 3) < 1e-12 and abs(p["rest_stddev_signal"] - math.sqrt(1 / 3)) < 1e-12
    assert abs(p["welch_t"] - (4 - 2 / 3) / math.sqrt(4 / 3 + (1 / 3) / 3)) < 1e-12
    assert got["other"]["stddev_signal"] is None and got["other"]["welch_t"] is None
    assert got["internal_investigation"]["stddev_signal"] == 0.0
