"""Reply parsing and reply reports against a brute-force pandas version."""

from __future__ import annotations

import datetime
import json
import os
import re

import pandas as pd
import pytest

from casebook.functions.replies import check_reply
from casebook.plans import replies as J
from table_checks import duck_rows, spark_rows, tables_dir

# Wanted keys and value kinds per task, restated independently for the brute force.
KINDS = {
    "summary": {"document_type": "s", "summary_3_sentences": "s", "main_people": "ls", "main_organizations": "ls", "key_findings": "ls"},
    "brief": {"document_type": "s", "people": "ls", "organizations": "ls", "purpose": "s", "findings": "lo:text,kind", "corpus_role": "s"},
    "relationships": {"entities": "lo:name,type", "edges": "lo:source,target,relationship,evidence_strength", "key_relationships": "ls"},
    "findings": {"claims": "ls", "legal_significance": "s", "orientation": "s", "assumptions": "ls", "strongest_evidence": "s", "weakest_evidence": "s"},
    "redaction": {"level": "s", "information_types": "ls", "mostly_hides": "s", "limits_interpretation": "b"},
    "synthesis": {"clusters": "ls", "role_contrasts": "ls", "repeated_findings": "ls", "audiences": "ls", "redaction_patterns": "s", "insights": "ls"},
}


def _pairs_hook(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        return {"__duplicate__": True}
    return dict(pairs)


def brute_state(task, text, error):
    if error is not None:
        return "client_error"
    if text is None:
        return "invalid_json"
    try:
        obj = json.loads(text.strip(), object_pairs_hook=_pairs_hook, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "invalid_json"
    if not isinstance(obj, dict):
        return "invalid_json"
    kinds = KINDS[task]
    if set(obj) != set(kinds):
        return "wrong_shape"
    for key, kind in kinds.items():
        v = obj[key]
        if kind == "s" and not isinstance(v, str):
            return "wrong_shape"
        if kind == "b" and not isinstance(v, bool):
            return "wrong_shape"
        if kind == "ls" and not (isinstance(v, list) and all(isinstance(x, str) for x in v)):
            return "wrong_shape"
        if kind.startswith("lo:"):
            fields = set(kind[3:].split(","))
            if not isinstance(v, list):
                return "wrong_shape"
            for item in v:
                if not isinstance(item, dict) or set(item) != fields or not all(isinstance(x, str) for x in item.values()):
                    return "wrong_shape"
    return "valid"


def replies_frame(scale):
    return pd.read_parquet(os.path.join(tables_dir(scale), "model_replies.parquet"))


def brute_latest(df, task):
    df = df[df.task == task].drop_duplicates("reply_id").copy()
    df["state"] = [brute_state(t, x, e) for t, x, e in zip(df.task, df.response_text, df.error.where(df.error.notna(), None))]
    valid = df[(df.state == "valid") & df.file_name.notna()]
    valid = valid.sort_values(["received_at", "reply_id"]).groupby("file_name").tail(1)
    return valid


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_summaries_matches_brute_force(spark, scale):
    df = replies_frame(scale)
    got = {r["reply_id"]: r for r in J.parse_summaries(spark, tables_dir(scale)).collect()}
    want = df[df.task == "summary"].drop_duplicates("reply_id")
    assert set(got) == set(want.reply_id)
    for row in want.itertuples():
        state = brute_state("summary", row.response_text, row.error if isinstance(row.error, str) else None)
        r = got[row.reply_id]
        if state == "valid":
            assert r["error"] is None
            obj = json.loads(row.response_text)
            assert r["document_type"] == obj["document_type"]
            assert r["main_people"] == obj["main_people"]
            assert r["key_findings"] == obj["key_findings"]
        else:
            expected = row.error if state == "client_error" else state
            assert r["error"] == expected
            assert r["document_type"] is None and r["main_people"] is None


@pytest.mark.parametrize("task", list(KINDS))
def test_reply_check_agrees_with_brute_force_on_every_reply(task):
    df = replies_frame("sf0.01")
    rows = df[df.task == task]
    for text in rows.response_text:
        brute = brute_state(task, text, None)
        assert check_reply(task, text) == brute, text


def test_reply_check_edge_cases():
    good = '{"level": "heavy", "information_types": ["names"], "mostly_hides": "victims", "limits_interpretation": true}'
    assert check_reply("redaction", good) == "valid"
    assert check_reply("redaction", "  \n" + good + "\n ") == "valid"
    assert check_reply("redaction", good.replace("true", '"true"')) == "wrong_shape"
    assert check_reply("redaction", good[:-1] + ', "extra": 1}') == "wrong_shape"
    assert check_reply("redaction", good + " trailing prose") == "invalid_json"
    assert check_reply("redaction", "```json\n" + good + "\n```") == "invalid_json"
    assert check_reply("redaction", good[:40]) == "invalid_json"
    assert check_reply("redaction", "") == "invalid_json"
    assert check_reply("redaction", "[1, 2]") == "invalid_json"
    dup = '{"level": "a", "level": "b", "information_types": [], "mostly_hides": "x", "limits_interpretation": false}'
    assert check_reply("redaction", dup) == "wrong_shape"
    assert check_reply("redaction", good.replace('["names"]', '["names", null]')) == "wrong_shape"
    assert check_reply("redaction", good.replace('"heavy"', "NaN")) == "invalid_json"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_summary_per_document(spark, scale):
    df = replies_frame(scale)
    want = brute_latest(df, "summary")
    got = {r["file_name"]: r for r in J.latest_summary_per_document(spark, tables_dir(scale)).collect()}
    assert set(got) == set(want.file_name)
    for row in want.itertuples():
        r = got[row.file_name]
        assert r["reply_id"] == row.reply_id
        obj = json.loads(row.response_text)
        assert r["summary_3_sentences"] == obj["summary_3_sentences"]
        assert r["main_organizations"] == obj["main_organizations"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_error_report_adds_up(spark, scale):
    df = replies_frame(scale)
    got = {(r["task"], r["model"]): r for r in J.reply_error_report(spark, tables_dir(scale)).collect()}
    for (task, model), grp in df.groupby(["task", "model"]):
        r = got[(task, model)]
        uniq = grp.drop_duplicates("reply_id")
        states = [brute_state(task, x, e if isinstance(e, str) else None) for x, e in zip(uniq.response_text, uniq.error)]
        assert r["requests"] == len(uniq)
        assert r["deliveries"] == len(grp)
        assert r["client_errors"] == states.count("client_error")
        assert r["valid"] == states.count("valid")
        assert r["requests"] == r["client_errors"] + r["invalid"] + r["valid"]


def test_people_index_and_jsonl_round_trip(spark):
    scale = "sf0.01"
    latest = brute_latest(replies_frame(scale), "summary")
    counts = {}
    for text in latest.response_text:
        names = {" ".join(p.split()).lower() for p in json.loads(text)["main_people"]}
        for name in names - {""}:
            counts[name] = counts.get(name, 0) + 1
    got = {r["person"]: r["doc_count"] for r in J.people_mention_index(spark, tables_dir(scale)).collect()}
    assert got == counts
    records = J.write_summaries_jsonl_job(spark, tables_dir(scale)).collect()
    assert len(records) == len(latest)
    by_name = {r["file_name"]: r for r in records}
    for row in latest.itertuples():
        assert by_name[row.file_name]["summary"]["main_people"] == json.loads(row.response_text)["main_people"]


def test_latency_quantiles_within_rank_tolerance(spark):
    got = spark_rows(J.approx_reply_latency_quantiles(spark, tables_dir("sf0.01")))
    exact = duck_rows(J.REPLY_LATENCY_SQL)
    assert [g[:3] for g in got] == [e[:3] for e in exact]
    df = replies_frame("sf0.01").drop_duplicates("reply_id")
    df["lat"] = (df.received_at - df.requested_at).dt.total_seconds()
    for task, model, n, p50, p95 in got:
        values = sorted(df[(df.task == task) & (df.model == model)].lat)
        for q, v in ((0.5, p50), (0.95, p95)):
            import math

            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert any(abs(rank - target) <= 0.01 * n + 1e-9 for rank in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_relationship_components_match_union_find(spark, scale):
    df = replies_frame(scale)
    df = df[df.task == "relationships"].drop_duplicates("reply_id")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for text, error in zip(df.response_text, df.error):
        if brute_state("relationships", text, error if isinstance(error, str) else None) != "valid":
            continue
        for edge in json.loads(text)["edges"]:
            a = " ".join(edge["source"].split()).lower()
            b = " ".join(edge["target"].split()).lower()
            if not a or not b:
                continue
            for n in (a, b):
                parent.setdefault(n, n)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(members), len(members)) for members in groups.values() for n in members}
    got = {r["node"]: (r["component"], r["component_size"]) for r in J.relationship_components(spark, tables_dir(scale)).collect()}
    assert got == want


def test_components_by_distributed_rounds_match_one_task(spark):
    from pyspark.sql import functions as F

    from casebook.functions.text import normalise_name
    from casebook.operators import graph as G

    edges = J.parse_relationship_edges(spark, tables_dir("sf0.01")).select(
        normalise_name(F.col("source")).alias("src"), normalise_name(F.col("target")).alias("dst")
    ).where((F.col("src") != "") & (F.col("dst") != ""))
    small = sorted(map(tuple, G.connected_components(None, edges).collect()))
    rounds = sorted(map(tuple, G.connected_components(None, edges, small_nodes=0).collect()))
    assert small == rounds


def test_components_handle_chains_and_self_loops(spark):
    from casebook.operators import graph as G

    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("solo", "solo"), ("b", "a")]
    edges = spark.createDataFrame(chain, "src string, dst string")
    for small in (0, 100):
        got = {r["node"]: (r["component"], r["component_size"]) for r in G.connected_components(None, edges, small_nodes=small).collect()}
        assert got["n040"] == ("n000", 41) and got["solo"] == ("solo", 1) and got["b"] == ("a", 2)


def brute_people_vs_dictionary(doc_rows, people_by_file, patterns, kind="person"):
    """Per entity of ``kind``: compared documents, both, dictionary only, model only and agreement."""
    texts = {}
    for name, text in doc_rows:
        if name is not None:
            texts.setdefault(name, []).append((text or "").lower() if text is not None else None)
    compared = [f for f in people_by_file if f in texts]
    out = {}
    for entity, pattern, entity_kind in patterns:
        if entity_kind != kind:
            continue
        rx = re.compile(pattern)
        both = dictionary_only = model_only = 0
        for f in compared:
            in_text = any(t is not None and rx.search(t) for t in texts[f])
            named = any(rx.search(" ".join(p.split()).lower()) for p in people_by_file[f] if p is not None)
            both += in_text and named
            dictionary_only += in_text and not named
            model_only += named and not in_text
        seen = both + dictionary_only + model_only
        out[entity] = (len(compared), both, dictionary_only, model_only, both / seen if seen else None)
    return out


def _comparison(df):
    return {
        r["entity"]: (r["docs_compared"], r["both_count"], r["dictionary_only_count"], r["model_only_count"], r["agreement"])
        for r in df.collect()
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_people_vs_dictionary_matches_brute_force(spark, scale):
    latest = brute_latest(replies_frame(scale), "summary")
    people = {row.file_name: json.loads(row.response_text)["main_people"] for row in latest.itertuples()}
    docs = pd.read_parquet(os.path.join(tables_dir(scale), "extracted_docs.parquet"), columns=["file_name", "extracted_text"])
    patterns = [tuple(r) for r in pd.read_parquet(os.path.join(tables_dir(scale), "entity_patterns.parquet"))[["entity", "pattern", "kind"]].itertuples(index=False)]
    want = brute_people_vs_dictionary(list(docs.itertuples(index=False)), people, patterns)
    assert _comparison(J.summary_people_vs_dictionary(spark, tables_dir(scale))) == want


def test_people_vs_dictionary_on_odd_rows(spark):
    from casebook.operators import replies as R

    # Made-up documents and summaries: a file stored twice (only one copy names the entity), a null text,
    # a null file name, a summary of a file with no stored row, and names with stray spacing and case.
    docs = spark.createDataFrame(
        [
            ("a.pdf", "Mr. Halvard met Dr Venn."),
            ("a.pdf", "nothing here"),
            ("b.pdf", None),
            (None, "halvard"),
            ("c.pdf", "quint signed"),
            ("d.pdf", "halvard and quint"),
        ],
        "file_name string, extracted_text string",
    )
    latest = spark.createDataFrame(
        [
            ("a.pdf", ["  HALVARD   Smith ", None]),
            ("b.pdf", ["Odile Quint"]),
            ("c.pdf", []),
            ("d.pdf", ["dr.  venn"]),
            ("gone.pdf", ["Halvard"]),
        ],
        "file_name string, main_people array<string>",
    )
    patterns = [
        ("halvard", "halvard", "person"),
        ("quint", "quint", "person"),
        ("venn", r"dr\.? venn", "person"),
        ("nobody", "zzz", "person"),
        ("tessaline", "tessaline", "organization"),
    ]
    got = _comparison(R.people_vs_dictionary(latest, docs, patterns))
    want = brute_people_vs_dictionary(
        [tuple(r) for r in docs.collect()], {r["file_name"]: r["main_people"] for r in latest.collect()}, patterns
    )
    assert got == want
    assert got["halvard"] == (4, 1, 1, 0, 0.5)
    assert got["nobody"] == (4, 0, 0, 0, None)
    assert "tessaline" not in got


def distinct_with_state(df, task):
    df = df[df.task == task].drop_duplicates("reply_id").copy()
    df["state"] = [brute_state(task, x, e if isinstance(e, str) else None) for x, e in zip(df.response_text, df.error)]
    return df


def expected_error(state, error):
    if state == "valid":
        return None
    return error if state == "client_error" else state


def as_plain(value):
    if hasattr(value, "asDict"):
        return value.asDict(recursive=True)
    if isinstance(value, list):
        return [as_plain(v) for v in value]
    return value


def utc(ts):
    return None if pd.isna(ts) else pd.Timestamp(ts).tz_convert("UTC").tz_localize(None).to_pydatetime()


def spark_utc(ts):
    return None if ts is None else ts.astimezone(datetime.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("task,job", [("brief", "parse_briefs"), ("redaction", "parse_redaction_assessments"), ("synthesis", "parse_synthesis")])
def test_parsed_task_matches_brute_force(spark, scale, task, job):
    want = distinct_with_state(replies_frame(scale), task)
    got = {r["reply_id"]: r for r in getattr(J, job)(spark, tables_dir(scale)).collect()}
    assert set(got) == set(want.reply_id)
    for row in want.itertuples():
        r = got[row.reply_id]
        assert r["error"] == expected_error(row.state, row.error if isinstance(row.error, str) else None)
        obj = json.loads(row.response_text) if row.state == "valid" else {}
        for key in KINDS[task]:
            assert as_plain(r[key]) == obj.get(key), (row.reply_id, key)
        if task == "synthesis":
            assert spark_utc(r["requested_at"]) == utc(row.requested_at)
        else:
            assert r["file_name"] == (row.file_name if isinstance(row.file_name, str) else None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_findings_matches_brute_force(spark, scale):
    want = []
    for row in distinct_with_state(replies_frame(scale), "findings").itertuples():
        if row.state != "valid":
            continue
        obj = json.loads(row.response_text)
        name = row.file_name if isinstance(row.file_name, str) else None
        for i, claim in enumerate(obj["claims"]):
            want.append((row.reply_id, name, i, claim, obj["orientation"], obj["legal_significance"]))
    got = [tuple(r) for r in J.parse_findings(spark, tables_dir(scale)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reply_retry_counts_match_brute_force(spark, scale):
    df = replies_frame(scale)
    df = df[df.file_name.notna()].copy()
    df["state"] = [brute_state(t, x, e if isinstance(e, str) else None) for t, x, e in zip(df.task, df.response_text, df.error)]
    want = {}
    for (name, task), g in df.groupby(["file_name", "task"]):
        want[(name, task)] = (
            g.reply_id.nunique(),
            g[g.state == "valid"].reply_id.nunique(),
            utc(g.requested_at.min()),
            utc(g.received_at.max()),
        )
    got = {
        (r["file_name"], r["task"]): (r["requests"], r["valid_replies"], spark_utc(r["first_requested_at"]), spark_utc(r["last_received_at"]))
        for r in J.reply_retry_counts(spark, tables_dir(scale)).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_coverage_matches_brute_force(spark, scale):
    docs = pd.read_parquet(os.path.join(tables_dir(scale), "extracted_docs.parquet"), columns=["file_name", "extraction_success"])
    done = {f for f, s in docs.itertuples(index=False) if s == "1" and f is not None}
    summaries = distinct_with_state(replies_frame(scale), "summary")
    want = {}
    for name in done:
        g = summaries[summaries.file_name == name]
        last = utc(g.requested_at.max()) if len(g) else None
        want[name] = (len(g), bool((g.state == "valid").any()), last)
    got = {
        r["file_name"]: (r["summary_requests"], r["has_valid_summary"], spark_utc(r["last_requested_at"]))
        for r in J.summary_coverage(spark, tables_dir(scale)).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_redaction_signal_vs_assessment_matches_brute_force(spark, scale):
    folder = tables_dir(scale)
    terms = pd.read_parquet(os.path.join(folder, "redaction_terms.parquet"))
    docs = pd.read_parquet(os.path.join(folder, "extracted_docs.parquet"), columns=["file_name", "extracted_text"])

    def signal(text):
        if text is None:
            return 0
        lowered = text.lower()
        return sum(text.count(t) if k == "glyph" else lowered.count(t) for t, k in zip(terms.term, terms.kind))

    best_signal = {}
    for name, text in docs.itertuples(index=False):
        if name is not None:
            best_signal[name] = max(best_signal.get(name, 0), signal(text))
    latest = brute_latest(replies_frame(scale), "redaction")
    levels = {}
    for row in latest.itertuples():
        if row.file_name in best_signal:
            level = json.loads(row.response_text)["level"].strip().lower()
            levels.setdefault(level, []).append(best_signal[row.file_name])
    want = {lvl: (len(v), round(sum(v) / len(v), 9)) for lvl, v in levels.items()}
    got = {r["level"]: (r["doc_count"], round(r["avg_signal"], 9)) for r in J.redaction_signal_vs_assessment(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_organizations_vs_dictionary_matches_brute_force(spark, scale):
    latest = brute_latest(replies_frame(scale), "summary")
    names = {row.file_name: json.loads(row.response_text)["main_organizations"] for row in latest.itertuples()}
    docs = pd.read_parquet(os.path.join(tables_dir(scale), "extracted_docs.parquet"), columns=["file_name", "extracted_text"])
    patterns = [tuple(r) for r in pd.read_parquet(os.path.join(tables_dir(scale), "entity_patterns.parquet"))[["entity", "pattern", "kind"]].itertuples(index=False)]
    want = brute_people_vs_dictionary(list(docs.itertuples(index=False)), names, patterns, kind="organization")
    assert want
    assert _comparison(J.summary_organizations_vs_dictionary(spark, tables_dir(scale))) == want


def test_names_vs_dictionary_without_entities_of_the_kind(spark):
    from casebook.operators import replies as R

    docs = spark.createDataFrame([("a.pdf", "quint")], "file_name string, extracted_text string")
    latest = spark.createDataFrame([("a.pdf", ["Quint"])], "file_name string, main_organizations array<string>")
    out = R.organizations_vs_dictionary(latest, docs, [("quint", "quint", "person")])
    assert out.columns == ["entity", "docs_compared", "both_count", "dictionary_only_count", "model_only_count", "agreement"]
    assert out.collect() == []
