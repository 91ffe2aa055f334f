"""Corpus-wide jobs against plain Python versions, on small rows that hold odd cases.

All documents, names and findings are made up for these tests.
"""

from __future__ import annotations

import json
import random
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from casebook.operators import changes, clusters, findings, grounding, names, network, pages
from casebook.operators import replies as R
from casebook.plans import research
from casebook.sources import tables as tb
from table_checks import tables_dir

DOCS = "file_name string, extraction_success string, extracted_text string"
PATTERNS = [("brook", "brook|b[äa]ch", "person"), ("trust", "off shore|trust", "organization")]
TERMS = [("■", "glyph"), ("redacted", "word")]


def words(text):
    kind = lambda c: unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"
    return frozenset("".join(c if kind(c) else " " for c in text.lower()).split())


def slow_repeats(found, share):
    """``found``: pairs of file and finding."""
    rows = {(f, t): words(t) for f, t in found if words(t)}
    alike = lambda a, b: len(a & b) >= share * len(a | b)
    return {(f, t): len({g for (g, _), v in rows.items() if g != f and alike(w, v)}) for (f, t), w in rows.items()}


@pytest.mark.parametrize("together, share", [(200, 0.5), (2, 0.5), (2, 0.8), (3, 0.3)])
def test_repeated_findings_count_other_files(spark, together, share):
    draw = random.Random(together)
    vocabulary = [f"w{int(draw.paretovariate(0.6)) % 60}" for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([1, 1, 2, 2, 3, 5, 8, 12]))) for _ in range(120)]
    odd = ["", "?!", "Paid  the BANK.", "bank paid the", "the bank", "bank", "Größe 5", "größe, ５", "é", "é"]
    files = {f"f{i}": draw.choices(texts + odd, k=draw.randrange(4)) for i in range(90)} | {"copy1": odd, "copy2": odd, "none": []}
    latest = spark.createDataFrame(list(files.items()), "file_name string, key_findings array<string>")
    got = findings.repeated_findings(latest, share, together).collect()
    want = slow_repeats({(f, t) for f, own in files.items() for t in own}, share)
    assert len(got) == len(want) and {(r["file_name"], r["finding"]): r["other_docs"] for r in got} == want
    assert max(want.values()) > 5


def test_repeated_findings_of_the_stored_replies(spark):
    current = R.latest_summaries(tb.read_replies(spark, tables_dir())).collect()
    want = slow_repeats({(r["file_name"], t) for r in current for t in r["key_findings"]}, 0.5)
    assert {(r["file_name"], r["finding"]): r["other_docs"] for r in research.find_repeated_findings(spark, tables_dir()).collect()} == want


def test_findings_without_text_or_file(spark):
    rows = [("a", ["The bank paid", None, ""]), ("a", ["The bank paid"]), (None, ["Bank paid."]), ("b", None), ("c", [None])]
    latest = spark.createDataFrame(rows, "file_name string, key_findings array<string>")
    got = sorted(map(tuple, findings.repeated_findings(latest).collect()), key=str)
    assert got == [("a", "The bank paid", 1), (None, "Bank paid.", 1)]


def test_sets_are_compared_once_by_the_words_after_the_shared_one(spark):
    rows = [("b", 1, 4, ["c", "d", "e"]), ("b", 2, 4, ["c", "d", "f"]), ("b", 3, 4, ["g"]), ("c", 1, 4, ["d", "e"]), ("c", 2, 4, ["d", "f"])]
    keyed = spark.createDataFrame(rows, "word1 string, set long, size int, rest array<string>")
    assert [tuple(r) for r in findings._alike(keyed, keyed, ["word1"], 0.5).collect()] == [(1, 2)]


def test_words_travel_as_numbers_rare_ones_first(spark):
    sets = spark.createDataFrame([(1, ["bank", "paid", "the"]), (2, ["bank", "the"]), (3, ["the"])], "set long, words array<string>")
    got = {r["set"]: r["words"] for r in findings._rare_first(sets).collect()}
    (the,) = got[3]
    assert isinstance(the, int) and got[2] == [got[1][1], the] and got[1][2] == the and len(set(got[1])) == 3


def test_no_findings(spark):
    assert findings.repeated_findings(spark.createDataFrame([], "file_name string, key_findings array<string>")).count() == 0


def best_split(x, k):
    """The least sum of squared distances from many starts of k-means."""
    draw, best = np.random.default_rng(0), np.inf
    for _ in range(60):
        centres = x[draw.choice(len(x), k, replace=False)]
        for _ in range(30):
            near = ((x[:, None] - centres) ** 2).sum(-1).argmin(1)
            centres = np.array([x[near == j].mean(0) if (near == j).any() else centres[j] for j in range(k)])
        best = min(best, ((x[:, None] - centres) ** 2).sum(-1).min(1).sum())
    return best


def test_clusters_are_nearly_the_best_split(spark):
    draw = random.Random(5)
    topics = [[f"{'abcd'[t]}{chr(97 + i)}" for i in range(12)] for t in range(4)]
    texts = [" ".join(draw.choices(topics[i % 4], k=30) + draw.choices(topics[(i + 1) % 4], k=6)) for i in range(60)]
    rows = [(f"f{i}", "1", t) for i, t in enumerate(texts)] + [("f0", "1", "short"), ("f1", "0", "failed " * 99), ("f2", "1", texts[2]), ("blank", "1", "12 ?")]
    found = clusters.cluster_by_wording(clusters.words_of_longest_text(spark.createDataFrame(rows, DOCS)), 4, places=1 << 12)
    got = {r["file_name"]: r["cluster"] for r in found.collect()}
    assert set(got) == {f"f{i}" for i in range(60)} | {"blank"} and set(got.values()) == set(range(4))
    counts = {f: Counter(re.findall("[a-z]+", t)) for f, t in [*((f"f{i}", t) for i, t in enumerate(texts)), ("blank", "")]}
    held = Counter(w for c in counts.values() for w in c)
    x = np.array([[counts[f][w] * np.log((len(got) + 1) / (held[w] + 1)) for w in held] for f in got])
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    own = np.array(list(got.values()))
    centres = np.array([x[own == j].mean(0) for j in range(4)])
    apart = ((x[:, None] - centres) ** 2).sum(-1)
    assert (apart[np.arange(len(x)), own] <= apart.min(1) + 1e-9).mean() >= 0.95
    assert apart[np.arange(len(x)), own].sum() <= 1.1 * best_split(x, 4)
    about = {r["cluster"]: r for r in clusters.describe_clusters(found).collect()}
    assert sum(r["documents"] for r in about.values()) == 61
    assert set(about[got["f0"]]["leading_words"]) <= set(topics[0]) | set(topics[1])


def test_fewer_texts_than_clusters(spark):
    rows = [("a", "1", "one two"), ("b", "1", "three"), ("c", "1", "three"), ("d", "1", "bb"), ("d", "1", "aa")]
    texts = clusters.words_of_longest_text(spark.createDataFrame(rows, DOCS))
    assert {r["file_name"]: r["words"] for r in texts.collect()} == {"a": ["one", "two"], "b": ["three"], "c": ["three"], "d": ["aa"]}
    got = {r["file_name"]: r["cluster"] for r in clusters.cluster_by_wording(texts, places=1 << 10).collect()}
    assert got["b"] == got["c"] and sorted({got["a"], got["b"], got["d"]}) == [0, 1, 2]
    assert clusters.cluster_by_wording(texts.where("false")).count() == 0
    assert {r["cluster"] for r in clusters.cluster_by_wording(texts.where("file_name in ('b', 'c')")).collect()} == {0}


def test_names_of_summaries_are_sought_in_the_texts(spark):
    latest = spark.createDataFrame(
        [("a", [" Ada  Brook", "ADA BROOK", "redacted_person_1", " "], ["Ash Trust"]), ("b", ["Ada"], []), ("c", ["Ada"], ["Ada"]), ("d", ["Ada"], [])],
        "file_name string, main_people array<string>, main_organizations array<string>",
    )
    docs = [("a", "1", "the ada\n\fBrook's"), ("a", "1", "nothing"), ("a", "0", "ash trust"), ("b", "0", "ada"), ("c", "1", "CanADA"), ("d", "1", "")]
    got = grounding.names_in_texts(grounding.summary_names(latest), spark.createDataFrame(docs, DOCS)).collect()
    assert {tuple(r) for r in got} == {
        ("a", "person", "ada brook", True), ("a", "organization", "ash trust", False), ("b", "person", "ada", None),
        ("c", "person", "ada", True), ("c", "organization", "ada", True), ("d", "person", "ada", False),
    } and len(got) == 6


def slow_names(text):
    upper, lower = (lambda c: unicodedata.category(c) == "Lu"), (lambda c: unicodedata.category(c) == "Ll")
    plain = lambda c: unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"
    found, run, at = set(), [], 0
    while at < len(text):
        end = at + 1
        while end < len(text) and lower(text[end]):
            end += 1
        if upper(text[at]) and end > at + 1 and (at == 0 or not plain(text[at - 1])) and (end == len(text) or not plain(text[end])):
            run = [*run, text[at:end]] if run and text[at - 1] in " \n" and at - 1 == last else [text[at:end]]
            last, at = end, end
            if len(run) > 1:
                found = {n for n in found if n != (" ".join(run[:-1]), at - len(run[-1]) - 1)} | {(" ".join(run), at)}
        else:
            at += 1
    return {name for name, _ in found}


def test_names_are_longest_runs_of_capitalised_words(spark):
    draw = random.Random(2)
    parts = ["Ada", "Brook", "Cole", "Élan", "Bäch", "McCoy", "A", "x", "Trust", "Off", "Shore", "9Ada", "Dž"]
    texts = ["".join(draw.choice(parts) + draw.choice([" ", " ", " ", "\n", "  ", "'s ", "-", "\t"]) for _ in range(40)) for _ in range(60)]
    texts += ["Ada Brook Cole", "Ada Brook's", "", "Ada BrookX Cole", "Ada\nBrook"]
    held = defaultdict(set)
    for i, text in enumerate(texts):
        for name in slow_names(text):
            held[name].add(i // 2)
    rows = [(f"f{i // 2}", "1", t) for i, t in enumerate(texts)] + [("f0", "0", "Not Read"), ("f0", "1", texts[0])]
    got = names.names_with_documents(spark.createDataFrame(rows, DOCS), PATTERNS).collect()
    hits = lambda name: [e for e, p, _ in PATTERNS if re.search(p, name.lower())]
    assert {r["name"]: (r["doc_count"], r["entities"]) for r in got} == {n: (len(f), hits(n)) for n, f in held.items()}
    assert len(got) == len(held) > 50


def test_every_page_is_indexed(spark):
    texts = {("a", "■ Redacted\f\f brook ■■\ftrust brook"), ("a", "other"), ("b", ""), ("b", "\f"), ("c", "off\fshore \U0001f600")}
    rows = [(f, "1", t) for f, t in texts] * 2 + [("d", "0", "brook")]
    got = pages.page_index(spark.createDataFrame(rows, DOCS), TERMS, PATTERNS).collect()
    want = [
        (f, i, len(p), p.count("■") + p.lower().count("redacted"), tuple(e for e, x, _ in PATTERNS if re.search(x, p.lower())))
        for f, t in texts for i, p in enumerate(t.split("\f"), 1)
    ]
    assert sorted((r["file_name"], r["page"], r["page_length"], r["redaction_signal"], tuple(r["entities"])) for r in got) == sorted(want)


def test_changes_between_two_document_tables(spark):
    fresh = [("new", "1", "■a"), ("back", "1", "xy"), ("gone", "0", "OCR_NEEDED"), ("bad", "0", "FILE_NOT_FOUND"), ("same", "1", "t"), ("same", "1", "t"), ("edit", "1", "redacted")]
    stored = [("back", "0", "OCR_NEEDED"), ("gone", "1", "old"), ("bad", "0", "OCR_NEEDED"), ("same", "1", "t"), ("same", "1", "longer ■"), ("edit", "1", "Redacted"), ("left", "1", "z"), ("left", "0", "q")]
    table = lambda rows: spark.createDataFrame(rows, DOCS)
    got = {tuple(r) for r in changes.changed_documents(table(fresh), table(stored), TERMS).collect()}
    assert got == {
        ("new", "added", None, 2, None, 1), ("back", "recovered", None, 2, None, 0), ("gone", "lost", 3, None, 0, None), ("bad", "unreadable", None, None, None, None),
        ("same", "same", 8, 1, 1, 0), ("edit", "changed", 8, 8, 1, 1), ("left", "kept", 1, None, 0, None),
    }


def test_maps_merge_into_one_network(spark):
    edge = lambda *values: dict(zip(("source", "target", "relationship", "evidence_strength"), values))
    maps = [
        ("a", ([{"name": " Ada ", "type": "Person"}, {"name": "redacted_person_1", "type": "person"}], [edge("Ada", " BROOK", "paid", "low"), edge("ada", "brook", "Paid ", "Direct"), edge("", "x", "y", "z")])),
        ("b", ([{"name": "ada", "type": "person"}], [edge("ada", "brook", "paid", "inferred"), edge("redacted_person_1", "Ada", "met", "?"), edge("brook", "ada", "paid", "direct")])),
    ]
    shape = "file_name string, fields struct<entities: array<struct<name: string, type: string>>, edges: array<struct<source: string, target: string, relationship: string, evidence_strength: string>>>"
    frame = spark.createDataFrame(maps, shape)
    assert {tuple(r) for r in network.relationship_edges(frame).collect()} == {
        ("ada", "brook", "paid", 2, 1, 1, 0), ("redacted_person_1@b", "ada", "met", 1, 0, 0, 1), ("brook", "ada", "paid", 1, 1, 0, 0)
    }
    assert {tuple(r) for r in network.party_types(frame).collect()} == {("ada", "person", 2), ("redacted_person_1@a", "person", 1)}


def test_network_job_counts_the_current_maps(spark, tmp_path):
    edges = research.build_relationship_network(spark, tables_dir(), str(tmp_path / "network"))
    maps = R.latest_valid(tb.read_replies(spark, tables_dir()), "relationships").collect()
    assert 0 < edges.count() <= sum(len(r["fields"]["edges"]) for r in maps)
    assert edges.where("doc_count != direct_docs + inferred_docs + low_docs").count() == 0
    assert spark.read.parquet(str(tmp_path / "network/parties")).count() > 0


def test_the_dossier_joins_the_latest_valid_replies(spark, tmp_path):
    rows = research.build_case_dossier(spark, tables_dir(), str(tmp_path / "dossier")).collect()
    docs = {tuple(r) for r in tb.read_documents(spark, tables_dir()).select("file_name", "document_category").collect()}
    assert {(r["file_name"], r["document_category"]) for r in rows} == docs
    latest = {}
    wanted = {"summary": "main_people", "brief": "purpose", "findings": "orientation", "redaction": "limits_interpretation"}
    for r in tb.read_replies(spark, tables_dir()).where("file_name is not null and error is null").collect():
        if r["task"] in wanted and R.RF.check_reply(r["task"], r["response_text"]) == "valid":
            key, order = (r["file_name"], r["task"]), (r["received_at"], r["reply_id"])
            if key not in latest or order > latest[key][0]:
                latest[key] = order, json.loads(r["response_text"])[wanted[r["task"]]]
    for r in rows:
        for task, column in wanted.items():
            assert r[column] == latest.get((r["file_name"], task), (None, None))[1]
