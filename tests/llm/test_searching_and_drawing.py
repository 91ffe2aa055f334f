"""Lexical search, fingerprints and drawing against brute force, on small tables that hold odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casebook.llm import lexical_search, ranking, simhash, target_sampling

# The last columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, id string, item string, print int, rank int"
ODD = [None, "", " \n\t", "one", "one", "Two words", "two-WORDS", "x" * 5000, "\x00é\U0001f600 É", "... !?"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, words=60, vocabulary=300):
    draw = random.Random(seed)
    return " ".join(f"W{int(draw.paretovariate(0.7)) % vocabulary}ä" for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, 1, 2) for i, t in rows], SCHEMA)


@pytest.mark.parametrize("longest", [1, 3])
def test_documents_are_drawn_by_gain_and_noise(spark, longest):
    texts = ODD + [prose(i, 5 + i) for i in range(80)] + [prose(79, 84)]
    target = ["Two words again", None] + [prose(1000 + i) for i in range(5)]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % 500 for run in runs]

    own = {i: features(t) for i, t in enumerate(texts)}
    s, t = Counter(b for _, f in own.values() for b in f), Counter(b for x in target for b in features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500))))
    want = {}
    for i, (words, found) in own.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = [i for i, (words, _) in own.items() if words >= 20]
    for place, i in enumerate(sorted(able, key=lambda i: (-want[i][2], i))[: len(able) * 30 // 100], 1):
        want[i][3] = place
    got = target_sampling.draw_like(table(spark, enumerate(texts)), table(spark, enumerate(target)), 30, longest, 500).collect()
    assert len(got) == len(texts)
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == want


def test_drawing_without_documents_target_or_ids(spark):
    none, some = table(spark, []), table(spark, [(None, prose(1)), (1, prose(2)), (1, prose(2))])
    assert target_sampling.draw_like(none, some, 50).count() == 0
    got = {(r["doc_id"], r["score"] is None, r["rank"]) for r in target_sampling.draw_like(some, none, 50).collect()}
    assert got == {(None, True, None), (1, False, 1), (1, False, None)}


def test_places_count_through_all_ranges(spark):
    rows = spark.range(5000, numPartitions=7).select((F.col("id") * 7919 % 100).alias("a"), "id")
    got = ranking.numbered(rows, F.col("a").desc(), F.col("id")).orderBy("rank").collect()
    assert [(r["a"], r["id"]) for r in got] == sorted(((i * 7919 % 100, i) for i in range(5000)), key=lambda r: (-r[0], r[1]))
    assert [r["rank"] for r in got] == list(range(1, 5001))


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(values, linked):
    """The least place reachable from each, by depth-first search."""
    found = [None] * len(values)
    for start in range(len(values)):
        stack = [start]
        while stack:
            at = stack.pop()
            if found[at] is None:
                found[at] = start
                stack += [i for i, v in enumerate(values) if found[i] is None and linked(values[at], v)]
    return found


def test_near_fingerprints_link_documents(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_HASHES_AT_A_TIME", 7)
    base = [prose(i, 400, 5000) for i in range(12)]
    texts = ODD + base + [re.sub(rf"W{n}\d*ä", "new", t, count=1) for t in base for n in (1, 2, 3, 4, 5)]
    prints = [slow_fingerprint(t) for t in texts]
    least = reachable(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert 12 < len(set(least)) < len(texts) - 10
    got = simhash.near_duplicates(table(spark, enumerate(texts)), words=3).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (f"{p:016x}", least[i]) for i, p in enumerate(prints)}
    assert simhash.near_duplicates(table(spark, [])).count() == 0
    rows = simhash.near_duplicates(table(spark, [(None, "a"), (4, "a"), (4, "b"), (4, "b"), (None, "c")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (0, 4), (4, 4), (4, 4), (4, 4)]


@pytest.mark.parametrize("together", [1, 5, 256])
def test_all_near_pairs_are_found_in_crowded_groups(spark, together):
    draw = random.Random(together)
    centres = [draw.getrandbits(64) for _ in range(3)]
    near = lambda x, n: x ^ sum(1 << b for b in draw.sample(range(64), n))
    # Half of each crowd differs in the lowest bits alone, so that it shares one half in full.
    prints = {near(c, draw.randrange(5)) for c in centres for _ in range(60)} | {c ^ draw.getrandbits(6) for c in centres for _ in range(40)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    got = simhash.near_prints(spark.createDataFrame([(p,) for p in signed], "print long"), together).collect()
    assert len(got) == len(want) and {(r["a"], r["b"]) for r in got} == want


def slow_search(docs, items, k):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    own = [(i, Counter(split(t))) for i, t in docs]
    n, size = sum(bool(c) for _, c in own), sum(c.total() for _, c in own)
    holders = Counter(t for _, c in own for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, counts in own:
            m = 10 + 90 * counts.total() * n // max(size, 1)
            part = lambda t: 10**9 * counts[t] // (1000 * counts[t] + 8 * m)
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * part(t) for t in set(split(text))), i))
        found |= {(item, place, i, -score) for place, (score, i) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return found


@pytest.mark.parametrize("block", [lexical_search.BLOCK_TERMS, 40])
def test_search_is_exact(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "LEAF", 4)
    texts = ODD + [prose(i, 3 + i % 90) for i in range(300)] + [prose(5, 8), prose(6, 9)]
    items = ODD + [prose(2000 + i, 12) for i in range(12)] + ["nowhere to be found"]
    found = lexical_search.search(
        table(spark, enumerate(texts)).repartition(3), table(spark, enumerate(items)).withColumnRenamed("doc_id", "item_id"), 7, block_terms=block
    )
    rows = [tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()]
    want = slow_search(list(enumerate(texts)), list(enumerate(items)), 7)
    assert len(rows) == len(want) > 80 and set(rows) == want


def test_search_names_repeated_rows_once(spark):
    docs = [(1, "a b"), (1, "a b"), (None, "a"), (2, "a a c"), (3, "c")]
    items = table(spark, [(7, "a"), (7, "a"), (None, "a"), (8, "?")]).withColumnRenamed("doc_id", "item_id")
    got = lexical_search.search(table(spark, docs), items).collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in sorted(got, key=lambda r: r["rank"])] == [(7, 1, 2), (7, 2, 1)]
    assert lexical_search.search(table(spark, []), items).count() == 0
    assert lexical_search.search(table(spark, docs), items.where("false")).count() == 0


def test_bounds_hold_for_every_ball():
    draw = np.random.default_rng(1)
    sizes = draw.integers(1, 30, 700)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.concatenate([draw.choice(200, n, replace=False) for n in sizes])
    vectors = lexical_search.Vectors(starts, codes, draw.integers(1, 10**6, starts[-1]))
    weights = draw.integers(0, 25_000, 200) * (draw.random(200) < 0.2)
    best = lexical_search.Best(5)
    lexical_search.search_tree(lexical_search.build_tree(vectors, 200), np.arange(700), weights, best)
    scores = vectors.products(weights)
    assert list(best.ids) == sorted(range(700), key=lambda i: (-scores[i], i))[:5]
