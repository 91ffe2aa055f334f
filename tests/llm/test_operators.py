"""The corpus operators against brute force, on small tables that hold odd rows.

All texts, among them the secrets, are made up for these tests.
"""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from casebook.llm import broadcasts, contamination, language, language_model, licence_scan, near_duplicates, neighbours, repeats, resampling, secret_scan, subwords
from casebook.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, block string, bands int"  # the last three clash with the operators' own names


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, None, "x", i) for i, t in enumerate(texts)], SCHEMA)


def prose(seed, words=120, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}ä" for _ in range(words))


def changed(text, every, mark):
    return " ".join(mark if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


ODD = [None, "", " \n\t", "one", "one", "Two words", "two WORDS", " ", "▁ ▁▁ a", "x" * 5000, "\x00é\U0001f600"]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 300])
def test_near_duplicates_are_the_components_of_exact_links(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    base = [prose(i) for i in range(6)]
    texts = ODD + base + [changed(t, n, f"c{n}") for t in base for n in (119, 60, 41, 20)] + base[:2]
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if (w := WORD.findall((t or "").lower())) else set() for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = min(label[i], label[j])
    got = near_duplicates.near_duplicates(table(spark, texts), words=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)
    }


def test_near_duplicates_of_an_empty_table_and_without_ids(spark):
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(rows).collect()} == {(None, None, True), (1, 1, True)}


def test_an_id_with_two_texts_is_two_documents(spark):
    alike = lambda i: changed(prose(i, 200), 60, "c")
    rows = [(1, prose(1, 200)), (2, prose(2, 200)), (2, prose(3, 200)), (5, alike(3)), (5, prose(4, 200)), (7, alike(1)), (7, alike(4)), (7, alike(4)), (None, prose(2, 200))]
    docs = spark.createDataFrame([(i, t, "d", "h") for i, t in rows], "doc_id long, text string, _digest string, _hash string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (1, 1), (2, 2), (2, 2), (5, 2), (5, 5), (7, 1), (7, 5), (7, 5)]
    left = corpus_pipeline.one_of_each(spark, docs, "")
    assert left.columns == docs.columns and {tuple(r)[2:] for r in left.collect()} == {("d", "h")}
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == sorted((i or 0, t) for i, t in [*rows[:3], rows[4], rows[8]])


def test_a_row_loaded_twice_is_kept_once(spark):
    texts = [prose(1), prose(2), None]
    rows = table(spark, texts)
    left = corpus_pipeline.one_of_each(spark, rows.union(rows).union(table(spark, [prose(1)], 3)), "")
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 1, 2] and left.columns == rows.columns


def test_broadcasts_stay_small_however_many_copies_there_are(spark, monkeypatch):
    sent, broadcast = [], F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda rows: sent.append(rows.count()) or broadcast(rows))
    monkeypatch.setattr(broadcasts, "FILTER_BITS", 128, raising=False)
    texts = [prose(i) for i in range(30)]
    left = near_duplicates.one_of_each(table(spark, texts + texts[:20] + [changed(t, 60, "c") for t in texts[10:]]))
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(30)) and max(sent) <= 2


def test_components_are_those_of_a_search(spark):
    draw = random.Random(5)
    edges = [(i, i + 1) for i in range(40)] + [(100 + draw.randrange(60), 100 + draw.randrange(60)) for _ in range(45)] + [(300, i) for i in range(200, 230)] + [(7, 7), (500, 500), (None, 3), (4, None)]
    label = {n: n for e in edges if None not in e for n in e}
    for _ in label:
        for a, b in edges:
            if None not in (a, b):
                label[a] = label[b] = min(label[a], label[b])
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(label) and {r["node"]: r["component"] for r in got} == label
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_items_are_found_inside_long_documents(spark):
    items = [prose(100 + i, n) for i, n in enumerate((5, 17, 40, 90))]
    docs = ODD + [f"{prose(i, 3000)} {item} {prose(i + 50, 2000)}" for i, item in enumerate(items)] + [prose(7, 5000), changed(items[3], 60, "c")]
    known = table(spark, items + [None, "too short"], 10).withColumnRenamed("doc_id", "item_id")
    found = contamination.contaminated(table(spark, docs), known).collect()
    n = len(ODD)
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(n, 10), (n + 1, 11), (n + 2, 12), (n + 3, 13), (n + 5, 13)}
    left = contamination.decontaminate(table(spark, docs), known)
    assert {r["doc_id"] for r in left.collect()} == set(range(n)) | {n + 4} and left.columns == table(spark, []).columns
    assert contamination.contaminated(table(spark, docs), table(spark, []).withColumnRenamed("doc_id", "item_id")).count() == 0


def test_repeated_strings_are_removed_as_by_brute_force(spark):
    shared, loop = prose(1, 60), "ab" * 130
    texts = ODD + [f"{prose(2)} {shared} {prose(3)}", f"{shared[:250]}{prose(4)}", f"{prose(5)}{shared[20:]}", loop, prose(6), prose(6), "q" * 199, "q" * 199, prose(8)[:150] + loop]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for r in repeats.remove_repeats(table(spark, texts)).collect():
        own = data[r["doc_id"]]
        gone = {j for i in range(len(own) - 199) if seen[own[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert (r["n_removed"], r["kept"]) == (len(gone), bytes(b for i, b in enumerate(own) if i not in gone)), r["doc_id"]
        assert r["n_spans"] == sum(i - 1 not in gone for i in gone)
    assert repeats.remove_repeats(table(spark, [])).count() == 0


def test_no_short_item_is_missed():
    items = [prose(1000 + i, 5 + i % 16, 5000) for i in range(400)]
    # Nine words make five shingles, of which four are left without the last word.
    asked = [i.rsplit(" ", 1)[0] if i.count(" ") == 8 else i for i in items]
    docs = [f"{prose(i, 60, 5000)} {item} {prose(i + 500, 60, 5000)}" for i, item in enumerate(asked)]
    known = contamination._Items(list(range(400)), items, 5, 80)
    assert {(row, item) for row, item, _ in contamination.find_items(pa.array(docs), known, 5, 80)} == {(i, i) for i in range(400)}


def test_items_below_five_words_are_found_as_runs_of_words(spark):
    draw = random.Random(5)
    docs = ODD + [" ".join(draw.choice("abcd") for _ in range(draw.randrange(1, 14))) for _ in range(150)]
    items = [" ".join(draw.choice("abcd") for _ in range(1 + i % 4)) for i in range(40)] + ["one", "two words", "", None, "no such run"]
    known = table(spark, items).withColumnRenamed("doc_id", "item_id")
    split = lambda t: WORD.findall((t or "").lower())
    holds = lambda doc, item: any(doc[i : i + len(item)] == item for i in range(len(doc) - len(item) + 1))
    expected = {(i, j) for i, d in enumerate(docs) for j, item in enumerate(items) if split(item) and holds(split(d), split(item))}
    found = contamination.contaminated(table(spark, docs), known).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected)
    # Such items may be common phrases, so no document goes for them.
    assert contamination.decontaminate(table(spark, docs), known).count() == len(docs)


@pytest.mark.parametrize("turned", [False, True])
def test_repeats_are_found_between_blocks_that_share_a_heading(spark, turned):
    plain = lambda i: prose(i).replace("ä", "")
    texts = [[plain(1)[:180] + plain(i)[:30] for i in own] for own in ([10, 11, 12, 13], [10], [11], [12], [13], [14])]
    # Each partition has blocks of its own.
    parts = spark.sparkContext.parallelize(texts[::-1] if turned else texts, len(texts))
    rows = parts.flatMap(lambda own: [(t, t) for t in own]).toDF("doc_id string, text string")
    kept = {(r["doc_id"], bytes(r["kept"]).decode()) for r in repeats.remove_repeats(rows).collect()}
    assert kept == {(t, "") for t in texts[0]} | {(texts[5][0], texts[5][0])}


def test_token_ids_give_every_text_back(spark):
    texts = ODD + [prose(1), " a  b\n\nc ", "the the theatre"]
    got = {r["doc_id"]: r for r in subwords.decode(subwords.encode(table(spark, texts))).collect()}
    assert [got[i]["decoded"] for i in range(len(texts))] == [t or "" for t in texts]
    assert got[0]["token_ids"] == []
    both = subwords.encode(table(spark, texts), with_text=True).collect()
    assert {r["doc_id"]: r for r in both} == got


def test_shared_prefixes_do_not_change_a_segmentation():
    with open(subwords.os.path.join(subwords.os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = subwords.Vocabulary(file.read())
    words = sorted({"▁the", "▁theatre", "▁then", "▁thé", "▁", "▁▁x", "▁theat"})
    assert vocabulary.segment(words) == [vocabulary.segment([w])[0] for w in words]


def test_secrets_have_exact_places(spark):
    texts = ODD + ['é password = "hunter22" x', "token: token: abcdefg", "AKIA" + "A1" * 8 + " \U0001f600 " + "0f" * 12, "api_key=short"]
    model = [0.0] * len(secret_scan.ALPHABET) ** 2
    found = secret_scan.find_secrets(table(spark, texts), model)
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in found.collect()}
    n = len(ODD)
    assert got == {i: [] for i in range(n)} | {n: [(0, 2, 22)], n + 1: [], n + 2: [(1, 0, 20), (2, 23, 47)], n + 3: []}
    masked = found.select("doc_id", secret_scan.mask(F.col("text"), F.col("secrets")).alias("m")).collect()
    assert {r["doc_id"]: r["m"] for r in masked}[n + 2] == "[access] \U0001f600 [hex]"


def test_markov_models_tell_random_runs_from_words(spark):
    draw = random.Random(3)
    noise = ["".join(draw.choice(secret_scan.ALPHABET[:62]) for _ in range(30)) for _ in range(200)]
    words = ["internationalisation", "responsibilities", "configurationmanager", "representative"] * 50
    model = secret_scan.train(spark.createDataFrame([(x, True) for x in noise[1:]] + [(x, False) for x in words] + [(None, None)], "value string, random boolean"))
    found = secret_scan.find_secrets(table(spark, [f"key {noise[0]} end", "an internationalisationmanager"]), model)
    assert {r["doc_id"]: len(r["secrets"]) for r in found.collect()} == {0: 1, 1: 0}


def test_language_model_counts_and_gains(spark):
    texts = ODD + [" ".join(f"{k}{random.Random(i).randrange(50)}{k}" for _ in range(1) for _ in range(80)) for i in range(60) for k in ("un", "der")]
    tokens = [WORD.findall((t or "").lower()) + ["\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    n, v = sum(counts.values()), len(counts)
    rows = language_model.score_texts(table(spark, texts), F.col("doc_id") % 5 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
    assert sum(r["score"] - r["base_score"] for r in rows) > 0


def test_forward_recursion_is_the_sum_over_all_paths():
    draw = np.random.default_rng(0)
    part = lambda *shape: (x := draw.random(shape)) / x.sum(-1, keepdims=True)
    model = language_model.Model(part(8), part(8, 8), part(8, language_model.CLASSES), None, 1, 1)
    classes, lengths = np.array([5, 9, 5, 7]), np.array([1, 3])
    first = model.first * model.emit[:, 9]
    paths = sum(first[a] * model.move[a, b] * model.emit[b, 5] * model.move[b, c] * model.emit[c, 7] for a in range(8) for b in range(8) for c in range(8))
    assert language_model.log_likelihoods(classes, lengths, model) == pytest.approx([math.log10(model.first @ model.emit[:, 5]), math.log10(paths)])


def test_expected_counts_are_those_of_whole_texts():
    draw = np.random.default_rng(3)
    part = lambda *shape: (x := draw.random(shape) ** 4) / x.sum(-1, keepdims=True)
    states, kinds = language_model.STATES, language_model.CLASSES
    model = language_model.Model(part(states), part(states, states), part(states, kinds), None, 1, 1)
    lengths = np.array([1, 63, 64, 65, 128, 129, 1000, 2, 300])
    classes = draw.integers(0, kinds, lengths.sum())
    first, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros((states, kinds))
    for own in np.split(classes, np.cumsum(lengths)[:-1]):
        ahead, back = [model.first * model.emit[:, own[0]]], [np.ones(states)]
        for c in own[1:]:
            ahead.append((x := ahead[-1] @ model.move * model.emit[:, c]) / x.sum())
        for c in own[:0:-1]:
            back.append((x := model.move @ (model.emit[:, c] * back[-1])) / x.sum())
        for t, (a, b) in enumerate(zip(ahead, back[::-1])):
            state = a * b / (a @ b)
            emit[:, own[t]] += state
            first += state * (t == 0)
            if t:
                moved = ahead[t - 1][:, None] * model.move * model.emit[:, own[t]] * b
                move += moved / moved.sum()
    found = language_model.expected_counts(classes, lengths, model)
    assert found == pytest.approx(np.concatenate([first, move.ravel(), emit.ravel()]))
    assert found[states : states + states**2].sum() == pytest.approx((lengths - 1).sum())


def test_languages_are_learned(spark):
    kinds = {"aa": "der die und nicht", "bb": "the of and with"}
    rows = [(" ".join(random.Random(i).choices(words.split(), k=30)), lang) for i in range(40) for lang, words in kinds.items()]
    model = language.fit(spark.createDataFrame(rows + [(None, "aa"), ("x", None)], "text string, lang string"))
    docs = table(spark, ["und nicht der", "with the and", None, "", "12 !?", "中"])
    got = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert [got[i]["lang_pred"] for i in range(5)] == ["aa", "bb", "und", "und", "und"] and got[5]["lang_pred"] != "und"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language.fit(spark.createDataFrame([], "text string, lang string")) is None
    assert {r["lang_pred"] for r in language.identify_languages(docs, None).collect()} == {"und"}


def test_a_language_with_many_copies_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "PER_LANGUAGE", 30)
    rows = [(" ".join(random.Random(i).choices("der die und nicht".split(), k=30)), "aa") for i in range(20)] * 300
    rows += [(" ".join(random.Random(i).choices("the of and with".split(), k=30)), "bb") for i in range(20)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert language.predict(pa.array(["und nicht der", "with the and"]), model)[0] == ["aa", "bb"]


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = [list(map(float, x)) for x in draw.normal(size=(600, 12)) * draw.uniform(0.5, 2, (600, 1))]
    vectors[5] = vectors[6] = vectors[7] = vectors[0]
    odd = [None, [0.0] * 12, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, []]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = neighbours.nearest(rows, F.col("vec_id") % 20 == 0, k=5).toPandas()
    hits, x = 0, np.array(vectors)
    for query in range(0, 600, 20):
        score = x @ x[query]
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -score))[:5]) & set(got[got.query_id == query].vec_id))
    assert hits >= 0.9 * 5 * 30 and len(got) == 150
    assert neighbours.nearest(rows.where("false"), F.lit(True)).count() == 0


def test_vectors_loaded_twice_are_found_once(spark):
    draw = np.random.default_rng(6)
    vectors = {i: list(map(float, x)) for i, x in enumerate(draw.normal(size=(40, 6)))}
    rows = [(i, v) for i, v in vectors.items() for _ in range(3 if i < 15 else 1)] + [(39, vectors[1])]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=10).collect()
    score = {i: np.dot(v, vectors[0]) for i, v in vectors.items() if i}
    score[39] = max(score[39], score[1])
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"])] == sorted(score, key=lambda i: (-score[i], i))[:10]


def test_licences_whole_and_on_a_line(spark):
    known = licence_scan.known_licences(spark)
    mit = next(r["text"] for r in known.collect() if r["text"].startswith("MIT License"))
    texts = ODD + [mit.upper().replace("COPYRIGHT (C) <YEAR>", "Copyright (c) 2020 someone"), "a\nreleased under the MIT licence\nb", "we like the MIT License."]
    found = licence_scan.find_licences(table(spark, texts), known).collect()
    assert {(r["doc_id"], r["licence"], r["whole"]) for r in found} == {(len(ODD), "MIT", True), (len(ODD) + 1, "MIT", False)}


def test_every_common_licence_is_found_whole(spark):
    known = licence_scan.known_licences(spark)
    starts = {
        "Apache-2.0": "Apache License Version 2.0, January 2004", "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2,", "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3,",
        "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1,", "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3,",
        "MPL-2.0": "Mozilla Public License Version 2.0", "CC0-1.0": "Creative Commons Legal Code CC0 1.0", "BSD-3-Clause": "BSD 3-Clause License Copyright",
        "BSD-2-Clause": "BSD 2-Clause License Copyright", "MIT": "MIT License Copyright", "ISC": "ISC License Copyright",
    }
    rows = [(r["licence"], r["text"]) for r in known.collect()]
    texts = [next(t for name, t in rows if name == licence and " ".join(t.split()).startswith(start)) for licence, start in starts.items()]
    # Short licences come with lines of any length below that of the owner.
    texts += ["\n\n".join(p if p.startswith("Copyright") else textwrap.fill(p, width) for p in t.split("\n\n")) for t in texts[-4:] for width in (50, 66, 79)]
    found = {(r["doc_id"], r["licence"]) for r in licence_scan.find_licences(table(spark, texts), known).where("whole").collect()}
    names = list(starts)
    assert found == set(enumerate(names + [n for n in names[-4:] for _ in range(3)]))
    digests = known.select("licence", F.explode(licence_scan.digests(F.col("text"))).alias("digest"))
    assert digests.groupBy("digest").agg(F.count_distinct("licence").alias("n")).where("n > 1").count() == 0


@pytest.mark.parametrize("width", [45, 60, 71, 100])
def test_licences_are_found_with_lines_broken_anew(spark, width):
    known = licence_scan.known_licences(spark)
    rows = [(r["licence"], r["text"]) for r in known.collect() if len(r["text"]) > 600]
    paragraphs = ["\n\n".join(textwrap.fill(p, width) for p in re.split(r"\n\s*\n", text)) for _, text in rows]
    lines = ["\n".join(textwrap.fill(line, width) for line in text.split("\n")) for _, text in rows]
    found = {(r["doc_id"], r["licence"]) for r in licence_scan.find_licences(table(spark, paragraphs + lines), known).where("whole").collect()}
    assert found == set(enumerate([licence for licence, _ in rows] * 2))


def test_places_of_a_licence_are_counted_once(spark):
    line = "Released under the MIT License."
    found = licence_scan.find_licences(table(spark, [f"{line}\na\n{line}\nb", f"(c) 2020 A\n{line}"]), licence_scan.known_licences(spark)).collect()
    # The second text is a paragraph that is the licence, and has a line that is.
    assert {(r["doc_id"], r["licence"], r["whole"], r["places"]) for r in found} == {(0, "MIT", False, 2), (1, "MIT", True, 2)}


def test_resampling_prefers_texts_like_the_target(spark):
    texts = ODD + ["good fine words here " * 90] * 20 + ["bad poor junk there " * 90] * 20
    docs = table(spark, texts)
    target = resampling.target_texts(docs, docs.where(F.col("doc_id").between(len(ODD), len(ODD) + 19)))
    chosen = resampling.resample(docs, resampling.log_ratios(target, docs), 20 / len(texts))
    assert {r["doc_id"] for r in chosen.collect()} == set(range(len(ODD), len(ODD) + 20))


def test_resampling_weights_and_draws_against_brute_force(spark):
    texts = ODD + [prose(i, 30 + i, 12) for i in range(60)]
    docs, good = table(spark, texts), set(range(20, 45))

    def features(text):
        words = WORD.findall((text or "").lower())
        return Counter(words) + Counter(zip(words, words[1:]) if len(words) > 1 else [tuple(words)] * len(words))

    own = [features(t) for t in texts]
    everything, target = sum(own, Counter()), sum((own[i] for i in good), Counter())
    chance = lambda counts, f: (counts[f] + 1) / (counts.total() + resampling.BUCKETS)
    weight = [sum(n * math.log(chance(target, f) / chance(everything, f)) for f, n in o.items()) for o in own]
    labels = spark.createDataFrame([(i,) for i in good] * 2 + [(None,), (999,)], "doc_id long")
    ratios = resampling.log_ratios(resampling.target_texts(docs, labels), docs)
    rows = {r["doc_id"]: r for r in resampling.resample(docs, ratios, 1.0).collect()}
    assert len(rows) == len(texts) and all(rows[i]["log_weight"] == pytest.approx(w, abs=1e-9) for i, w in enumerate(weight))
    drawn = [r["doc_id"] for r in resampling.resample(docs, ratios, 0.25).collect()]
    assert sorted(drawn) == sorted(sorted(rows, key=lambda i: (-rows[i]["draw"], i))[: round(0.25 * len(texts))])
    assert resampling.target_texts(docs, labels, most=7).count() == 7


def test_graphs_of_every_small_size_find_the_nearest():
    for size in (1, 2, 5, 23, 24, 65, 70, 600):
        vectors = np.random.default_rng(size).normal(size=(size, 8)).astype(np.float32)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        found = neighbours.search_graph(vectors, vectors, neighbours.build_graph(vectors))
        assert (found[:, 0] == np.arange(size)).mean() >= 0.98
