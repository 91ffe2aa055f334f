"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Letters are lower-cased and all else counts as a space; runs of two and three
characters are hashed into ``FEATURES`` columns.  Document frequencies come from
every labelled text.  The weights are trained with follow-the-regularised-leader
and elastic-net penalties on at most about ``PER_LANGUAGE`` texts of each language, and a
temperature is then fitted on texts kept apart, so that scores are probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
PER_LANGUAGE = 1500
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.02
UNKNOWN = "und"
# Characters hashed at a time.
_SPAN = 250_000
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    return _letters[0]


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each hashed n-gram occurs; None without a letter."""
    total, any_letter = np.zeros(FEATURES, np.int64), False
    for begin in range(0, len(text), _SPAN):
        # Spans overlap by two characters, so that no n-gram is lost; the shared pair counts once.
        lead = 2 if begin else 0
        codes = np.frombuffer(text[begin - lead : begin + _SPAN].lower().encode("utf-32-le", "replace"), np.uint32)
        letters = _is_letter()[codes]
        any_letter |= bool(letters.any())
        codes = np.where(letters, codes, np.uint32(32))
        if not lead:
            codes = np.concatenate([[np.uint32(32)], codes])
        twos = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
        threes = twos[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
        total += np.bincount((threes ^ (threes >> 15)) & (FEATURES - 1), minlength=FEATURES)
        total += np.bincount(((twos ^ (twos >> 15)) & (FEATURES - 1))[1 if lead else 0 :], minlength=FEATURES)
    return total if any_letter else None


def _weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns that occur, and their TF-IDF values at length 1."""
    at = np.flatnonzero(counts)
    values = counts[at] * idf[at]
    return at, values / np.sqrt(values @ values)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            counts = ngram_counts(text.as_py() or "")
            if counts is not None:
                seen += counts > 0
                texts += 1
    if texts:
        # The last row carries the number of texts.
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(seen, texts))], ["feature", "n"])


def train(rows: list[tuple[tuple[np.ndarray, np.ndarray], int]], languages: int) -> tuple[np.ndarray, float]:
    """Weights by language, and the temperature; rows: features and the language's number."""
    order = np.random.default_rng(8).permutation(len(rows))
    apart = order[: len(rows) // 5] if len(rows) >= 50 else order[:0]
    z, n = np.zeros((FEATURES, languages)), np.zeros((FEATURES, languages))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for i in order[len(apart) :]:
            (at, x), language = rows[i]
            w = weights(at)
            error = softmax(x @ w)
            error[language] -= 1
            g = x[:, None] * error[None, :]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    w = weights(slice(None))
    if not len(apart):
        return w, 1.0
    logits, truth = np.array([rows[i][0][1] @ w[rows[i][0][0]] for i in apart]), np.array([rows[i][1] for i in apart])
    tried = np.exp(np.linspace(np.log(0.02), np.log(5), 60))
    loss = [-np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in tried]
    return w, float(tried[int(np.argmin(loss))])


def _trainer(languages: list[str], idf: np.ndarray):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["lang", "text"])  # the same model whatever order rows arrive in
        rows = []
        for text, lang in zip(pdf["text"], pdf["lang"]):
            if (counts := ngram_counts(text)) is not None:
                rows.append((_weighted(counts, idf), languages.index(lang)))
        weights, temperature = train(rows, len(languages))
        return pd.DataFrame({"weights": [weights.tobytes()], "temperature": [temperature]})

    return run


def fit(labelled: DataFrame) -> dict | None:
    """A model from rows of ``text`` and ``lang``; rows with a null are skipped, and None comes of no rows.

    It learns as many languages as ``lang`` has values; the weights and counts, of a fixed size for each, pass the driver.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    # Copies of a text are drawn together and learned once, so they count once.
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    seen = np.zeros(FEATURES + 1)
    for r in rows.select("text").mapInArrow(_document_frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        seen[r["feature"]] = r["n"]
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, PER_LANGUAGE / sizes[k]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    sample = rows.where(draw < F.element_at(share, F.col("lang"))).dropDuplicates(["text", "lang"])
    model = sample.groupBy(F.lit("all")).applyInPandas(_trainer(languages, idf), "weights binary, temperature double").first()
    if model is None:
        return None
    return {"languages": languages, "idf": idf, "weights": np.frombuffer(model["weights"]).reshape(FEATURES, -1), "temperature": model["temperature"]}


def predict(texts: pa.Array, model: dict | None) -> tuple[list[str], list[float]]:
    """The language and score of each text."""
    names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    for i, text in enumerate(texts if model else ()):
        if (counts := ngram_counts(text.as_py() or "")) is not None:
            at, x = _weighted(counts, model["idf"])
            chances = softmax(x @ model["weights"][at] / model["temperature"])
            names[i], scores[i] = model["languages"][int(chances.argmax())], float(chances.max())
    return names, scores


def _predictor(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    return run


def in_known_language(docs: DataFrame, model: dict | None, least_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs``, all columns, without texts that are ``und`` or whose language has a score below ``least_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(batch.column(batch.schema.get_field_index(text_col)), shared.value)
            yield batch.filter(pa.array([n != UNKNOWN and s >= least_score for n, s in zip(names, scores)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def identify_languages(docs: DataFrame, model: dict | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` for every row of ``docs``, from its text alone.

    ``score`` is the calibrated probability of the language, 0 to 1.  A text that
    is null or has no letter, and every text without a model, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _predictor(shared), f"id {kind}, lang_pred string, score double"
    )
    return found.withColumnRenamed("id", id_col)
