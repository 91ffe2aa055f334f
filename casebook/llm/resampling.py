"""Chooses texts that resemble good ones, by importance resampling.

Two generative models give each word and word pair, hashed into ``BUCKETS``, its
chance in the target texts and in all texts.  A text's weight is the ratio of its
chances under the two; adding Gumbel noise to the logarithms and taking the
largest draws texts by weight, without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.ranking import numbered
from casebook.llm.words import Piece, pieces, shingles

BUCKETS = 1 << 16
# Target texts that the target model learns from, at most.
TARGET_TEXTS = 50_000


def _features(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and then all word pairs, and the text of each."""
    texts = np.arange(len(piece))
    words = np.repeat(texts, np.diff(piece.words))
    pairs, offsets = shingles(piece, 2)
    hashes = np.concatenate([piece.hashes, pairs])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([words, np.repeat(texts, np.diff(offsets))])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for piece in pieces(batch.column(0)):
            total += np.bincount(_features(piece)[0], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])


def _chances(docs: DataFrame, text_col: str) -> np.ndarray:
    """For each bucket its share of all words and word pairs of the texts, one count added to each."""
    counts = np.ones(BUCKETS)
    found = docs.select(text_col).mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[found["bucket"]] += found["n"]
    return counts / counts.sum()


def target_texts(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", most: int = TARGET_TEXTS) -> DataFrame:
    """The documents whose id is in ``good``; of more than ``most`` ids, those with the least hashes.

    So the target model learns from a bounded sample, whose ids are few enough to be sent to all tasks.
    """
    ids = good.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(F.xxhash64(id_col), id_col).limit(most)
    return docs.join(F.broadcast(ids), id_col, "left_semi")


def log_ratios(target: DataFrame, everything: DataFrame, text_col: str = "text") -> np.ndarray:
    """For each bucket the logarithm of its chance in the target texts over that in all texts."""
    return np.log(_chances(target, text_col)) - np.log(_chances(everything, text_col))


def _weigh(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [np.zeros(0)]
            for piece in pieces(batch.column(1)):
                buckets, text = _features(piece)
                weights.append(np.bincount(text, weights=shared.value[buckets], minlength=len(piece)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(weights))], ["id", "log_weight"])

    return run


def resample(docs: DataFrame, ratios: np.ndarray, share: float, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, log_weight, draw`` of the ``share`` of rows drawn by weight.

    ``draw`` is the log weight plus Gumbel noise from the id and ``seed``; the rows of largest draw are taken,
    ties by the smaller id.  A null or empty text has a log weight of 0.  Rows that repeat an id and text
    get the same draw and are taken one by one.  Other columns are ignored, and an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    weighed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _weigh(docs.sparkSession.sparkContext.broadcast(ratios)), f"id {kind}, log_weight double"
    )
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
    ranked = numbered(drawn, F.col("draw").desc(), F.col("id"))
    return ranked.where(F.col("rank") <= F.lit(round(share * docs.count()))).select(F.col("id").alias(id_col), "log_weight", "draw")
