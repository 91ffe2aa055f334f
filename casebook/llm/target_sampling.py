"""Draws texts whose n-grams are spread like those of a target collection.

Separators collapse to single spaces.  An overlapped regular-expression scan,
held to word edges by lookarounds, then gives the span of every run of words,
and the checksum of a span is its bucket.  A bucket's gain says how much more
common it is in the target than in the documents; a document's weight is the sum
of its gains.  Gumbel noise and the largest scores draw documents by weight,
without replacement.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.ranking import numbered
from casebook.session import ensure_checkpoint_dir

# Letters A-Z count as a-z; every other ASCII character but a letter or digit separates words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def spans(text: bytes, longest: int) -> Iterator[bytes]:
    """Every run of 1 to ``longest`` consecutive words of a UTF-8 text, its words joined by one space."""
    spaced = b" ".join(text.translate(_PLAIN).split())
    for words in range(1, longest + 1):
        run = regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (words - 1))
        for found in run.finditer(spaced, overlapped=True):
            yield found[0]


def _buckets(longest: int, buckets: int):
    kind = "h" if buckets <= 1 << 15 else "i"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ends, words = array(kind), [0], []
            for text in batch.column(1):
                data = (text.as_py() or "").encode()
                found.extend(crc32(span) % buckets for span in spans(data, longest))
                ends.append(len(found))
                # A text of n words has n runs of one word, n - 1 of two and so on.
                words.append(ends[-1] - ends[-2] if longest == 1 else len(data.translate(_PLAIN).split()))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, f"i{found.itemsize}")))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), lists], ["id", "words", "buckets"])

    return run


def _weights(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sums = np.concatenate([[0], np.cumsum(shared.value[lists.flatten().to_numpy()])]).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
            columns = [batch.column(0), batch.column(1), pa.array(np.diff(ends)), pa.array(np.diff(sums[ends]))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "words", "n_features", "weight"])

    return run


def _counts(features: DataFrame, buckets: int) -> np.ndarray:
    rows = features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect()
    counts = np.zeros(buckets)
    for row in rows:
        counts[row["bucket"]] = row["count"]
    return counts


def draw_like(
    docs: DataFrame, target: DataFrame, percent: int, longest: int = 2, buckets: int = 10_000, least_words: int = 20,
    seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``id_col, n_features, weight, score, rank`` for every document; ``rank`` is null for those not drawn.

    Of the documents with ``least_words`` words or more, ``percent`` in 100
    (rounded down) are drawn: those of highest score, ties to the smaller id.  A score is the
    weight, a thousandth of a natural logarithm being 1, plus noise that the
    document's id and ``seed`` fix.  ``target`` needs only the text column.

    Null and empty texts have no features and a weight of 0.  A row without an id
    counts in the statistics, but has no score and is never drawn.  Rows that repeat an id
    are documents of their own.  Other columns are ignored.  Without documents
    there are no rows; without target texts the weights tell only common words from rare ones.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    kind, small = docs.schema[id_col].dataType.simpleString(), "smallint" if buckets <= 1 << 15 else "int"
    scan = lambda texts: texts.mapInArrow(_buckets(longest, buckets), f"id {kind}, words long, buckets array<{small}>")
    # Texts are scanned once; their buckets take about a third of the room.
    features = scan(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).checkpoint()
    s = _counts(features, buckets)
    t = _counts(scan(target.select(F.lit(None).cast(kind).alias("id"), F.col(text_col).alias("text"))), buckets)
    gains = np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)
    shared = spark.sparkContext.broadcast(gains)
    weighed = features.mapInArrow(_weights(shared), f"id {kind}, words long, n_features long, weight long")

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    taking_part = F.col("id").isNotNull() & (F.col("words") >= least_words)
    drawn = features.where(taking_part).count() * percent // 100
    ranked = numbered(scored.withColumn("out", ~taking_part), F.col("out"), F.col("score").desc(), F.col("id"))
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
