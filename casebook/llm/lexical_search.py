"""Exact ranked search for texts by their words, over ball trees of sparse vectors.

A document is a vector with one whole number for each asked term that it holds,
an item a vector of term weights, and a document's score their inner product.
Every batch of documents becomes a ball tree.  No document of a ball can score
more than the ball's centre does plus the item's length times the radius, so
balls are visited from the highest bound down until no bound reaches the best
scores found so far.  Leaves are scored in whole numbers.  A task keeps those best
scores from one tree to the next, and only its best documents leave it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.session import ensure_checkpoint_dir

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
LEAF = 64
# Distinct terms of items, about, that are searched for in one pass over the documents.
BLOCK_TERMS = 200_000
# Length part of the score in percent, and the scale of term counts.
_LENGTH_SHARE, _COUNT_SCALE, _LENGTH_SCALE = 90, 1000, 8
_UNIT = 1_000_000_000


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other than ASCII characters, with A-Z as a-z."""
    return _TERM.findall((text or "").encode().lower())


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([sorted(set(terms(text.as_py()))) for text in batch.column(1)], pa.list_(pa.binary()))
        yield pa.RecordBatch.from_arrays([batch.column(0), found], ["item", "terms"])


def _term_counts(vocabulary):
    """For each document the number of its terms, and which terms of the vocabulary it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = vocabulary.value
        for batch in batches:
            sizes, held, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                own = terms(text.as_py())
                sizes.append(len(own))
                known = [(codes[term], n) for term, n in Counter(own).items() if term in codes]
                held += [code for code, _ in known]
                counts += [n for _, n in known]
                ends.append(len(held))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (held, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "size", "codes", "counts"])

    return run


@dataclass
class Vectors:
    """Sparse vectors of whole numbers: vector i has ``values`` at the places ``codes`` from ``starts[i]`` to ``starts[i + 1]``.

    None is empty.
    """

    starts: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return Vectors(starts, self.codes[at], self.values[at])

    def products(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of every vector with a dense one."""
        return np.add.reduceat(dense[self.codes] * self.values, self.starts[:-1])


@dataclass
class Ball:
    """A part of a tree: its centre as places and values, its radius, its rows, and either its two halves or its vectors."""

    places: np.ndarray
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    halves: tuple[Ball, Ball] | None = None
    vectors: Vectors | None = None


def build_tree(vectors: Vectors, width: int, rows: np.ndarray | None = None) -> Ball:
    """A ball tree whose leaves hold at most ``LEAF`` vectors, halved by nearness to two vectors far apart."""
    rows = np.arange(len(vectors.starts) - 1) if rows is None else rows
    sums = np.bincount(vectors.codes, weights=vectors.values, minlength=width)
    places = np.flatnonzero(sums)
    centre = np.zeros(width)
    centre[places] = sums[places] / len(rows)
    squares = np.add.reduceat(vectors.values.astype(float) ** 2, vectors.starts[:-1])
    far = lambda point: squares - 2 * vectors.products(point) + point @ point
    from_centre = far(centre)
    # Distances come from differences of large numbers, so the radius is widened by far more than those can be off.
    radius = float(np.sqrt(max(from_centre.max(), 0) + 1e-9 * (squares.max() + centre @ centre)))
    if len(rows) <= LEAF:
        return Ball(places, centre[places], radius, rows, vectors=vectors)

    def point(row: int) -> np.ndarray:
        dense = np.zeros(width)
        own = slice(vectors.starts[row], vectors.starts[row + 1])
        dense[vectors.codes[own]] = vectors.values[own]
        return dense

    one = point(int(from_centre.argmax()))
    from_one = far(one)
    order = np.argsort(from_one - far(point(int(from_one.argmax()))), kind="stable")
    halves = [np.sort(order[: len(order) // 2]), np.sort(order[len(order) // 2 :])]
    return Ball(places, centre[places], radius, rows, tuple(build_tree(vectors.take(h), width, rows[h]) for h in halves))


class Best:
    """The ``k`` highest-scoring ids, each once, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further id must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        order = np.lexsort((ids, -scores))
        # An id's first place in the order is its best one.
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])][: self.k]
        self.ids, self.scores = ids[order], scores[order]


def search_tree(tree: Ball, ids: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Bring ``best`` up to date with the documents of a tree, for an item with these term weights."""
    length = float(np.sqrt((weights.astype(float) ** 2).sum()))
    # Rounding up by more than the sums can be off keeps every bound a true one.
    bound = lambda ball: (float(weights[ball.places] @ ball.centre) + length * ball.radius) * (1 + 1e-9) + 1
    queue, pushed = [(-bound(tree), 0, tree)], 0
    while queue and -queue[0][0] >= best.least:
        ball = heappop(queue)[2]
        if ball.halves is None:
            best.add(ids[ball.rows], ball.vectors.products(weights))
            continue
        for half in ball.halves:
            pushed += 1
            heappush(queue, (-bound(half), pushed, half))


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, documents, all_terms = shared.value
        best = [Best(k) for _ in items]
        dense = np.zeros(len(weights), np.int64)
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            held, counts = batch.column(2), batch.column(3).flatten().to_numpy().astype(np.int64)
            lengths = held.value_lengths().to_numpy()
            size = np.repeat(100 - _LENGTH_SHARE + _LENGTH_SHARE * sizes * documents // max(all_terms, 1), lengths)
            values = _UNIT * counts // (_COUNT_SCALE * counts + _LENGTH_SCALE * size)
            vectors = Vectors(np.concatenate([[0], np.cumsum(lengths)]), held.flatten().to_numpy(), values)
            if not len(ids):
                continue
            tree = build_tree(vectors, len(weights))
            for own, found in zip(items, best):
                dense[own] = weights[own]
                search_tree(tree, ids, dense, found)
                dense[own] = 0
        rows = np.repeat(np.arange(len(items)), [len(b.ids) for b in best])
        found = [np.concatenate([np.zeros(0, np.int64), *x]) for x in ([b.ids for b in best], [b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, found)], ["item", "id", "score"])

    return run


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item, id, score``: the best documents of each task for every item of a block."""
    spark = docs.sparkSession
    asked = items.collect()
    codes = {term: i for i, term in enumerate(sorted({bytes(t) for row in asked for t in row["terms"]}))}
    vocabulary = spark.sparkContext.broadcast(codes)
    counted = docs.mapInArrow(_term_counts(vocabulary), "id long, size long, codes array<int>, counts array<int>").checkpoint()
    documents, all_terms = counted.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = np.zeros(len(codes))
    for row in counted.select(F.explode("codes").alias("code")).groupBy("code").count().collect():
        holders[row["code"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)
    places = [np.array([codes[bytes(t)] for t in row["terms"]], np.int64) for row in asked]
    shared = spark.sparkContext.broadcast((places, weights, documents, all_terms))
    found = counted.where("id is not null and size(codes) > 0").mapInArrow(_search(shared, k), "item long, id long, score long")
    names = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(asked)], "item long, name long")
    return found.join(F.broadcast(names), "item").select(F.col("name").alias("item"), "id", "score")


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text",
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """``item_col, rank, id_col, score``: the ``k`` documents that fit each item's text best.

    The score sums over the item's distinct terms the term's weight, which is higher for terms
    in few documents, times a part that grows with the term's count in the
    document and falls with the document's length.  Only scores above 0 count; ties go to the smaller id.

    Null texts have no terms, and items without terms no results.  Rows that repeat an
    item's id are one item with the terms of all.  Rows that repeat a document's id count
    one by one in the statistics, but a document is named once for an item, with its
    best score.  Rows without an id are not returned.  Other columns are
    ignored; without documents or items there are no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).where("item is not null")
    held = asked.mapInArrow(_item_terms, "item long, terms array<binary>")
    merged = held.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where("size(terms) > 0").checkpoint()
    blocks = -(-(merged.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms)
    found = spark.createDataFrame([], "item long, id long, score long")
    for block in range(blocks):
        found = found.union(_search_block(texts, merged.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), k))
    best = found.groupBy("item", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"
    )
