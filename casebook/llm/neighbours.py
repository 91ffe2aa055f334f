"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Vectors are dealt to shards of bounded size.  A shard's graph is two flat arrays
for each level: the level's vectors and their neighbours.  Vectors enter a graph in
batches: each batch is searched for in the graph so far and linked both ways.  The
queries, in blocks, meet every shard, and the shards' results are merged.

Nearness is the inner product.  One more coordinate gives all stored vectors the
same length, so that the graph's order by angle is the order by inner product.
Equal vectors are stored once, with the ids that could appear in a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casebook.session import run_dir

SHARD_ROWS, QUERY_BLOCK = 20_000, 2_000
# Links of a vector, the share of a level that the next one holds, and the vectors kept in view while building and searching.
LINKS, THINNING, BUILD_WIDTH, SEARCH_WIDTH = 24, 16, 64, 128
_BATCH, _STEP = 500, 4


def _beam(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest found for each query by walking the graph, and their products; -1 where fewer."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, -1] = True  # the place of missing links
    near = np.full((n, width), -1)
    near[:, : entries.shape[1]] = entries[:, :width]
    seen[rows, near] = True
    product = np.where(near >= 0, np.einsum("qd,qkd->qk", queries, vectors[near]), -np.inf)
    fresh = near >= 0
    while fresh.any():
        best = np.argsort(np.where(fresh, -product, np.inf), axis=1)[:, :_STEP]
        open_now = np.take_along_axis(fresh, best, 1)
        np.put_along_axis(fresh, best, False, 1)
        found = np.where(open_now[:, :, None], links[np.take_along_axis(near, best, 1)], -1).reshape(n, -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[rows, found]] = -1
        seen[rows, found] = True
        gained = np.where(found >= 0, np.einsum("qd,qkd->qk", queries, vectors[found]), -np.inf)
        near, product = np.hstack([near, found]), np.hstack([product, gained])
        fresh = np.hstack([fresh, found >= 0])
        order = np.argsort(-product, axis=1, kind="stable")[:, :width]
        near, product, fresh = (np.take_along_axis(x, order, 1) for x in (near, product, fresh))
    return near, product


def _spread(own: np.ndarray, near: np.ndarray, product: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """``LINKS`` of the candidates, nearest first, preferring those nearer to the vector than to one already chosen."""
    between = np.einsum("nkd,njd->nkj", vectors[near], vectors[near])
    chosen = np.zeros(near.shape, bool)
    for k in range(near.shape[1]):
        hidden = (chosen & (between[:, k] > product[:, k, None])).any(1)
        chosen[:, k] = (near[:, k] >= 0) & (near[:, k] != own) & ~hidden & (chosen.sum(1) < LINKS)
    rank = np.where(chosen, 0, 1) + np.where((near < 0) | (near == own[:, None].ravel()[:, None]), 2, 0)
    order = np.argsort(rank, axis=1, kind="stable")[:, :LINKS]
    links = np.full((len(near), LINKS), -1)  # also where there are fewer candidates than links
    links[:, : order.shape[1]] = np.where(np.take_along_axis(rank, order, 1) < 2, np.take_along_axis(near, order, 1), -1)
    return links


def build_level(vectors: np.ndarray) -> np.ndarray:
    """The neighbour array of one level; -1 marks a missing link."""
    n = len(vectors)
    links = np.full((n + 1, LINKS), -1)
    for begin in range(0, n, _BATCH):
        new = np.arange(begin, min(begin + _BATCH, n))
        products = vectors[new] @ vectors[new].T
        width = min(BUILD_WIDTH, len(new))
        beside = np.argsort(-products, axis=1)[:, :width]
        near, product = new[beside], np.take_along_axis(products, beside, 1)
        if begin:
            entries = np.linspace(0, begin - 1, min(begin, 16)).astype(int)
            old, old_product = _beam(vectors[new], vectors, links, np.tile(entries, (len(new), 1)), BUILD_WIDTH)
            near, product = np.hstack([near, old]), np.hstack([product, old_product])
            order = np.argsort(-product, axis=1, kind="stable")[:, :BUILD_WIDTH]
            near, product = np.take_along_axis(near, order, 1), np.take_along_axis(product, order, 1)
        links[new] = _spread(new, near, product, vectors)
        # Links back: every vector named by a new one chooses anew among its links and the new ones.
        source, target = np.repeat(new, LINKS), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", vectors[source], vectors[target]), target))
        source, target = source[order], target[order]
        named, first, many = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, many)
        more = np.full((len(named), LINKS), -1)
        more[np.repeat(np.arange(len(named)), many)[place < LINKS], place[place < LINKS]] = source[place < LINKS]
        both = np.sort(np.hstack([links[named], more]), axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        product = np.where(both >= 0, np.einsum("nd,nkd->nk", vectors[named], vectors[both]), -np.inf)
        order = np.argsort(-product, axis=1, kind="stable")
        links[named] = _spread(named, np.take_along_axis(both, order, 1), np.take_along_axis(product, order, 1), vectors)
    return links


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays from the lowest level up; a level holds the first vectors of the one below."""
    levels, n = [], len(vectors)
    while True:
        levels.append(build_level(vectors[:n]).astype(np.int32))
        if n <= THINNING * 4:
            return levels
        n //= THINNING


def search_graph(queries: np.ndarray, vectors: np.ndarray, levels: list[np.ndarray], width: int = SEARCH_WIDTH) -> np.ndarray:
    """The places of the vectors nearest to each query, from the top level down."""
    entries = np.zeros((len(queries), 1), int)
    for links in reversed(levels):
        entries, _ = _beam(queries, vectors[: len(links) - 1], links, entries[:, : width // 4], width)
    return entries


def _with_length(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest**2 - np.einsum("nd,nd->n", vectors, vectors), 0))
    return np.hstack([vectors, rest[:, None]]).astype(np.float32)


def _matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


def _index(longest: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        vectors = _matrix(table.column("vector"))
        levels = build_graph(_with_length(vectors, longest))
        return pa.table({
            "shard": table.column("shard").slice(0, 1), "vectors": pa.array([vectors.tobytes()], pa.binary()),
            "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
            "levels": pa.array([[x.tobytes() for x in levels]], pa.list_(pa.binary())),
        })

    return run


def _search(longest: float, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked, queries = np.array(row["query_ids"]), np.array(row["queries"], np.float64)
                vectors = np.frombuffer(row["vectors"]).reshape(-1, queries.shape[1])
                levels = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in row["levels"]]
                flat, out = _with_length(vectors, longest), []
                for i in range(0, len(asked), _BATCH):
                    part = np.hstack([queries[i : i + _BATCH], np.zeros((len(queries[i : i + _BATCH]), 1))]).astype(np.float32)
                    for query, own, near in zip(asked[i : i + _BATCH], queries[i : i + _BATCH], search_graph(part, flat, levels)):
                        near = near[near >= 0]
                        scores = (vectors[near] * own).sum(1)
                        # An id that has several vectors counts once, by the nearest.
                        best = {v: s for s, v in sorted(((s, v) for s, p in zip(scores, near) for v in row["ids"][p] if v != query))}
                        out.extend((query, v, s) for v, s in sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.int64()), pa.array([x[2] for x in out], pa.float64())],
                    ["query_id", "vec_id", "score"],
                )

    return run


def nearest(rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row with ``is_query``, the ``k`` others of largest inner product found.

    ``score`` is the inner product of the stored vectors in double precision;
    ties go to the smaller id.  Vectors that are null, zero, or hold a null or
    non-finite number take no part, nor do rows without an id; the others are of one length.  All of
    them are indexed.  Rows that repeat an id count once: as a result by their nearest vector, as a query with the best
    results of all their vectors.  Other columns are ignored, and an empty table gives no rows.
    """
    spark = rows.sparkSession
    vector = F.col("vector")
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & (F.size(vector) > 0) & F.exists(vector, lambda x: x != 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    folder = run_dir(spark, "neighbours")
    # Of equal vectors only the k + 1 smallest ids can be among a query's k nearest.
    first = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    distinct = usable.withColumn("copy", first).where(F.col("copy") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    distinct.write.parquet(f"{folder}/vectors")
    distinct = spark.read.parquet(f"{folder}/vectors")
    size = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    count, longest = distinct.agg(F.count("ids"), F.max(size)).first()
    shards = max(1, -(-count // SHARD_ROWS))
    place = F.xxhash64("ids")
    distinct.withColumns({"place": place, "shard": F.pmod(place, F.lit(shards))}).groupBy("shard").applyInArrow(
        _index(longest or 0.0), "shard long, vectors binary, ids array<array<long>>, levels array<binary>"
    ).write.parquet(f"{folder}/index")
    queries = usable.where("asks").select("id", "vector").distinct()
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    dealt = queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("q")
    ).select(F.col("q.id").alias("query_ids"), F.col("q.vector").alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    found = dealt.join(spark.read.parquet(f"{folder}/index"), "shard").mapInArrow(_search(longest or 0.0, k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
