"""Graph algorithms over DataFrames of nodes and edges.

``connected_components`` is a distributed min-label propagation with
pointer jumping: every round is a join and a grouped minimum, and the label
table is checkpointed to the session's checkpoint folder each round, so the
lineage stays short and a lost executor never forces a replay of earlier
rounds.  Graphs whose caller proves a small bound (a dictionary's
co-occurrence network) are solved in one task instead.  ``pagerank`` likewise solves graphs up to a node bound exactly in
a single task and uses a distributed power iteration above it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casebook.session import ensure_checkpoint_dir

MAX_ROUNDS = 200
# Graphs within both bounds (a few MB) are solved in one task; larger ones by rounds.
SMALL_GRAPH_NODES = 20_000
SMALL_GRAPH_EDGES = 200_000
DENSE_PAGERANK_MAX_NODES = 2000


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(
    nodes: DataFrame | None,
    edges: DataFrame,
    max_rounds: int = MAX_ROUNDS,
    small_nodes: int = SMALL_GRAPH_NODES,
    small_edges: int = SMALL_GRAPH_EDGES,
    max_nodes: int | None = None,
    max_edges: int | None = None,
) -> DataFrame:
    """``node, component, component_size`` with component = least node (by code point) of its component.

    ``nodes`` (optional) has a ``node`` column; ``edges`` has ``src`` and
    ``dst``.  Direction is ignored; endpoints missing from ``nodes`` are
    added, and a self-loop only adds its node.  The edge list is materialised
    once and solved by distributed rounds, whatever its size.

    ``max_nodes`` and ``max_edges`` are bounds the caller has proven (for
    example from a size-checked dictionary); when both are within the small
    bounds the graph goes straight to the one-task solver, without
    materialising or counting it first.
    """
    given = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    if max_nodes is not None and max_edges is not None and max_nodes <= small_nodes and max_edges <= small_edges:
        endpoints = given.select(F.col("src").alias("node")).union(given.select(F.col("dst").alias("node")))
        if nodes is not None:
            endpoints = nodes.select("node").union(endpoints)
        return _components_in_one_task(endpoints.where(F.col("node").isNotNull()), given.where(F.col("src") != F.col("dst")))
    given = _checkpoint(given.distinct())
    links = given.where(F.col("src") != F.col("dst"))
    endpoints = given.select(F.col("src").alias("node")).union(given.select(F.col("dst").alias("node")))
    if nodes is not None:
        endpoints = nodes.select("node").union(endpoints)
    all_nodes = _checkpoint(endpoints.where(F.col("node").isNotNull()).distinct())
    return _components_by_rounds(all_nodes, links, max_rounds)


def _union_find_group(pdf: pd.DataFrame) -> pd.DataFrame:
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for node in pdf.loc[pdf["kind"] == "n", "a"]:
        parent.setdefault(node, node)
    for a, b in pdf.loc[pdf["kind"] == "e", ["a", "b"]].itertuples(index=False):
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    roots = {n: find(n) for n in parent}
    sizes: dict[str, int] = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return pd.DataFrame(
        {"node": list(roots), "component": list(roots.values()), "component_size": [sizes[r] for r in roots.values()]}
    )


def _components_in_one_task(all_nodes: DataFrame, links: DataFrame) -> DataFrame:
    # Only for graphs whose node count was checked against a small bound.
    rows = all_nodes.select(
        F.lit(0).alias("g"), F.lit("n").alias("kind"), F.col("node").alias("a"), F.lit(None).cast("string").alias("b")
    ).union(links.select(F.lit(0).alias("g"), F.lit("e").alias("kind"), F.col("src").alias("a"), F.col("dst").alias("b")))
    return rows.groupBy("g").applyInPandas(_union_find_group, "node string, component string, component_size bigint")


def dense_ids(items: DataFrame, order_cols: list[str]) -> DataFrame:
    """Adds a dense 0-based ``rank`` in ``order_cols`` order without funnelling rows through one task.

    Rows are range-sorted and checkpointed; each partition's size is counted
    (one small row per partition), and a partition's offset plus the row's
    position inside it gives the rank.
    """
    placed = _checkpoint(
        items.orderBy(*order_cols).withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    )
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = placed.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return joined.withColumn("rank", F.col("_offset") + F.col("_mid") - F.col("_first")).drop(
        "_pid", "_mid", "_offset", "_first"
    )


def _components_by_rounds(all_nodes: DataFrame, links: DataFrame, max_rounds: int) -> DataFrame:
    # Number the nodes in name order, so the least id of a component is its least name
    # and every round aggregates fixed-width longs.
    ids = _checkpoint(dense_ids(all_nodes, ["node"]).select("node", F.col("rank").alias("id")))
    src_ids = ids.select(F.col("node").alias("src"), F.col("id").alias("s"))
    dst_ids = ids.select(F.col("node").alias("dst"), F.col("id").alias("d"))
    numbered = links.join(src_ids, "src").join(dst_ids, "dst").select("s", "d")
    both = _checkpoint(numbered.union(numbered.select(F.col("d").alias("s"), F.col("s").alias("d"))).distinct())
    labels = _checkpoint(ids.select(F.col("id").alias("n"), F.col("id").alias("label")))
    for _ in range(max_rounds):
        messages = both.join(labels, F.col("s") == F.col("n")).select(
            F.col("d").alias("n"), "label", F.lit(None).cast("long").alias("_own")
        )
        own = labels.select("n", "label", F.col("label").alias("_own"))
        proposed = own.union(messages).groupBy("n").agg(F.min("label").alias("label"), F.max("_own").alias("_own"))
        # Pointer jumping: a node may take the (previous) label of its label.
        hop = labels.select(F.col("n").alias("_via"), F.col("label").alias("_via_label"))
        jumped = proposed.join(hop, F.col("label") == F.col("_via"), "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("_via_label"), F.col("label"))).alias("label"), "_own"
        )
        updated = _checkpoint(jumped.withColumn("_changed", F.col("label") != F.col("_own")))
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.select("n", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    names = ids.select(F.col("id").alias("label"), F.col("node").alias("component"))
    members = labels.join(sizes, "label").join(names, "label")
    return members.join(ids.select(F.col("id").alias("n"), "node"), "n").select("node", "component", "component_size")


def _dense_pagerank_group(damping: float, undirected: bool = False):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        names = sorted(set(pdf.loc[pdf["kind"] == "n", "a"]))
        index = {name: i for i, name in enumerate(names)}
        n = len(names)
        if n == 0:
            return pd.DataFrame({"node": [], "rank": []})
        weights = np.zeros((n, n))
        for a, b, w in pdf.loc[pdf["kind"] == "e", ["a", "b", "w"]].itertuples(index=False):
            if a in index and b in index and a != b:
                weights[index[a], index[b]] += w
                if undirected:
                    weights[index[b], index[a]] += w
        out = weights.sum(axis=1)
        dangling = out <= 0
        trans = np.zeros((n, n))
        trans[~dangling] = weights[~dangling] / out[~dangling, None]
        # r = (1-d)/N + d * (P^T r + (dangling . r)/N); with sum(r) = 1 this is linear.
        system = np.eye(n) - damping * trans.T - (damping / n) * np.outer(np.ones(n), dangling.astype(float))
        ranks = np.linalg.solve(system, np.full(n, (1.0 - damping) / n))
        ranks = ranks / ranks.sum()
        return pd.DataFrame({"node": names, "rank": ranks})

    return solve


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    undirected: bool = False,
    tol: float = 1e-12,
    max_rounds: int = 500,
    max_nodes: int | None = None,
) -> DataFrame:
    """``node, rank``: the PageRank vector of a weighted graph (ranks sum to 1).

    Dangling nodes spread their rank evenly.  ``edges`` has ``src``, ``dst``
    and ``weight``; with ``undirected`` each edge counts in both directions.
    ``max_nodes`` is a bound on the node count the caller has proven (for
    example a size-checked dictionary); within the dense limit the graph goes
    straight to the one-task solver without being materialised or counted.
    """
    if max_nodes is not None and max_nodes <= DENSE_PAGERANK_MAX_NODES:
        node_list = nodes.select("node").where(F.col("node").isNotNull()).distinct()
        links = edges.select("src", "dst", F.col("weight").cast("double").alias("weight")).where(F.col("src") != F.col("dst"))
        return _pagerank_dense(node_list, links, damping, undirected)
    # Materialise the (small) edge list once; both directions and the node count reuse it.
    weighted = _checkpoint(edges.select("src", "dst", F.col("weight").cast("double").alias("weight")))
    if undirected:
        weighted = weighted.union(weighted.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    weighted = weighted.where(F.col("src") != F.col("dst"))
    node_list = nodes.select("node").where(F.col("node").isNotNull()).distinct()
    n = node_list.count()
    if n <= DENSE_PAGERANK_MAX_NODES:
        return _pagerank_dense(node_list, weighted, damping)
    return _pagerank_iterative(node_list, weighted, damping, n, tol, max_rounds)


def _pagerank_dense(node_list: DataFrame, weighted: DataFrame, damping: float, undirected: bool = False) -> DataFrame:
    # The graph is bounded (checked by the caller), so one task holds it.
    rows = node_list.select(
        F.lit(0).alias("g"), F.lit("n").alias("kind"), F.col("node").alias("a"),
        F.lit(None).cast("string").alias("b"), F.lit(None).cast("double").alias("w"),
    ).union(
        weighted.groupBy("src", "dst").agg(F.sum("weight").alias("w")).select(
            F.lit(0).alias("g"), F.lit("e").alias("kind"), F.col("src").alias("a"), F.col("dst").alias("b"), "w"
        )
    )
    return rows.groupBy("g").applyInPandas(_dense_pagerank_group(damping, undirected), "node string, rank double")


def _pagerank_iterative(
    node_list: DataFrame, weighted: DataFrame, damping: float, n: int, tol: float, max_rounds: int
) -> DataFrame:
    out_weight = weighted.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = _checkpoint(
        weighted.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    )
    dangling = _checkpoint(node_list.join(out_weight, F.col("node") == F.col("src"), "left_anti"))
    ranks = _checkpoint(node_list.select("node", F.lit(1.0 / n).alias("rank")))
    for _ in range(max_rounds):
        contrib = trans.join(ranks, F.col("src") == F.col("node")).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("_c")
        )
        lost = ranks.join(dangling, "node", "left_semi").agg(F.sum("rank")).first()[0] or 0.0
        updated = _checkpoint(
            node_list.join(contrib, F.col("node") == F.col("dst"), "left").select(
                "node",
                (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce(F.col("_c"), F.lit(0.0)) + F.lit(lost / n))).alias("rank"),
            )
        )
        previous = ranks.select("node", F.col("rank").alias("_old"))
        delta = updated.join(previous, "node").agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = updated
        if delta is None or delta < tol:
            return ranks
    raise RuntimeError(f"pagerank did not converge in {max_rounds} rounds")
