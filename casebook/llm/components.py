"""Connected components of a graph with whole-number nodes, in distributed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import ensure_checkpoint_dir

MAX_ROUNDS = 100


def _roots(pointers: DataFrame, max_rounds: int) -> DataFrame:
    """``node, component`` with every pointer followed to its end."""
    for _ in range(max_rounds):
        far = pointers.select(F.col("node").alias("near"), F.col("component").alias("far"))
        after = pointers.join(far, pointers["component"] == far["near"]).select("node", "near", "far").checkpoint()
        pointers = after.select("node", F.col("far").alias("component"))
        if after.where("near != far").isEmpty():
            return pointers
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, component`` for the end points of ``edges`` (``a``, ``b``); component: the least node reachable.

    Every round points each node at the least of its neighbours and itself,
    follows the pointers to their ends, and draws the nodes that meet there
    together.  Only edges between different ends stay for the next round, so
    the rounds shrink quickly.  They are written to the checkpoint folder, so a
    lost executor costs no earlier round.  Edges without an end are skipped.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    links = edges.where("a is not null and b is not null").select(*ordered).distinct().checkpoint()
    labels = None
    for _ in range(max_rounds):
        # Node b's least neighbour may be a, and a itself is less than b.
        ends = links.select("a", F.col("b").alias("node")).union(links.select("a", F.col("a").alias("node")))
        roots = _roots(ends.groupBy("node").agg(F.min("a").alias("component")), max_rounds)
        if labels is None:
            labels = roots
        else:
            further = roots.select(F.col("node").alias("component"), F.col("component").alias("further"))
            labels = labels.join(further, "component", "left").select("node", F.coalesce("further", "component").alias("component")).checkpoint()
        low = roots.select(F.col("node").alias("a"), F.col("component").alias("low"))
        high = roots.select(F.col("node").alias("b"), F.col("component").alias("high"))
        drawn = links.join(low, "a").join(high, "b").where("low != high")
        links = drawn.select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b")).distinct().checkpoint()
        if links.isEmpty():
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
