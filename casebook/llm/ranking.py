"""Ranks of all rows of a large table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.session import ensure_checkpoint_dir


def numbered(rows: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``rows`` with their place from 1 in the given order as the column ``name``.

    Rows are dealt to tasks by range and sorted there; a row's place is its place
    in the range after the rows of all ranges before.  Rows that are equal in
    ``order`` get different places, in no set order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # A row's number holds the range in its upper 31 bits and the place within the range in the lower 33.
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = sorted_rows.withColumn(name, F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(name, 33)
    # One row for each range, so one task adds them up.
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col(name).bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), part == F.col("_part")).withColumn(name, place).drop("_part", "_start")
