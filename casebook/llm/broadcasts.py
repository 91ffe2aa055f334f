"""Broadcasts that stay small however large the tables are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of a filter, kept in words of 64: some 10 MB on the driver and every executor, however many keys there are.
FILTER_BITS = 1 << 24


def filtered(rows: DataFrame, keys: DataFrame, columns: list[str], how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose ``columns`` may be among the ``keys``; with ``left_anti`` the others, which surely are not.

    Each key sets one bit, and only the bits are broadcast.  So a join of large rows to many keys
    needs to shuffle little more than the rows that match.  Nulls count as equal.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marks = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    return rows.join(F.broadcast(marks), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), how)
