"""Near-duplicate texts by SimHash, found over segments with one bit left out.

Two 64-bit fingerprints that differ in three bits or fewer differ in at most one
bit of their lower or of their upper half.  So each half is indexed 32 times,
every time without another of its bits: two halves that differ in at most one
bit agree in one of these variants.  Equal variants are joined and the
fingerprints compared in full.

Where very many fingerprints share a variant, their remaining bits are cut in the
same way again, so that no group is ever compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casebook.llm.components import components
from casebook.session import ensure_checkpoint_dir

BITS, NEAR = 64, 3
# Fingerprints with one variant in common that are compared with each other; with more, the other bits are cut again.
TOGETHER = 256
# A group of the fourth cut has four bits left out and four uncut ones, so at most 256 members: it is always compared.
_LAST_WIDTH = 8
_SEED = 42
_HASHES_AT_A_TIME = 1 << 14


def fingerprint(text: str | None, words: int) -> int:
    """A bit is set where over half of the hashes of the text's word runs have it set; 0 for a text without words."""
    own = (text or "").encode().lower().split()
    runs = zip(*(islice(own, i, None) for i in range(words))) if len(own) >= words else iter([own] if own else [])
    ones, total = np.zeros(BITS, np.int64), 0
    while hashes := [xxh64_intdigest(b" ".join(run), _SEED) for run in islice(runs, _HASHES_AT_A_TIME)]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(text.as_py(), words) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "print"])

    return run


def _variants(width: int) -> Column:
    """For each half of the ``width`` lowest bits of ``rest`` and each bit of it: the half without that bit, the bit, and the other half."""
    half = width // 2
    low = F.col("rest").bitwiseAND((1 << half) - 1)
    high = F.shiftrightunsigned("rest", half).bitwiseAND((1 << half) - 1)
    found = []
    for side, (own, other) in enumerate([(low, high), (high, low)]):
        for bit in range(half):
            without = own.bitwiseAND(((1 << half) - 1) ^ (1 << bit))
            found.append(
                F.struct(
                    F.xxhash64("key", F.lit(side * half + bit), without).alias("key"),
                    F.lit(bit == 0).alias("first"),
                    F.shiftright(own, bit).bitwiseAND(1).alias("left_out"),
                    other.alias("rest"),
                )
            )
    return F.explode(F.array(*found))


def near_prints(prints: DataFrame, together: int = TOGETHER) -> DataFrame:
    """All pairs ``a < b`` of the distinct numbers in the column ``print`` that differ in at most three bits."""
    ensure_checkpoint_dir(prints.sparkSession)
    left = prints.select("print", F.lit(0).cast("long").alias("key"), F.col("print").alias("rest"))
    width, links = BITS, None
    while left is not None:
        cut = left.select("print", _variants(width).alias("v")).select("print", "v.*")
        shared = Window.partitionBy("key")
        grouped = cut.select(
            "*", F.count("*").over(shared).alias("n"), (F.min("left_out").over(shared) != F.max("left_out").over(shared)).alias("differ")
        )
        # Members that agree in the bit left out too meet in every variant of their half; the first is enough.
        grouped = grouped.where("n > 1 and (first or differ)").drop("first", "left_out", "differ").checkpoint()
        small = (F.col("n") <= together) | F.lit(width == _LAST_WIDTH)
        few = grouped.where(small)
        a, b = few.select("key", F.col("print").alias("a")), few.select("key", F.col("print").alias("b"))
        near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= NEAR)
        found = a.join(b, "key").where(near).select("a", "b").distinct()
        links = found if links is None else links.union(found)
        left, width = grouped.where(~small).drop("n"), width // 2
        if left.isEmpty():
            left = None
    return links.distinct()


def near_duplicates(docs: DataFrame, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row.

    Documents are linked if their fingerprints differ in at most three bits, and
    ``component_id`` is the least id reachable over links.  A text with fewer than
    ``words`` words is one run.  Null texts and texts without words have
    the fingerprint 0, which links them like any other.  A row without an id takes part; its
    group gets the least id of the others, or null.  Rows that repeat an id each
    give a row.  Other columns are ignored, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = texts.mapInArrow(_fingerprints(words), f"id {kind}, print long").checkpoint()
    # Copies share their fingerprint, so from here on a group of copies counts once.
    prints = marked.groupBy("print").agg(F.min("id").alias("least")).checkpoint()
    groups = components(near_prints(prints.select("print"))).withColumnRenamed("node", "print")
    joined = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(least, "component").select("print", "component_id")
    digits = F.lpad(F.lower(F.hex("print")), BITS // 4, "0")
    return marked.join(named, "print").select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")
