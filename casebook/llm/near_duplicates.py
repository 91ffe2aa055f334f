"""Near-duplicate documents by circulant MinHash, with every link confirmed on full shingle sets.

1. Each text becomes a set of word runs, known by a digest of the set, and a
   MinHash signature cut into bands.  Texts with equal sets count as one
   from here on.
2. Representatives that share a band are tied to the least of them.  The tied
   groups hold, but for a chance below 1e-4 a pair, all links.
3. Within a group the links are settled on the full sets: from each text, those
   not reached yet are compared with it.  A large group is dealt into blocks and
   every two blocks meet in one task, so that no task holds a whole large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.broadcasts import filtered
from casebook.llm.components import components
from casebook.llm.minhash import band_keys, signature
from casebook.llm.words import mix, pieces, shingles
from casebook.session import ensure_checkpoint_dir

BANDS, BAND_ROWS = 32, 6
# Shingles that one task compares at a time, about; a group with more is dealt into blocks.
BLOCK_SHINGLES = 400_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for piece in pieces(texts):
        hashes, offsets = shingles(piece, words)
        for i in range(len(piece)):
            own = np.sort(hashes[offsets[i] : offsets[i + 1]])
            if len(own) > 1:
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            yield own


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, digests = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            signatures = np.zeros((n, BANDS * BAND_ROWS), np.uint32)
            for i, own in enumerate(shingle_sets(batch.column("text"), words)):
                sizes[i] = len(own)
                if len(own):
                    digests[0, i], digests[1, i] = mix(own).sum(), mix(own ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()
                    signatures[i] = signature(own, BANDS * BAND_ROWS)
            keys = band_keys(signatures, BAND_ROWS)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(sizes), *map(pa.array, digests.view(np.int64)), bands],
                ["id", "text_hash", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([own.tobytes() for own in shingle_sets(batch.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("group", "pair", "set")] + [sets], ["group", "pair", "set", "shingles"])

    return run


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the least id reachable over links of ``percent`` similarity or more."""
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    found, marked = ids.copy(), np.zeros(len(values), bool)
    left = np.argsort(ids, kind="stable")
    while len(left):
        label, stack, left = ids[left[0]], [left[0]], left[1:]
        while stack:
            at = stack.pop()
            found[at] = label
            own = codes[offsets[at] : offsets[at + 1]]
            # Sets of too different a size can't be linked.
            near = left[(100 * np.minimum(sizes[left], sizes[at]) >= percent * np.maximum(sizes[left], sizes[at]))]
            if not len(near):
                continue
            marked[own] = True
            spans = np.repeat(offsets[near] - np.concatenate([[0], np.cumsum(sizes[near])[:-1]]), sizes[near])
            hits = marked[codes[spans + np.arange(len(spans))]]
            shared = np.add.reduceat(hits, np.concatenate([[0], np.cumsum(sizes[near])[:-1]]), dtype=np.int64)
            marked[own] = False
            joined = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
            if len(joined):
                stack.extend(joined)
                left = left[~np.isin(left, joined)]
    return found


def _confirm(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        return pa.table({"a": ids, "b": linked(ids, sets, percent)})

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``id_col, n_shingles, component_id, kept, text_hash`` for every document.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more (meant for 80 and above).  ``component_id`` is the
    least id reachable over links, and ``kept`` marks the document that has it.
    A text with fewer words is one shingle; a null or blank text has none and is
    linked with nothing.  Rows that repeat an id are documents of their own, told
    apart by ``text_hash``, Spark's ``xxhash64`` of the text; other
    columns are ignored.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    sketches = texts.mapInArrow(
        _sketches(words), "id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>"
    ).checkpoint()
    # An empty set, or a document without an id, is linked with nothing.
    taking_part = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    # Equal sets are one from here on: numbered, with the least of their documents to stand for them.
    sets = sketches.where(taking_part).groupBy("set_a", "set_b").agg(F.min(F.struct("id", "text_hash")).alias("first"))
    sets = sets.select("set_a", "set_b", "first.*", F.monotonically_increasing_id().alias("set")).checkpoint()
    firsts = sketches.join(sets, ["set_a", "set_b", "id", "text_hash"]).select("set", "id", "n_shingles", "bands")
    buckets = firsts.select(F.struct("id", "set").alias("member"), F.explode("bands").alias("band"))
    # A group's oldest text shares most bands with its copies, so led by it they are tied to one text, not to many.
    leads = buckets.groupBy("band").agg(F.min("member").alias("lead"), F.max("member").alias("last")).where("lead != last")
    ties = buckets.join(leads, "band").where("member != lead").select(F.col("member.set").alias("a"), F.col("lead.set").alias("b"))
    groups = components(ties).select(F.col("node").alias("set"), F.col("component").alias("group"))

    sized = groups.join(firsts.select("set", "n_shingles").distinct(), "set")
    blocks = sized.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    # A block meets itself in its pairs with the others.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != own) | (F.col("blocks") == 1))
    pairs = F.transform(others, lambda x: F.least(x, own) * F.col("blocks") + F.greatest(x, own))
    dealt = groups.join(blocks, "group").join(sets.select("set", "id", "text_hash"), "set")
    dealt = dealt.select("group", "set", "id", "text_hash", pairs.alias("pairs")).checkpoint()
    wanted = filtered(texts, dealt, ["id", "text_hash"])
    confirmed = (
        wanted.join(dealt, ["id", "text_hash"]).select("group", F.explode("pairs").alias("pair"), "set", "text")
        .mapInArrow(_sets(words), "group long, pair int, set long, shingles binary")
        .groupBy("group", "pair").applyInArrow(_confirm(percent), "a long, b long")
    )
    final = components(confirmed.where("a != b")).select(F.col("node").alias("set"), "component")
    joined = sets.join(final, "set", "left").withColumn("component", F.coalesce("component", "set"))
    least = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    named = joined.join(least, "component").select("set_a", "set_b", "component_id")
    found = sketches.where(taking_part).join(named, ["set_a", "set_b"]).select("id", "n_shingles", "component_id", "text_hash")
    alone = sketches.where(~taking_part | F.col("id").isNull()).select("id", "n_shingles", "id", "text_hash")
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    return found.union(alone).select(F.col("id").alias(id_col), "n_shingles", "component_id", kept.alias("kept"), "text_hash")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of copies and near copies, as :func:`near_duplicates` links them.

    Rows that repeat both id and text count as copies; an id's other texts stay.  All columns
    stay as they are.  Rows are chosen by id and hash, so whole texts are only shuffled
    where very many rows go.
    """
    marked = near_duplicates(docs, id_col, text_col, words, percent).withColumnRenamed(id_col, "other_id")
    counted = marked.groupBy("other_id", "text_hash").agg(F.count("*").alias("n"), F.bool_and("kept").alias("kept"))
    rows = counted.where("n > 1 or not kept").checkpoint()
    # The table's own columns travel as one, so that none of them can clash with these.
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("hash"))
    keys = rows.select(F.col("other_id").alias("id"), F.col("text_hash").alias("hash"))
    single = filtered(keyed, keys, ["id", "hash"], "left_anti")
    same = F.col("id").eqNullSafe(F.col("other_id")) & (F.col("hash") == F.col("text_hash"))
    # A row that the filter let through by chance has no other of its id and text.
    left = filtered(keyed, keys, ["id", "hash"]).join(rows, same, "left").where("kept is null or kept")
    first = left.groupBy("id", "hash").agg(F.first("row").alias("row"))
    return single.select("row.*").union(first.select("row.*"))
