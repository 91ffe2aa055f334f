"""Benchmark decontamination: find short test items inside documents of any length.

MinHash compares sets well only when their sizes are alike.  So items are
partitioned by size into classes that double, and for each class a document is
seen through overlapping windows of about the class's size.  A window's signature is the
minimum of its two tiles' signatures, and a class's tiles are the minima of the
tiles of the class below, so every shingle is hashed once for all classes.
Windows that agree with an item in some coordinates name a candidate, which is
then confirmed on the exact share of the item's shingles that the document holds.

An item of few shingles is too small a part of any window for that.  It is looked
up by some of its shingles themselves: so many that no document can lack them all
and still hold the item.  An item too short for a single shingle is looked up as a run of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.minhash import _slices, places, signature
from casebook.llm.words import pieces, shingles

COORDINATES = 64
# Shingles in a tile of the smallest class; items with no more are looked up by their shingles.
TILE = 16
# Coordinates in which a window and an item must agree.  A window holding 80 % of an item agrees in 12 on average.
AGREE = 2
# Items searched for at a time; more items take more passes over the documents.
ITEM_BLOCK = 20_000
_FLAGS = 1 << 22


class _Items:
    """The items of one block: the short ones by their rarest shingles, the others with their signatures by size class.

    Items with fewer words than a shingle are ``phrases``, by their number of words; they are left out unless asked for.
    """

    def __init__(self, ids: list, texts: list[str | None], words: int, percent: int, phrases: bool = True):
        self.ids, self.sets, lengths = [], [], []
        for piece in pieces(pa.array(texts, pa.string())):
            hashes, offsets = shingles(piece, words)
            for i in range(len(piece)):
                length = int(piece.words[i + 1] - piece.words[i])
                if length >= words or (phrases and length):
                    self.ids.append(ids[piece.first + i])
                    self.sets.append(np.unique(hashes[offsets[i] : offsets[i + 1]]))
                    lengths.append(min(length, words))
        lengths = np.array(lengths, np.int64)
        self.phrases = {}
        for n in np.unique(lengths[lengths < words]):
            own = np.flatnonzero(lengths == n)
            self.phrases[int(n)] = _index(np.concatenate([self.sets[i] for i in own]), own)
        sizes = np.array([len(s) for s in self.sets], np.int64)
        self.short = self._rarest(np.flatnonzero((sizes <= TILE) & (lengths == words)), percent)
        classes = np.ceil(np.log2(np.maximum(sizes, TILE) / TILE)).astype(np.int64)
        self.classes = {}
        for c in np.unique(classes[classes > 0]):
            own = np.flatnonzero(classes == c)
            keys = coordinate_keys(np.array([signature(self.sets[i], COORDINATES) for i in own])).ravel()
            self.classes[int(c)] = _index(keys, np.repeat(own, COORDINATES))

    def _rarest(self, own: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An index of the shingles that fewest of the items ``own`` have, one more of each item than a document may lack."""
        values, at, counts = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *(self.sets[i] for i in own)]), return_inverse=True, return_counts=True
        )
        keys, owners, begin = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for i in own:
            size = len(self.sets[i])
            mine = at[begin : begin + size]
            begin += size
            chosen = mine[np.argsort(counts[mine], kind="stable")[: size * (100 - percent) // 100 + 1]]
            keys.append(values[chosen])
            owners.append(np.full(len(chosen), i))
        return _index(np.concatenate(keys), np.concatenate(owners))


def _index(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys in order, their owners, and flags that tell most other keys at once."""
    order = np.argsort(keys, kind="stable")
    flags = np.zeros(_FLAGS, bool)
    flags[keys % _FLAGS] = True
    return keys[order], owners[order], flags


def _owners(asked: np.ndarray, keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many owners each asked key has, and those of all in a row."""
    low, high = np.searchsorted(keys, asked, "left"), np.searchsorted(keys, asked, "right")
    n = high - low
    return n, owners[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]


def coordinate_keys(signatures: np.ndarray) -> np.ndarray:
    """Signature values made distinct between coordinates."""
    shift = np.arange(COORDINATES, dtype=np.int64) * 2_654_435_761
    return signatures.astype(np.int64) + shift[None, :]


def _tiles(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each text's tiles of ``TILE`` shingles, and the number of tiles of each text."""
    slices, at = _slices(COORDINATES), places(hashes)
    tiles = -(-counts // TILE)
    ends = np.repeat(np.cumsum(counts), tiles)
    first = np.repeat(np.cumsum(tiles) - tiles, tiles)
    begin = np.repeat(np.cumsum(counts) - counts, tiles) + (np.arange(len(first)) - first) * TILE
    out = slices[at[begin]] if len(begin) else np.zeros((0, COORDINATES), np.uint32)
    for j in range(1, TILE):
        np.minimum(out, slices[at[np.minimum(begin + j, ends - 1)]], out=out)
    return out, tiles


def _pairs(tiles: np.ndarray, counts: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minima of neighbouring tiles of a text, from every ``step``-th tile on; their texts' numbers, and their counts."""
    many = -(-counts // step)
    text = np.repeat(np.arange(len(counts)), many)
    first = np.cumsum(counts) - counts
    at = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * step
    after = np.minimum(at + 1, first[text] + counts[text] - 1)
    return np.minimum(tiles[at], tiles[after]), text, many


def _held(hashes: np.ndarray, offsets: np.ndarray, index: tuple[np.ndarray, np.ndarray, np.ndarray], items: int) -> set[tuple[int, int]]:
    """Texts, by number, with the owners of any of their hashes."""
    keys, owners, flags = index
    likely = np.flatnonzero(flags[hashes % _FLAGS])
    n, item = _owners(hashes[likely], keys, owners)
    text = np.repeat(np.searchsorted(offsets, likely, "right") - 1, n)
    return {divmod(int(p), items) for p in np.unique(text * items + item)}


def find_items(texts: pa.Array, items: _Items, words: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """Row of the text, number of the item and shared shingles, for every item held to ``percent`` or more."""
    for piece in pieces(texts):
        hashes, offsets = shingles(piece, words)
        counts = np.diff(offsets)
        tiles, many = _tiles(hashes, counts)
        found = _held(hashes, offsets, items.short, len(items.ids))
        for length, phrases in items.phrases.items():
            for row, item in sorted(_held(*shingles(piece, length), phrases, len(items.ids))):
                yield piece.first + row, item, 1
        for level in range(max(items.classes, default=-1) + 1):
            if level in items.classes:
                keys, owners, flags = items.classes[level]
                windows, text, _ = _pairs(tiles, many, 1)
                seen = coordinate_keys(windows)
                likely = np.flatnonzero(np.count_nonzero(flags[seen % _FLAGS], axis=1) >= AGREE)
                n, item = _owners(seen[likely].ravel(), keys, owners)
                window = np.repeat(np.repeat(likely, COORDINATES), n)
                pairs, agree = np.unique(window * len(items.ids) + item, return_counts=True)
                for p in pairs[agree >= AGREE]:
                    found.add((int(text[p // len(items.ids)]), int(p % len(items.ids))))
            tiles, _, many = _pairs(tiles, many, 2)
        for row, item in sorted(found):
            own = items.sets[item]
            shared = int(np.isin(own, hashes[offsets[row] : offsets[row + 1]]).sum())
            if 100 * shared >= percent * len(own):
                yield piece.first + row, item, shared


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """``id_col, item_id_col, shared, item_shingles, containment`` for each document and test item inside it.

    A document holds an item if it has ``percent`` / 100 or more of the item's
    distinct ``words``-word shingles.  An item with fewer words counts as one
    shingle, which a document holds if it has the same words in a row.  Items without
    words, and null texts, match nothing.  Repeated rows are searched, and reported, one by one; a row
    with a null id is reported with that null.  Either table may be empty.
    Items are held in memory ``ITEM_BLOCK`` at a time.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (
        f"{id_col} {docs.schema[id_col].dataType.simpleString()}, "
        f"{item_id_col} {items.schema[item_id_col].dataType.simpleString()}, "
        "shared long, item_shingles long, containment double"
    )
    found = None
    for block in _item_blocks(items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))):
        part = texts.mapInArrow(_search(block, words, percent, id_col, item_id_col), schema)
        found = part if found is None else found.union(part)
    return found


def decontaminate(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``docs``, all columns, without the rows for which :func:`contaminated` reports an item of ``words`` words or more.

    A shorter item may be a common phrase, for which no document should go.
    """
    for block in _item_blocks(items.select(F.col(item_text_col).alias("item"), F.col(item_text_col).alias("text"))):
        docs = docs.mapInArrow(_clean(block, words, percent, text_col), docs.schema)
    return docs


def _item_blocks(known: DataFrame) -> Iterator:
    """Broadcasts of at most about ``ITEM_BLOCK`` items each; at least one, which may be empty."""
    blocks = max(1, -(-known.count() // ITEM_BLOCK))
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield known.sparkSession.sparkContext.broadcast(([r["item"] for r in rows], [r["text"] for r in rows]))


def _clean(shared_items, words: int, percent: int, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _Items(*shared_items.value, words, percent, phrases=False)
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            keep[[row for row, _, _ in find_items(batch.column(batch.schema.get_field_index(text_col)), items, words, percent)]] = False
            yield batch.filter(pa.array(keep))

    return run


def _search(shared_items, words: int, percent: int, id_col: str, item_id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _Items(*shared_items.value, words, percent)
        item_type = pa.array(shared_items.value[0]).type if shared_items.value[0] else pa.null()
        for batch in batches:
            hits = list(find_items(batch.column(1), items, words, percent))
            if hits:
                rows, numbers, shared = map(list, zip(*hits))
                sizes = np.array([len(items.sets[i]) for i in numbers])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array([items.ids[i] for i in numbers], item_type),
                        pa.array(shared, pa.int64()), pa.array(sizes), pa.array(np.array(shared) / sizes),
                    ],
                    [id_col, item_id_col, "shared", "item_shingles", "containment"],
                )

    return run
