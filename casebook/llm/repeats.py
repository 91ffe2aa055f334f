"""Removes long passages that occur more than once, byte for byte.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts anywhere else.

1. In every such string the least hash of its ``GRAM``-byte substrings is a mark
   that equal strings share wherever they stand.  Neighbouring starts with the same
   mark form a run, which is known by its mark and a hash of all its bytes.
2. A run seen twice as a whole is repeated throughout.  A mark seen in different
   runs means that their strings may be equal in part, and those strings' own hashes are compared.
   A mark seen once needs no more work.

All hashes come from prefix sums of a polynomial, so one of any substring costs
two lookups.  They are compared in buckets of the hash space, each block of texts
naming a hash at most twice, so that a passage in very many texts stays cheap.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.words import mix, powers, text_bytes
from casebook.session import run_dir

LENGTH, GRAM = 200, 150
# Text bytes in a block; texts are hashed in parts of about PART_BYTES.
BLOCK_BYTES, PART_BYTES = 6_000_000, 128_000
# The longest run, in string starts; text that repeats itself would have endless ones.
RUN = 64
# Hashes that one task compares, about.
BUCKET_KEYS = 2_000_000
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_ONE, _BYTE = np.uint64(1), np.uint64(255)
ALL, SOME, OFFER = 1, 2, 3


class Hashes:
    """Hashes of any substring of ``data``."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, length: int) -> np.ndarray:
        """A hash of every substring of ``length`` bytes; other than those of ``of``, and cheaper."""
        found = self.sums[length:] - self.sums[:-length]
        found *= self.down[: len(found)]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found


def _least_ahead(x: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    rows = np.full((len(x) // width + 1) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(x)] = x
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(x) - width + 1], ahead[width - 1 : len(x)])


def find_runs(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, Hashes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For parts of the texts: where the part starts, its hashes, and the runs' starts, lengths, marks and whole hashes,
    and whether a run holds its mark more than once, so that it may repeat strings within itself.
    """
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + PART_BYTES, "right")) - 1)
        begin, own = int(bounds[first]), bounds[first : last + 1] - bounds[first]
        part, first = data[begin : bounds[last]], last
        hashes = Hashes(part)
        if len(part) < LENGTH:
            none = np.zeros(0, np.int64)
            yield begin, hashes, none, none, none.view(np.uint64), none.view(np.uint64), none.view(bool)
            continue
        # The last byte of a hash gives way to its place; the first and the last place of the least differ if it is there twice.
        grams = hashes.every(GRAM) & ~_BYTE
        at = np.arange(len(grams), dtype=np.uint64) & _BYTE
        marks = _least_ahead(grams | at, LENGTH - GRAM + 1)
        place = marks & _BYTE
        twin = place != _BYTE - (_least_ahead(grams | (_BYTE - at), LENGTH - GRAM + 1) & _BYTE)
        marks &= ~_BYTE
        inside = np.zeros(len(marks) + 1, np.int32)
        long = np.diff(own) >= LENGTH
        np.add.at(inside, own[:-1][long], 1)
        np.add.at(inside, own[1:][long] - LENGTH + 1, -1)
        inside = np.cumsum(inside[:-1]) > 0
        fresh = inside.copy()
        # Between texts there is always a start outside both, as a string can't span them.
        fresh[1:] &= (marks[1:] != marks[:-1]) | ~inside[:-1]
        starts = np.flatnonzero(fresh)
        places = np.flatnonzero(inside)
        run = np.cumsum(fresh)[places] - 1
        starts = places[(places - starts[run]) % RUN == 0] if len(places) else starts
        heads = np.searchsorted(places, starts)
        lengths = np.diff(np.append(heads, len(places)))
        twins = twin[places] | (place[places] != np.repeat(place[starts], lengths))
        twins = np.logical_or.reduceat(twins, heads) if len(heads) else twins
        whole = hashes.of(starts, starts + lengths - 1 + LENGTH) + lengths.astype(np.uint64) * np.uint64(2)
        yield begin, hashes, starts, lengths, mix(marks[starts]), whole, twins


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        data, bounds = text_bytes(batch.column(1))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
            own = bounds[first : last + 1] - bounds[first]
            packed = pa.compress(data[bounds[first] : bounds[last]].tobytes(), "zstd", asbytes=True)
            ids = pa.ListArray.from_arrays(pa.array([0, last - first], pa.int32()), batch.column(0).slice(first, last - first))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), ids, pa.array([own.tobytes()], pa.binary()), pa.array([packed], pa.binary())], ["block", "ids", "bounds", "data"]
            )
            number, first = number + 1, last


def _texts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.frombuffer(row["bounds"], np.int64)
    return np.frombuffer(pa.decompress(row["data"], int(bounds[-1]), "zstd", asbytes=True), np.uint8), bounds


def run_keys(marks: np.ndarray, whole: np.ndarray, twins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct runs as (mark, whole hash with the last bit set if seen twice), each run's index into
    them, which are to be named to other blocks, and which are to be compared in part whatever those say.

    These are runs that hold their mark twice, and those of a mark with many different runs in the block, which is named by two of them.
    """
    order = np.lexsort((whole, marks))
    m, w = marks[order], whole[order] & ~_ONE
    fresh = np.ones(len(order), bool)
    fresh[1:] = (m[1:] != m[:-1]) | (w[1:] != w[:-1])
    at = np.flatnonzero(fresh)
    index = np.empty(len(order), np.int64)
    index[order] = np.cumsum(fresh) - 1
    many = np.diff(np.append(at, len(order)))
    m, w = m[at], w[at] | (many > 1).astype(np.uint64)
    _, first, runs = np.unique(m, return_index=True, return_counts=True)
    place = np.arange(len(m)) - np.repeat(first, runs)
    return m, w, index, place < 2, (np.repeat(runs, runs) > 2) | (np.bincount(index, weights=twins, minlength=len(m)) > 0)


def _bucket_rows(block: int, keys: np.ndarray, by: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    bucket = (by // np.uint64(2) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(b)]), pa.array([block]), pa.array([keys[order[cuts[b] : cuts[b + 1]]].tobytes()], pa.binary())], ["bucket", "block", "keys"]
        )


def _answers(parts: list[dict] | None, by: np.ndarray, buckets: int) -> np.ndarray:
    """What the buckets said of each key, in the keys' own order."""
    out = np.zeros(len(by), np.uint8)
    if parts:
        order = np.argsort((by // np.uint64(2) % np.uint64(buckets)).astype(np.int64), kind="stable")
        out[order] = np.frombuffer(b"".join(p["answers"] for p in sorted(parts, key=lambda p: p["bucket"])), np.uint8)
    return out


def _block_runs(row: dict):
    data, bounds = _texts(row)
    parts = list(find_runs(data, bounds))
    return data, bounds, parts, run_keys(*(np.concatenate([p[i] for p in parts]) for i in (4, 5, 6)))


def _name_runs(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                marks, whole, _, named, _ = _block_runs(row)[3]
                yield from _bucket_rows(row["block"], np.stack([marks, whole], 1)[named], marks[named], buckets)

    return run


def _split(table: pa.Table, answers: np.ndarray, width: int) -> pa.Table:
    cut = np.cumsum([len(k) // width for k in table.column("keys").to_pylist()])
    parts = pa.array([a.tobytes() for a in np.split(answers.astype(np.uint8), cut[:-1])], pa.binary())
    return pa.table({"bucket": table.column("bucket"), "block": table.column("block"), "answers": parts})


def _judge_runs(table: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64).reshape(-1, 2)
    marks, whole, twice = keys[:, 0], keys[:, 1] & ~_ONE, (keys[:, 1] & _ONE) > 0
    order = np.lexsort((whole, marks))
    m, w = marks[order], whole[order]
    new_mark = np.concatenate([[True], m[1:] != m[:-1]])
    new_run = new_mark | np.concatenate([[True], w[1:] != w[:-1]])
    run, mark = np.cumsum(new_run) - 1, np.cumsum(new_mark) - 1
    repeated = np.bincount(run, weights=1 + twice[order])[run] > 1
    mixed = np.bincount(mark, weights=new_run)[mark] > 1
    answers = np.empty(len(m), np.uint8)
    answers[order] = np.where(repeated, np.where(mixed & new_run, OFFER, ALL), np.where(mixed, SOME, 0))
    return _split(table, answers, 16)


def _run_answers(row: dict, keys, buckets: int) -> np.ndarray:
    marks, _, index, named, many = keys
    answers = np.zeros(len(marks), np.uint8)
    answers[named] = _answers(row["runs"], marks[named], buckets)
    # What is known to be repeated stays so; an offer must stand, as the other blocks rely on it.
    answers[many & (answers == 0)] = SOME
    return answers[index]


def _strings(parts, answers: np.ndarray, wanted: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the strings in the runs with a wanted answer."""
    places, found, begin = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for at, hashes, starts, lengths, *_ in parts:
        own = np.isin(answers[begin : begin + len(starts)], wanted)
        begin += len(starts)
        many = lengths[own]
        s = np.repeat(starts[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        places.append(s + at)
        found.append(hashes.of(s, s + LENGTH))
    return np.concatenate(places), np.concatenate(found)


def _doubtful(parts, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings to compare: their starts, their distinct hashes, with the last bit set if repeated for sure, and
    each string's index into these.  Strings of a repeated run are named so that others can be equal to them.
    """
    places, hashes = _strings(parts, answers, (SOME,))
    others, offered = _strings(parts, answers, (OFFER,))
    found, index = np.unique(np.concatenate([hashes, offered]) & ~_ONE, return_inverse=True)
    seen = np.bincount(index, weights=np.repeat([1, 2], [len(hashes), len(offered)]), minlength=len(found))
    return np.concatenate([places, others]), found | (seen > 1).astype(np.uint64), index


def _name_strings(buckets: int, run_buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, _, parts, keys = _block_runs(row)
                _, found, _ = _doubtful(parts, _run_answers(row, keys, run_buckets))
                yield from _bucket_rows(row["block"], found, found, buckets)

    return run


def _judge_strings(table: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64)
    _, index = np.unique(keys & ~_ONE, return_inverse=True)
    return _split(table, np.bincount(index, weights=1 + (keys & _ONE).astype(np.int64))[index] > 1, 8)


def _remove(buckets: int, run_buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                data, bounds, parts, keys = _block_runs(row)
                answers = _run_answers(row, keys, run_buckets)
                doubtful, found, index = _doubtful(parts, answers)
                repeated = _answers(row["strings"], found, buckets)[index] > 0
                places = np.concatenate([doubtful[repeated], _strings(parts, answers, (ALL,))[0]])
                edges = np.bincount(places, minlength=len(data) + 1) - np.bincount(places + LENGTH, minlength=len(data) + 1)
                gone = np.cumsum(edges[:-1]) > 0
                kept, removed, spans = [], [], []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    own = gone[a:b]
                    removed.append(int(np.count_nonzero(own)))
                    spans.append(int(np.count_nonzero(own[1:] & ~own[:-1])) + int(b > a and own[0]))
                    kept.append((data[a:b][~own] if removed[-1] else data[a:b]).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("ids").slice(i, 1).flatten(), pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                        pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary()),
                    ],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                )

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs``.

    ``kept``: the text's UTF-8 bytes without those in repeated strings of
    ``LENGTH`` bytes; a cut may fall inside a character.  ``n_spans`` counts the
    removed runs.  A null text counts as empty.  Rows that repeat a text of that length lose all of it,
    every copy; texts are never joined.
    """
    spark = docs.sparkSession
    folder, kind = run_dir(spark, "repeats"), docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Bucketed by block, so that the joins below move only the answers and never the texts.
    name = f"repeats_{uuid.uuid4().hex}"
    rows.mapInArrow(_store, f"block long, ids array<{kind}>, bounds binary, data binary").write.option("path", f"{folder}/texts").bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "block"
    ).saveAsTable(name)
    texts = spark.table(name)
    total = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    # At most one run for each dozen bytes of packed text.
    run_buckets = max(1, -(-total // (12 * BUCKET_KEYS)))

    def answers(named: DataFrame, judge, what: str) -> DataFrame:
        judged = named.groupBy("bucket").applyInArrow(judge, "bucket long, block long, answers binary")
        judged.groupBy("block").agg(F.collect_list(F.struct("bucket", "answers")).alias(what)).write.parquet(f"{folder}/{what}")
        return spark.read.parquet(f"{folder}/{what}")

    keys = "bucket long, block long, keys binary"
    runs = texts.join(answers(texts.drop("ids").mapInArrow(_name_runs(run_buckets), keys), _judge_runs, "runs"), "block", "left")
    buckets = 2 * run_buckets
    strings = answers(runs.drop("ids").mapInArrow(_name_strings(buckets, run_buckets), keys), _judge_strings, "strings")
    return runs.join(strings, "block", "left").mapInArrow(
        _remove(buckets, run_buckets), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    ).withColumnRenamed("id", id_col)
