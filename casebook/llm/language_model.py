"""A hidden Markov language model over whole texts.

Latent states emit classes of words (words with the same ending share a class),
and a class emits its words by their counts:

    P(text) = P(classes of its tokens) * product of P(word | class)

The first factor is trained by Baum-Welch: every partition returns its expected
counts, Spark adds them up, and the next pass uses the new model.  The second comes
from exact counts over all training texts.  Every text ends with an end token.

Texts are first written in blocks: the block's distinct words, and each text as
indices into them.  Word counts are then summed in buckets of the hash space
and handed back to the blocks, so that no task holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.words import Piece, mix, pieces
from casebook.session import run_dir

STATES, CLASSES, PASSES = 8, 2048, 6
# Text bytes in a block, and distinct words that one task counts, about.
BLOCK_BYTES, BUCKET_WORDS = 6_000_000, 1_000_000
# Baum-Welch takes texts in windows of this many tokens, side by side, and carries the states' chances over their edges.
WINDOW = 64
# Windows worked on at a time.
WINDOWS = 4096
_END = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Model:
    """Chances of the first state, of a state after a state, of a class in a state, and each class's size.

    ``sizes``: log10 of a class's tokens and distinct words plus one; ``tokens`` and ``words``: of the training texts.
    """

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    sizes: np.ndarray
    tokens: int
    words: int


def word_classes(piece: Piece) -> np.ndarray:
    """The class of each word: a hash of its last four bytes, in 1 to CLASSES - 1; class 0 is the end token's."""
    tail = np.zeros(len(piece.ends), np.uint64)
    for back in range(1, 5):
        at = piece.ends - back
        byte = piece.data[np.maximum(at, 0)].astype(np.uint64)
        byte += np.where((byte >= 65) & (byte <= 90), np.uint64(32), np.uint64(0))
        tail = tail * np.uint64(257) + np.where(at >= piece.starts, byte + np.uint64(1), np.uint64(0))
    return (mix(tail) % np.uint64(CLASSES - 1) + np.uint64(1)).astype(np.int16)


def _block(number: int, ids: pa.Array, learn: np.ndarray, parts: list[Piece]) -> pa.RecordBatch:
    counts = np.concatenate([np.diff(p.words) for p in parts])
    ends = np.cumsum(counts)
    tokens = np.insert(np.concatenate([p.hashes for p in parts]), ends, _END)
    classes = np.insert(np.concatenate([word_classes(p) for p in parts]), ends, 0)
    lengths = counts + 1
    words, at, codes = np.unique(tokens, return_index=True, return_inverse=True)
    learned = np.bincount(codes, weights=np.repeat(learn, lengths), minlength=len(words)).astype(np.int32)
    # Frequent words get small numbers, which compress well.
    order = np.argsort(-np.bincount(codes), kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    packed = pa.compress(rank[codes].tobytes(), "zstd", asbytes=True)
    one = lambda x: pa.array([x.tobytes()], pa.binary())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            one(learn), one(lengths.astype(np.int64)), pa.array([packed], pa.binary()),
            one(words[order]), one(classes[at[order]]), one(learned[order]), pa.array([len(words)]),
        ],
        ["block", "ids", "learn", "lengths", "codes", "words", "classes", "learned", "n_words"],
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        learn = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False)
        parts, size, first = [], 0, 0
        for piece in pieces(batch.column(1)):
            parts.append(piece)
            size += len(piece.data)
            after = piece.first + len(piece)
            if size >= BLOCK_BYTES or after == batch.num_rows:
                yield _block(number, batch.column(0).slice(first, after - first), learn[first:after], parts)
                number, parts, size, first = number + 1, [], 0, after


def _deal_words(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, classes, learned in zip(*(c.to_pylist() for c in batch.columns)):
                words, classes, learned = np.frombuffer(words, np.uint64), np.frombuffer(classes, np.int16), np.frombuffer(learned, np.int32)
                bucket = (words % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                # Only buckets that get a word take a row, so rows never outnumber words.
                named, first = np.unique(bucket[order], return_index=True)
                for b, own in zip(named, np.split(order, first[1:])):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(b)]), pa.array([block])] + [pa.array([x[own].tobytes()], pa.binary()) for x in (words, classes, learned)],
                        ["bucket", "block", "words", "classes", "learned"],
                    )

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Each block's words of one bucket with their counts over all blocks, and the bucket's size by class."""
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    words, at, codes = np.unique(join("words", np.uint64), return_index=True, return_inverse=True)
    totals = np.bincount(codes, weights=join("learned", np.int32)).astype(np.int64)
    known, classes = totals > 0, join("classes", np.int16)[at]
    sizes = np.concatenate([np.bincount(classes[known], weights=totals[known], minlength=CLASSES), np.bincount(classes[known], minlength=CLASSES)])
    counts, cut = totals[codes], np.cumsum([len(w) // 8 for w in table.column("words").to_pylist()])
    parts = [c.tobytes() for c in np.split(counts, cut[:-1])]
    return pa.table({
        "bucket": table.column("bucket"), "block": table.column("block"), "counts": pa.array(parts, pa.binary()),
        "sizes": pa.array([sizes.tobytes()] + [None] * (len(parts) - 1), pa.binary()),
    })


def _seen(classes: np.ndarray, start: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The classes of each window by place; ``CLASSES`` stands for places after a text's end."""
    places = np.arange(WINDOW)[:, None]
    return np.where(places < left, classes[np.minimum(start + places, len(classes) - 1)], CLASSES)


def _edges(classes: np.ndarray, start: np.ndarray, left: np.ndarray, step: np.ndarray, model: Model, by_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window the chances of the states just before it, given all tokens up to there, and those of all later tokens by its last state.

    A window's matrix leads from the states at its first token to those at its last.  All are made side by side; only
    their products with a text's chances go from window to window.  Rows are known but for a factor.
    """
    before, after = np.full((len(start), STATES), 1 / STATES), np.ones((len(start), STATES))
    last = np.append(step[1:] == 0, True)
    several = np.flatnonzero((step > 0) | ~last)
    across = np.empty((len(start), STATES, STATES)) if len(several) else None
    # As many rows at a time as elsewhere; larger products would start threads in every task.
    for i in range(0, len(several), WINDOWS // STATES):
        own = several[i : i + WINDOWS // STATES]
        seen = _seen(classes, start[own], left[own])
        now = np.eye(STATES) * by_class[seen[0]][:, None]
        for t in range(1, WINDOW):
            now = (now.reshape(-1, STATES) @ model.move).reshape(now.shape)
            now *= by_class[seen[t]][:, None]
            if t % 8 == 0:
                now /= now.sum((1, 2), keepdims=True)
        across[own] = now
    part = lambda x: x / x.sum(1, keepdims=True)
    # Windows by their number within the text.
    order = np.argsort(step, kind="stable")
    cuts = np.searchsorted(step[order], np.arange(step.max(initial=0) + 2))
    for k in range(1, len(cuts) - 1):
        own = order[cuts[k] : cuts[k + 1]]
        enter = np.broadcast_to(model.first, (len(own), STATES)) if k == 1 else before[own - 1] @ model.move
        before[own] = part(np.einsum("ni,nij->nj", enter, across[own - 1]))
    for k in range(len(cuts) - 2, 0, -1):
        own = order[cuts[k] : cuts[k + 1]]
        after[own - 1] = part(np.einsum("nij,nj->ni", across[own], after[own]) @ model.move.T)
    return before, after


def expected_counts(classes: np.ndarray, lengths: np.ndarray, model: Model) -> np.ndarray:
    """Baum-Welch's expected counts over texts given as classes in a row: first states, moves and emissions, flat."""
    windows = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(lengths)), windows)
    step = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    start, left = (np.cumsum(lengths) - lengths)[text] + step * WINDOW, lengths[text] - step * WINDOW
    first, move, emit = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, CLASSES))
    by_class = np.vstack([model.emit.T, np.ones(STATES)])  # the last row stands for places after a text's end
    before, after = _edges(classes, start, left, step, model, by_class)
    for i in range(0, len(text), WINDOWS):
        own = slice(i, i + WINDOWS)
        heads, held = step[own] == 0, np.arange(WINDOW)[:, None] < left[own]
        seen = _seen(classes, start[own], left[own])
        chance = by_class[seen]
        ahead, scale = np.empty_like(chance), np.empty(seen.shape)
        for t in range(WINDOW):
            now = (np.where(heads[:, None], model.first, before[own] @ model.move) if t == 0 else ahead[t - 1] @ model.move) * chance[t]
            scale[t] = now.sum(1)
            ahead[t] = now / scale[t][:, None]
        back = after[own] / (ahead[-1] * after[own]).sum(1, keepdims=True)
        for t in range(WINDOW - 1, -1, -1):
            state = ahead[t] * back * held[t][:, None]
            ahead[t], come = state, chance[t] * back / scale[t][:, None]
            come *= held[t][:, None]
            if t:
                move += model.move * (ahead[t - 1].T @ come)
                back = np.where(held[t][:, None], come @ model.move.T, back)
            else:
                move += model.move * (before[own][~heads].T @ come[~heads])
        first += ahead[0][heads].sum(0)
        flat = seen.ravel()
        for s in range(STATES):
            emit[s] += np.bincount(flat, weights=ahead[:, :, s].ravel(), minlength=CLASSES + 1)[:CLASSES]
    return np.concatenate([first, move.ravel(), emit.ravel()])


def log_likelihoods(classes: np.ndarray, lengths: np.ndarray, model: Model) -> np.ndarray:
    """log10 P(classes) of each text, by the forward recursion over the whole text, scaled every few tokens."""
    order = np.argsort(-lengths, kind="stable")
    start, longest = (np.cumsum(lengths) - lengths)[order], lengths[order]
    by_class, total = np.ascontiguousarray(model.emit.T), np.zeros(len(lengths))
    state = model.first * by_class[classes[start]] if len(lengths) else np.zeros((0, STATES))
    going = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0))
    for t in range(1, len(going)):
        n = going[t]
        now = (state[:n] @ model.move) * by_class[classes[start[:n] + t]]
        if t % 8 == 0:
            scale = now.sum(1)
            total[:n] += np.log10(scale)
            now /= scale[:, None]
        state[:n] = now
    out = np.empty(len(lengths))
    out[order] = total + np.log10(state.sum(1))
    return out


def _unpack(codes: bytes, lengths: bytes) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.frombuffer(lengths, np.int64)
    return np.frombuffer(pa.decompress(codes, int(sizes.sum()) * 4, "zstd", asbytes=True), np.int32), sizes


def _expect(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for codes, lengths, classes, learn in zip(*(c.to_pylist() for c in batch.columns)):
                codes, sizes = _unpack(codes, lengths)
                learn = np.frombuffer(learn, bool)
                if learn.any():
                    own = np.frombuffer(classes, np.int16)[codes[np.repeat(learn, sizes)]]
                    counts = expected_counts(own, sizes[learn], shared.value)
                    total = counts if total is None else total + counts
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "n"])

    return run


def _add_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(2 * CLASSES)
    for batch in batches:
        for sizes in batch.column(0).to_pylist():
            total += np.frombuffer(sizes)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "n"])


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """The sums of ``n`` by ``place``, for places below ``size``."""
    found = parts.groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size)
    out[found["place"]] = found["n"]
    return out


def train(blocks: DataFrame, sizes: np.ndarray, passes: int = PASSES) -> Model:
    """Baum-Welch over every training text; ``sizes``: tokens and distinct words of each class."""
    tokens, words = sizes[:CLASSES], sizes[CLASSES:]
    # Random leanings of the states towards some classes break the symmetry; states last, so they come to hold a kind of text.
    lean = np.exp(np.random.default_rng(1).normal(size=(STATES, CLASSES))) * (tokens + 0.1)
    move = np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1))
    model = Model(
        np.full(STATES, 1 / STATES), move, lean / lean.sum(1, keepdims=True),
        np.log10(tokens + words + 1), int(tokens.sum()), int(words.sum()),
    )
    for _ in range(passes if model.tokens else 0):
        found = blocks.select("codes", "lengths", "classes", "learn").mapInArrow(
            _expect(blocks.sparkSession.sparkContext.broadcast(model)), "place long, n double"
        )
        counts = _summed(found, STATES + STATES**2 + STATES * CLASSES)
        first, move, emit = np.split(counts, [STATES, STATES + STATES**2])
        part = lambda x: x / x.sum(-1, keepdims=True)
        model.first, model.move = part(first + 0.1), part(move.reshape(STATES, STATES) + 0.1)
        model.emit = part(emit.reshape(STATES, CLASSES) + 0.1 * (tokens + 1) / (tokens + 1).mean())
    return model


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("codes", "lengths", "classes", "words", "learn", "parts")]
            for row, (codes, lengths, classes, words, learn, parts) in enumerate(zip(*columns)):
                (codes, sizes), classes = _unpack(codes, lengths), np.frombuffer(classes, np.int16)
                order = np.argsort(np.frombuffer(words, np.uint64) % np.uint64(shared_buckets(parts)), kind="stable")
                counts = np.empty(len(order), np.int64)
                counts[order] = np.frombuffer(b"".join(p["counts"] for p in sorted(parts, key=lambda p: p["bucket"])), np.int64)
                begin, own = np.cumsum(sizes) - sizes, classes[codes]
                known = np.add.reduceat((counts > 0)[codes], begin, dtype=np.int64)
                seen = np.add.reduceat(np.log10(counts + 1.0)[codes], begin)
                inside = np.add.reduceat(model.sizes[own], begin)
                score = log_likelihoods(own, sizes, model) + seen - inside
                base = seen - sizes * np.log10(model.tokens + model.words + 1.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("ids").slice(row, 1).flatten(), pa.array(np.frombuffer(learn, bool)), pa.array(sizes), pa.array(known),
                        pa.array(np.full(len(sizes), model.tokens)), pa.array(base), pa.array(score),
                    ],
                    ["id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return run


def shared_buckets(parts: list[dict]) -> int:
    """The number of buckets that words were dealt to."""
    return parts[0]["buckets"]


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, learned, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``learn`` says which rows the model learns from.  ``score`` is the model's
    log10 probability of the whole text; ``base_score`` that of its words taken singly, by counts
    with one added.  ``n_known`` counts tokens seen in training, of ``train_tokens``.
    A null or empty text is just an end token; repeated rows count and are scored one by one.
    """
    spark = docs.sparkSession
    folder, kind = run_dir(spark, "language_model"), docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learn.alias("learn"))
    rows.mapInArrow(
        _blocks, f"block long, ids array<{kind}>, learn binary, lengths binary, codes binary, words binary, classes binary, learned binary, n_words long"
    ).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    buckets = max(1, -(-(blocks.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WORDS))
    blocks.select("block", "words", "classes", "learned").mapInArrow(
        _deal_words(buckets), "bucket long, block long, words binary, classes binary, learned binary"
    ).groupBy("bucket").applyInArrow(_add_up, "bucket long, block long, counts binary, sizes binary").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    sizes = _summed(counts.where("sizes is not null").select("sizes").mapInArrow(_add_sizes, "place long, n double"), 2 * CLASSES)
    model = spark.sparkContext.broadcast(train(blocks, sizes))
    parts = counts.groupBy("block").agg(F.collect_list(F.struct("bucket", "counts", F.lit(buckets).alias("buckets"))).alias("parts"))
    return blocks.drop("learned", "n_words").join(parts, "block").mapInArrow(
        _score(model), f"id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("id", id_col)
