"""Vectorised word splitting and hashing over Arrow text batches.

Words are maximal runs of bytes other than space and the five ASCII control
spaces; A-Z count as a-z.  A word, and a run of words, is known by a 64-bit
polynomial hash, so the work per byte stays inside numpy.  Two different words
share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are hashed in pieces of about this many bytes, which bounds the working arrays.
PIECE_BYTES = 400_000
_BASE = 0x9E3779B97F4A7C15 | 5
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit permutation whose every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and their inverses."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, PIECE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


@dataclass
class Piece:
    """Some consecutive texts of a batch.

    ``first``: row of the first text; ``data``: their bytes; ``bounds``: where
    each text starts, and the end; ``starts`` and ``ends``: of the words;
    ``hashes``: of the words; ``words``: index of each text's first word, and
    the number of words.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    words: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row and the offsets of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def pieces(texts: pa.Array | pa.ChunkedArray, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Split texts into words.  A text is never divided, so a piece exceeds ``size`` only by a text that does."""
    data, bounds = text_bytes(texts)
    row = 0
    while row < len(bounds) - 1:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        own = bounds[row : end + 1] - bounds[row]
        yield _piece(row, data[bounds[row] : bounds[end]], own)
        row = end


def _piece(first: int, data: np.ndarray, bounds: np.ndarray) -> Piece:
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = solid[inner]
    stops[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Piece(first, data, bounds, starts, ends, hashes, np.searchsorted(starts, bounds))


def shingles(piece: Piece, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, in order, and the offsets of each text.

    A text with fewer words has one run, of all its words; a text without words has none.
    """
    words, counts = piece.hashes, np.diff(piece.words)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(piece.words[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    lengths = np.repeat(np.minimum(counts, size), runs)
    out = lengths.astype(np.uint64)
    if len(words):
        for j in range(size):
            # A short text's run stops at its own last word.
            term = words[np.minimum(at + j, len(words) - 1)] * _PLACES[j]
            out += term if counts.min(initial=size) >= size else np.where(j < lengths, term, np.uint64(0))
    return mix(out), offsets
