"""Circulant MinHash: a signature from two permutations.

The first permutation scatters the hashes over ``PLACES`` places.  The second
orders the places; coordinate k of a signature uses it shifted by k.  So the
values that one element gives to all coordinates lie side by side in the second
permutation, and a signature is the element-wise minimum of such slices.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from casebook.llm.words import mix

PLACES = 1 << 20
_ROWS = 4096


@cache
def _slices(coordinates: int) -> np.ndarray:
    order = np.random.default_rng(20).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[: coordinates - 1]]), coordinates)


def places(hashes: np.ndarray) -> np.ndarray:
    """The place of each hash by the first permutation."""
    return ((hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)).astype(np.int64)


def signature(hashes: np.ndarray, coordinates: int) -> np.ndarray:
    """The signature of a set of hashes, which must not be empty."""
    slices, at = _slices(coordinates), places(hashes)
    parts = [slices[at[i : i + _ROWS]].min(axis=0) for i in range(0, len(at), _ROWS)]
    return parts[0] if len(parts) == 1 else np.minimum.reduce(parts)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` coordinates of each signature; keys of different bands differ."""
    n, coordinates = signatures.shape
    bands = signatures.reshape(n, coordinates // rows, rows).astype(np.uint64)
    keys = np.arange(1, coordinates // rows + 1, dtype=np.uint64)[None, :] * np.ones((n, 1), np.uint64)
    for r in range(rows):
        keys = mix(keys ^ (bands[:, :, r] + np.uint64(0x632BE59BD9B4E019)))
    return keys.view(np.int64)
