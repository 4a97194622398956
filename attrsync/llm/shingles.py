"""MinHash signatures and exact intersection sizes for sets of word shingles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

NUM_PERMUTATIONS = 128

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = np.array(
    [xxh3_64_intdigest(b"", seed) | 1 for seed in range(NUM_PERMUTATIONS)], np.uint64
)
_CHUNK_SIZE = 1024


def hash_shingles(text: bytes | None, shingle_size: int) -> np.ndarray:
    """Return the distinct word shingles as sorted 64-bit hashes. Text that is too short or empty gives one shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, (text or b"").split()), np.uint64)
    shingles = np.zeros(max(len(word_hashes) - shingle_size + 1, 1), np.uint64)
    for i in range(min(shingle_size, len(word_hashes))):
        shingles = (shingles + word_hashes[i : i + len(shingles)]) * _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def compute_minhash(shingles: np.ndarray) -> np.ndarray:
    """Return the MinHash signature. Two sets match at each index with probability equal to their Jaccard similarity."""
    chunk_starts = range(0, len(shingles), _CHUNK_SIZE)
    minima = np.min(
        [
            (shingles[i : i + _CHUNK_SIZE, None] * _PERMUTATIONS).min(axis=0)
            for i in chunk_starts
        ],
        axis=0,
    )
    return minima ^ (minima >> 32)


def count_overlaps(
    sets: Sequence[np.ndarray], rows: slice, columns: slice
) -> np.ndarray:
    """Return pairwise intersection sizes between ``sets[rows]`` and ``sets[columns]``. Not valid for self-pairs.

    Multiplies incidence matrices one chunk of elements at a time, using only elements that occur more than once.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    adjacent_equal = shingles[order[1:]] == shingles[order[:-1]]
    counts = np.zeros((len(sets[rows]), len(sets[columns])), np.float64)
    if not adjacent_equal.any():
        return counts
    equals_previous = np.append(False, adjacent_equal)
    is_shared = equals_previous | np.append(adjacent_equal, False)
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(hashes) for hashes in sets]
    )[order[is_shared]]
    shingle_ids = np.cumsum(~equals_previous[is_shared]) - 1
    chunk_starts = np.flatnonzero(
        np.diff(shingle_ids // _CHUNK_SIZE, prepend=-1)
    ).tolist()
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(shingle_ids)]):
        incidence = np.zeros(
            (len(sets), shingle_ids[stop - 1] % _CHUNK_SIZE + 1), np.float32
        )
        incidence[set_ids[start:stop], shingle_ids[start:stop] % _CHUNK_SIZE] = 1
        counts += incidence[rows] @ incidence[columns].T
    return counts
