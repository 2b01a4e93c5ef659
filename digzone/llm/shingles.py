"""Word shingling, MinHash signatures and exact Jaccard comparison of shingle sets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from digzone.llm.batches import binary_to_numpy

SKETCH_BYTES = 128
SHINGLES_PER_BATCH = 1024
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Takes a group member's index and candidate indices; returns a mask of the matching candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]


def shingle_set(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the distinct word shingles of a text as sorted 64-bit hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``words_per_shingle`` words yields one shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(words_per_shingle, len(words))
    n_shingles = len(words) - width + 1
    shingles = hashes[:n_shingles]
    for i in range(1, width):
        shingles = (shingles ^ (shingles >> 32)) * GOLDEN_RATIO + hashes[
            i : i + n_shingles
        ]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def fingerprint(shingles: np.ndarray) -> list[int]:
    """Return the 128-bit hash of a shingle set as two 64-bit integers."""
    return np.frombuffer(xxh3_128_digest(shingles), np.int64).tolist()


class MinHasher:
    """Computes a set's MinHash values: one 64-bit token per tree root, plus a byte sketch."""

    def __init__(self, n_trees: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self._wide = rng.integers(0, 1 << 64, (n_trees, 1), np.uint64) | np.uint64(1)
        self._narrow = rng.integers(
            0, 1 << 32, (SKETCH_BYTES, 1), np.uint32
        ) | np.uint32(1)

    def tokens(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        if not len(shingles):
            return np.empty(0, np.int64), b""
        signature = _min_hashes(self._narrow, (shingles >> 32).astype(np.uint32))
        sketch = ((signature * GOLDEN_RATIO) >> 56).astype(np.uint8)
        return _min_hashes(self._wide, shingles).view(np.int64), sketch.tobytes()


def sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return binary_to_numpy(sketches)[0].reshape(len(sketches), SKETCH_BYTES)


def sketch_test(
    values: np.ndarray, offsets: np.ndarray, agreement: float
) -> LinkPredicate:
    """Build a predicate matching sketches whose fraction of equal bytes reaches ``agreement``."""
    sketches = values.reshape(len(offsets) - 1, SKETCH_BYTES)
    min_equal = agreement * SKETCH_BYTES

    def is_match(query: int, candidates: np.ndarray) -> np.ndarray:
        equal_mask = (sketches.take(candidates, 0) == sketches[query]).view(np.uint64)
        return np.bitwise_count(equal_mask).sum(axis=1, dtype=np.uint8) >= min_equal

    return is_match


def jaccard_test(
    values: np.ndarray, offsets: np.ndarray, similarity: float
) -> LinkPredicate:
    """Build a predicate matching sets whose exact Jaccard similarity reaches ``similarity``.

    Shingles that occur in at least two of the group's sets are encoded in bitsets, so computing
    an intersection size takes only a few bitwise operations.
    """
    sizes = np.diff(offsets) // 8
    _, shingle_ids, counts = np.unique(
        values.view(np.uint64), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    bit_idx = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]].astype(np.uint64)
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    bitsets = np.zeros((len(sizes), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    np.bitwise_or.at(bitsets, (set_idx, bit_idx >> 6), np.uint64(1) << (bit_idx & 63))

    def is_match(query: int, candidates: np.ndarray) -> np.ndarray:
        nonzero_words = np.flatnonzero(bitsets[query])
        intersection = (
            bitsets[candidates[:, None], nonzero_words] & bitsets[query, nonzero_words]
        )
        n_common = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
        return n_common / (sizes[query] + sizes[candidates] - n_common) >= similarity

    return is_match


def _min_hashes(multipliers: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum hash per multiplier. Odd multipliers permute fixed-width integers."""
    signature = (multipliers * values[:SHINGLES_PER_BATCH]).min(axis=1)
    for start in range(SHINGLES_PER_BATCH, len(values), SHINGLES_PER_BATCH):
        signature = np.minimum(
            signature,
            (multipliers * values[start : start + SHINGLES_PER_BATCH]).min(axis=1),
        )
    return signature
