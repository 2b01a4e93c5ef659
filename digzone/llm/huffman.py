"""Length-limited canonical Huffman coding, vectorised across documents with NumPy.

Code lengths are computed with package-merge (Larmore and Hirschberg, 1990). A canonical code is
fully determined by its lengths, and the length limit keeps the decoding table small. Each document
is byte-aligned and written most significant bit first. A checkpoint stores the bit offset of each
block of ids within its document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from digzone.llm.batches import sizes_to_offsets, ranges

# A code must fit in 32 bits along with up to 7 preceding bits in its first byte.
MAX_CODE_BITS = 25


class EncodedBatch(NamedTuple):
    """Encoded bytes and checkpoints for a batch of documents, each with per-document offsets."""

    payload: np.ndarray
    payload_offsets: np.ndarray
    checkpoints: np.ndarray
    checkpoint_offsets: np.ndarray


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each id's optimal code length, limited to ``max_bits``. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids need a limit that fits them, of at most {MAX_CODE_BITS}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    lengths = np.zeros(len(counts), np.uint8)
    levels, weights = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(leaves))
    n_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(levels):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman codec for the given code lengths, with ``block_ids`` ids per block."""

    def __init__(self, lengths: np.ndarray, block_ids: int) -> None:
        self._lengths = lengths.astype(np.uint8)
        self._block_ids = block_ids
        self._table_bits = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        # Every lookup table index prefixed by an id's code maps to that id.
        entry_counts = 1 << (self._table_bits - lengths[ids].astype(np.int64))
        self._table_ids = np.repeat(ids.astype(np.uint32), entry_counts)
        self._table_lengths = self._lengths[self._table_ids]
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[ids] = sizes_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << (64 - self._table_bits)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedBatch:
        """Encode the documents concatenated in ``ids``. Every document must be non-empty."""
        sizes = np.diff(offsets)
        cum_bits = sizes_to_offsets(self._lengths.take(ids))
        payload_offsets = sizes_to_offsets((np.diff(cum_bits[offsets]) + 7) // 8)
        bit_offsets = cum_bits[:-1] + np.repeat(
            8 * payload_offsets[:-1] - cum_bits[offsets[:-1]], sizes
        )

        # Merge codes starting in the same 32-bit word in 64 bits, as they may cross into the next.
        word_index = bit_offsets >> 5
        run_starts = np.flatnonzero(
            np.concatenate([[True], word_index[1:] != word_index[:-1]])
        )
        shifted = self._left_aligned.take(ids) >> (bit_offsets & 31).view(np.uint64)
        merged = np.bitwise_or.reduceat(shifted, run_starts)
        words = np.zeros(payload_offsets[-1] // 4 + 2, np.uint32)
        words[word_index[run_starts]] = merged >> 32
        words[word_index[run_starts] + 1] |= merged.astype(np.uint32)
        payload = words.astype(">u4").view(np.uint8)[: payload_offsets[-1]]

        block_counts, block_starts = self._blocks(offsets)
        checkpoints = cum_bits[block_starts] - np.repeat(
            cum_bits[offsets[:-1]], block_counts
        )
        return EncodedBatch(
            payload, payload_offsets, checkpoints, sizes_to_offsets(block_counts)
        )

    def decode(self, encoded: EncodedBatch, offsets: np.ndarray) -> np.ndarray:
        """Decode the output of ``encode``, given the document offsets in the original id array."""
        block_counts, block_starts = self._blocks(offsets)
        bit_offsets = encoded.checkpoints + np.repeat(
            8 * encoded.payload_offsets[:-1], block_counts
        )
        return self.decode_blocks(
            encoded.payload, bit_offsets, np.diff(block_starts, append=offsets[-1])
        )

    def decode_blocks(
        self, payload: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode arbitrary blocks, given the starting bit offset and id count of each.

        Blocks are independent, so they are decoded in lockstep with one table lookup per step.
        """
        padded = np.concatenate([payload, np.zeros(3, np.uint8)])
        windows = np.ndarray(len(payload), ">u4", padded, strides=1).astype(np.uint32)
        offsets = sizes_to_offsets(sizes)
        longest_first = np.argsort(-sizes, kind="stable")
        ids = np.empty(offsets[-1], np.uint32)
        bit_offsets = bit_offsets[longest_first]
        output_offsets = offsets[longest_first]
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )
        for step, n_active in enumerate(active_counts):
            cursors = bit_offsets[:n_active]
            table_index = (
                windows.take(cursors >> 3) << (cursors & 7).astype(np.uint32)
            ) >> (32 - self._table_bits)
            ids[output_offsets[:n_active] + step] = self._table_ids.take(table_index)
            cursors += self._table_lengths.take(table_index)
        return ids

    def _blocks(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block count of each document and the index of each block's first id."""
        block_counts = -(-np.diff(offsets) // self._block_ids)
        relative_starts = (
            ranges(np.zeros_like(block_counts), block_counts) * self._block_ids
        )
        return block_counts, np.repeat(offsets[:-1], block_counts) + relative_starts
