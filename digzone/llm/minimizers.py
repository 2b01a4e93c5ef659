"""Split text into overlapping segments so that identical fixed-length windows share an anchor.

A window's anchor is its minimizer: the minimum hash of its substrings of a fixed, shorter length
(Roberts et al., 2004). Adjacent windows usually share a minimizer and form one segment.
"""

from __future__ import annotations

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Substrings are hashed eight bytes at a time.
MIN_ANCHOR_LENGTH = 8
SUBSTRINGS_PER_BATCH = 1 << 16


def cut(
    text: bytes, length: int, choices: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's anchor, start and end. ``text`` must have at least ``length`` bytes.

    Every window of ``length`` bytes belongs to exactly one segment, and its anchor is selected
    from ``choices`` substrings. A segment contains about ``choices / 2`` windows, and always fewer
    than ``2 * choices``. If a window occurs twice, at least two segments have its anchor.
    """
    num_windows = len(text) - length + 1
    anchors, starts = [], []
    for offset in range(0, num_windows, SUBSTRINGS_PER_BATCH):
        chunk = text[offset : offset + SUBSTRINGS_PER_BATCH + length - 1]
        hashes = _substring_hashes(chunk, length - choices + 1)
        minimizers = _sliding_minimum(hashes, choices)
        is_start = np.ones(len(minimizers), bool)
        np.not_equal(minimizers[1:], minimizers[:-1], out=is_start[1:])
        # In periodic text, a minimizer leaving the window is replaced by its own next occurrence.
        # Splitting at some of these points keeps segments short and lets an anchor that repeats
        # within one run be counted twice.
        repeat_positions = (
            np.flatnonzero(hashes[: len(minimizers) - 1] == minimizers[1:]) + 1
        )
        if len(repeat_positions):
            group_ids = (
                np.cumsum(is_start)[repeat_positions] + repeat_positions // choices
            )
            is_start[repeat_positions[np.diff(group_ids, prepend=0) > 0]] = True
        anchors.append(minimizers[is_start])
        starts.append(offset + is_start.nonzero()[0])
    bounds = np.concatenate([*starts, [num_windows]])
    return (
        np.concatenate(anchors).view(np.int64),
        bounds[:-1],
        bounds[1:] + (length - 1),
    )


def _substring_hashes(text: bytes, width: int) -> np.ndarray:
    """Hash every ``width``-byte substring by combining hashes of two shorter ones that cover it."""
    hashes = (
        np.ndarray(len(text) - MIN_ANCHOR_LENGTH + 1, "<u8", text, strides=1)
        * GOLDEN_RATIO
    )
    span = MIN_ANCHOR_LENGTH
    while span < width:
        step = min(span, width - span)
        left = hashes[:-step]
        mixed = left >> 29
        mixed ^= left
        mixed *= GOLDEN_RATIO + np.uint64(2 * span)
        mixed += hashes[step:]
        hashes, span = mixed, span + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
