"""Suffix arrays by induced sorting (SA-IS) and permuted longest-common-prefix arrays in NumPy.

See Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction"
(2011), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).

A text is an array of signed integers terminated by a unique 0 sentinel. A suffix is S-type if it
is smaller than the next suffix, and L-type otherwise. An LMS (leftmost S-type) suffix is an S-type
suffix preceded by an L-type suffix.
"""

from __future__ import annotations

import numpy as np

UNFILLED = -1
LOOK_AHEAD = 512


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the text's suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_s = np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )
    is_lms = np.concatenate([[False], is_s[1:] & ~is_s[:-1]])
    lms = np.flatnonzero(is_lms).astype(np.int32)
    sorter = _InducedSorter(text, is_s)

    # Inducing from unsorted LMS suffixes sorts the LMS substrings.
    approx_sa = sorter.induce(lms[np.argsort(text[lms], kind="stable")])
    order = (np.cumsum(is_lms, dtype=np.int32) - 1).take(
        approx_sa[is_lms.take(approx_sa)]
    )
    lms_names = np.cumsum(_differs_from_previous(text, lms, order), dtype=np.int32) - 1
    if lms_names[-1] + 1 < len(lms):
        reduced_text = np.empty_like(lms_names)
        reduced_text[order] = lms_names
        order = suffix_array(reduced_text)
    return sorter.induce(lms.take(order))


def compute_permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the permuted LCP array and each suffix's lexicographic predecessor, in text order.

    Symbols must fit in 16 bits. Each LCP value is one less than the previous value, unless the
    suffix and its predecessor are preceded by different symbols. Only these irreducible values
    are computed by direct comparison, four symbols at a time.
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    prev_symbols = np.roll(text, 1)
    starts = np.flatnonzero(prev_symbols != prev_symbols.take(predecessors)).astype(
        np.int32
    )
    padded = np.concatenate([text, [0, 0, 0]], dtype="<i2", casting="unsafe")
    packed_symbols = np.ndarray(len(text), "<u8", padded, strides=2).copy()

    match_ends = np.zeros(len(text), np.int32)
    pos, pred_pos = starts, predecessors.take(starts)
    while len(starts):
        diff_bits = packed_symbols.take(pos) ^ packed_symbols.take(pred_pos)
        match_ends[starts] = pos + (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 4)
        active = np.flatnonzero(diff_bits == 0)
        starts = starts[active]
        pos = pos[active] + 4
        pred_pos = pred_pos[active] + 4
    return (
        np.maximum.accumulate(match_ends) - np.arange(len(text), dtype=np.int32),
        predecessors,
    )


class _InducedSorter:
    """Induces the order of all suffixes from the order of the LMS suffixes in two passes."""

    def __init__(self, text: np.ndarray, is_s: np.ndarray) -> None:
        bucket_sizes = np.bincount(text)
        s_sizes = np.bincount(text[is_s], minlength=len(bucket_sizes))
        self._text = text
        self._ends = np.cumsum(bucket_sizes)
        self._starts = self._ends - bucket_sizes
        sub_bucket_sizes = np.column_stack([bucket_sizes - s_sizes, s_sizes]).ravel()
        self._is_s_slot = np.repeat(
            np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes
        )
        # For each suffix, the preceding suffix's bucket if it has the given type (L or S), else 0.
        self._l_before = np.roll(text * ~is_s, 1)
        self._s_before = np.roll(text * is_s, 1)

    def induce(self, lms: np.ndarray) -> np.ndarray:
        # Suffix 0 induces nothing, so it is a safe placeholder for the initially empty S slots.
        slots = np.where(self._is_s_slot, np.int32(0), np.int32(UNFILLED))
        buckets = self._text.take(lms)
        lms_ends = np.cumsum(np.bincount(buckets, minlength=len(self._ends)))
        slots[(self._ends - lms_ends).take(buckets) + np.arange(len(lms))] = lms
        _induce_pass(slots, self._l_before, self._starts.copy())
        np.putmask(slots[1:], self._is_s_slot[1:], UNFILLED)
        reversed_slots = slots[::-1].copy()
        _induce_pass(reversed_slots, self._s_before, len(slots) - self._ends)
        return reversed_slots[::-1].copy()


def _induce_pass(
    slots: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan the slots, inserting each entry's preceding suffix at the head of its bucket.

    All slots before the first unfilled one are final, so they are processed in one vectorized step.
    """
    cursor, window_size = 0, LOOK_AHEAD
    while cursor < len(slots):
        window = slots[cursor : cursor + window_size]
        gap_idx = int(window.argmin())
        ready = window[:gap_idx] if window[gap_idx] == UNFILLED else window
        cursor = cursor + len(ready)
        window_size = 2 * len(ready) + LOOK_AHEAD
        buckets = prev_buckets.take(ready)
        inducing = buckets.nonzero()[0]
        if not len(inducing):
            continue
        inducing = inducing.take(buckets.take(inducing).argsort(kind="stable"))
        buckets = buckets.take(inducing)
        is_boundary = np.ones(len(buckets) + 1, bool)
        np.not_equal(buckets[1:], buckets[:-1], out=is_boundary[1:-1])
        boundaries = is_boundary.nonzero()[0]
        run_starts = boundaries[:-1]
        counts = boundaries[1:] - boundaries[:-1]
        unique_buckets = buckets.take(run_starts)
        next_free = heads.take(unique_buckets)
        heads[unique_buckets] = next_free + counts
        slots[(next_free - run_starts).repeat(counts) + np.arange(len(buckets))] = (
            ready.take(inducing) - 1
        )


def _differs_from_previous(
    text: np.ndarray, lms: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return whether each LMS substring differs from its predecessor in sorted order."""
    starts = lms.take(order)
    lengths = np.diff(lms, append=lms[-1]).take(order) + 1
    differs = np.ones(len(lms), bool)
    pending = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    offset = 0
    pos = starts[pending]
    pred_pos = starts[pending - 1]
    lengths = lengths[pending]
    while len(pending):
        is_equal = text[offset:].take(pos) == text[offset:].take(pred_pos)
        offset += 1
        differs[pending[is_equal & (lengths == offset)]] = False
        active = np.flatnonzero(is_equal & (lengths > offset))
        pending = pending.take(active)
        lengths = lengths.take(active)
        pos = pos.take(active)
        pred_pos = pred_pos.take(active)
    return differs
