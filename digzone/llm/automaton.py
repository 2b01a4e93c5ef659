"""An Aho-Corasick automaton (1975) over the word n-grams of a set of items, stored in flat arrays.

A trie of overlapping n-grams has several states per word, so states are kept implicit: each is a
``position`` in the items' word array and a ``depth``, and represents the n-gram of that length
starting there. Identical n-grams share the state of their first occurrence. Transitions along an
item need no lookup table, so only branches off it are stored, at most one per position. A state's
failure link is the same n-gram without its first word. Memory use is about 25 bytes per word.
"""

from __future__ import annotations

import numpy as np

from digzone.llm.batches import ranges

# Sentinel that separates items or texts and also represents out-of-vocabulary words.
ITEM_SEPARATOR = -1
# Text is scanned in vectorized lanes of this many words each.
LANE_WORDS = 64


class WindowAutomaton:
    """Matches every n-gram of ``window`` words from an item, and shorter items in full.

    ``words`` holds the items as zero-based word ids, with an ``ITEM_SEPARATOR`` after each item.
    """

    def __init__(self, words: np.ndarray, window: int) -> None:
        self._words = np.append(words, ITEM_SEPARATOR).astype(np.int32)
        self._window = window
        self._alphabet = int(self._words.max()) + 1
        self._item_ends = np.flatnonzero(words == ITEM_SEPARATOR)
        # Position ``i`` shares a prefix of ``_shared[i]`` words with position ``_earlier[i]``.
        self._shared = np.zeros(len(self._words), np.min_scalar_type(window + 1))
        self._earlier = np.zeros(len(self._words), np.int32)
        self._grow_trie()
        self._mark_outputs()

    @property
    def tables(self) -> dict:
        """All of the automaton's data, as scalars and arrays."""
        return vars(self)

    @classmethod
    def from_tables(cls, tables: dict) -> WindowAutomaton:
        automaton = cls.__new__(cls)
        vars(automaton).update(tables)
        return automaton

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the exclusive end offset, length and state of each match in ``words``."""
        positions, depths = self._read(words)
        ends = np.flatnonzero(depths)
        positions = positions[ends]
        depths = depths[ends]
        matches = []
        while True:
            has_output = self._shortest[positions + depths - 1] <= depths
            ends = ends[has_output]
            positions = positions[has_output]
            depths = depths[has_output]
            states = self._state(positions, depths)
            is_indexed = self._listed[np.searchsorted(self._listed, states)] == states
            is_accepting = is_indexed | (depths == self._window)
            matches.append(np.stack([ends + 1, depths, states])[:, is_accepting])
            if not len(ends):
                return tuple(np.concatenate(matches, axis=1))
            positions = self._first_equal(positions + 1, depths - 1)
            depths = depths - 1

    def holders(self, states: np.ndarray) -> np.ndarray:
        """Return the indexes of the items containing a match for any of the given states."""
        states = np.unique(states)
        starts, ends = (
            np.searchsorted(self._listed, states, side) for side in ("left", "right")
        )
        positions, depths = np.divmod(states, self._window + 1)
        first_items = np.searchsorted(
            self._item_ends, positions[depths == self._window]
        )
        return np.union1d(
            first_items, self._listed_items[ranges(starts, ends - starts)]
        )

    def _grow_trie(self) -> None:
        """Build the trie level by level, sorting positions into groups with a common prefix."""
        positions = np.flatnonzero(self._words != ITEM_SEPARATOR).astype(np.int32)
        branch_keys = []
        targets = []
        for depth in range(self._window):
            positions = positions[self._words[positions + depth] != ITEM_SEPARATOR]
            parents = np.where(
                self._shared[positions] >= depth, self._earlier[positions], positions
            )
            keys = self._way(parents, depth, self._words[positions + depth])
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            positions = positions[order]
            parents = parents[order]
            is_first = np.concatenate(
                [np.ones(len(keys[:1]), bool), keys[1:] != keys[:-1]]
            )
            first_positions = positions[is_first][
                np.cumsum(is_first, dtype=np.int32) - 1
            ]
            self._earlier[positions[~is_first]], self._shared[positions[~is_first]] = (
                first_positions[~is_first],
                depth + 1,
            )
            if depth == 0:
                self._from_root = positions[is_first]
            else:
                branch_keys.append(keys[is_first & (positions != parents)])
                targets.append(positions[is_first & (positions != parents)])
            positions = positions[~(is_first & np.roll(is_first, -1))]
        self._branches = np.concatenate([*branch_keys, [np.iinfo(np.int64).max]])
        self._targets = np.concatenate([*targets, [0]], dtype=np.int32)

    def _mark_outputs(self) -> None:
        """Index short items, duplicate n-grams, and the shortest match ending at each word."""
        lengths = np.diff(self._item_ends, prepend=-1) - 1
        short_items = np.flatnonzero((lengths > 0) & (lengths < self._window))
        short_positions = self._first_equal(
            (self._item_ends - lengths)[short_items], lengths[short_items]
        )
        duplicates = np.flatnonzero(self._shared == self._window)
        states = np.concatenate(
            [
                self._state(short_positions, lengths[short_items]),
                self._state(self._earlier[duplicates], self._window),
            ]
        )
        items = np.concatenate(
            [short_items, np.searchsorted(self._item_ends, duplicates)], dtype=np.int32
        )
        order = np.argsort(states)
        self._listed = np.append(states[order], np.iinfo(np.int64).max)
        self._listed_items = items[order]

        self._shortest = np.full_like(self._shared, self._window)
        all_positions = np.arange(len(self._words), dtype=np.int32)
        for length in np.unique(lengths[short_items])[::-1]:
            is_item = np.zeros(len(self._words), bool)
            is_item[short_positions[lengths[short_items] == length]] = True
            is_start = is_item[
                self._first_equal(all_positions, np.full_like(self._shared, length))
            ]
            self._shortest[np.flatnonzero(is_start) + length - 1] = length

    def _read(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state after each word.

        Each lane starts ``window - 1`` words early, so lanes can be scanned independently.
        """
        overlap = self._window - 1
        num_lanes = len(words) // LANE_WORDS + 1
        padded = np.pad(
            words,
            (overlap, num_lanes * LANE_WORDS - len(words)),
            constant_values=ITEM_SEPARATOR,
        )
        state = np.zeros((2, num_lanes), np.int32)
        states = np.empty((2, num_lanes, LANE_WORDS), np.int32)
        for step in range(overlap + LANE_WORDS):
            self._advance(*state, padded[step::LANE_WORDS][:num_lanes])
            states[:, :, max(step - overlap, 0)] = state
        return tuple(states.reshape(2, -1)[:, : len(words)])

    def _advance(
        self, positions: np.ndarray, depths: np.ndarray, words: np.ndarray
    ) -> None:
        """Advance each lane by one word, following failure links until a transition matches."""
        depths[words == ITEM_SEPARATOR] = 0
        pending = np.flatnonzero(depths)
        while len(pending):
            position = positions[pending]
            depth = depths[pending]
            word = words[pending]
            key = self._way(position, depth, word)
            branch = np.searchsorted(self._branches, key)
            has_branch = self._branches[branch] == key
            is_mismatch = ~has_branch & (
                (depth == self._window) | (self._words[position + depth] != word)
            )
            position[has_branch] = self._targets[branch[has_branch]]
            position[is_mismatch] = self._first_equal(
                position[is_mismatch] + 1, depth[is_mismatch] - 1
            )
            positions[pending], depths[pending] = position, np.where(
                is_mismatch, depth - 1, depth + 1
            )
            pending = pending[is_mismatch & (depth > 1)]
        at_root = (depths == 0) & (words != ITEM_SEPARATOR)
        positions[at_root], depths[at_root] = self._from_root[words[at_root]], 1

    def _first_equal(self, positions: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the position of the first occurrence of each n-gram."""
        positions = positions.copy()
        pending = np.flatnonzero(depths)
        while len(
            pending := pending[self._shared[positions[pending]] >= depths[pending]]
        ):
            positions[pending] = self._earlier[positions[pending]]
        return positions

    def _state(self, positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        return positions.astype(np.int64) * (self._window + 1) + depths

    def _way(
        self, positions: np.ndarray, depths: np.ndarray | int, words: np.ndarray
    ) -> np.ndarray:
        """Encode a state and a word as an integer transition key that sorts by depth first."""
        return (
            np.int64(len(self._words)) * depths + positions
        ) * self._alphabet + words
