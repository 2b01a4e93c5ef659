"""Split text into words, for a single text or a whole batch.

A word is a maximal run of ASCII letters, digits and non-ASCII characters. Only A-Z is
lower-cased, so splitting can operate directly on UTF-8 bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from digzone.llm.batches import numpy_to_binary, binary_to_numpy, sizes_to_offsets

# Byte translation table that lower-cases A-Z and maps word separators to a space.
SPACE = 0x20
NORMALISATION_TABLE = bytes(
    n if n > 0x7F or chr(n).isalnum() else SPACE for n in range(256)
).lower()


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts. The words of text ``n`` start at ``offsets[n]``."""

    spellings: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbers(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 for out-of-vocabulary words."""
        return pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()


def normalised_words(text: bytes) -> list[bytes]:
    """Split a single text into normalised words."""
    return text.translate(NORMALISATION_TABLE).split()


def split_words(texts: pa.Array) -> WordBatch:
    """Split a binary column into normalised words. The column must not contain nulls."""
    data, text_offsets = binary_to_numpy(texts)
    normalised = np.frombuffer(data.tobytes().translate(NORMALISATION_TABLE), np.uint8)
    is_word_byte = normalised != SPACE
    continues_word = np.zeros(len(normalised) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = numpy_to_binary(normalised[is_word_byte], sizes_to_offsets(ends - starts))
    return WordBatch(words, np.searchsorted(starts, text_offsets))
