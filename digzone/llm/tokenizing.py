"""Convert text to token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from digzone.llm.batches import numpy_to_binary, sizes_to_offsets, slice_by_bytes

SLICE_BYTES = 8 << 20
CACHED_PIECES = 1 << 20
PIECES_PER_CALL = 1 << 9

# Each Latin-1 letter normalises to a single letter, so trailing punctuation is a separate word.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
PLAIN_LETTERS = "".join(
    letter for letter in map(chr, range(256)) if re.match(PLAIN_WORD, letter)
)
# Apostrophes and brackets are excluded because they can be part of contractions and special tokens.
PUNCTUATION = '.,;:!?"#$%&*+-='


@dataclass(frozen=True)
class TokenizedCorpus:
    """Tokenized documents. ``rows`` has ``doc_id`` and ``ids``, a buffer of ``dtype`` token ids."""

    rows: DataFrame
    dtype: str


class TextEncoder:
    """Encoder that calls the tokenizer once per text."""

    def __init__(self, definition: str, dtype: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._dtype = dtype
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        ids = [
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        ]
        return np.fromiter(chain(*ids), self._dtype), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class WordEncoder(TextEncoder):
    """Encoder that tokenizes each distinct piece once and keeps the results in a bounded cache.

    A plain word is split into two pieces, its lower-cased letters and its trailing punctuation, so
    its case and punctuation variants share a cache entry. Any other word is a single piece.
    """

    def __init__(self, definition: str, dtype: str) -> None:
        super().__init__(definition, dtype)
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._pieces = pa.array([], pa.string())
        self._ids = self._encoded(self._pieces, self._encode_apart)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        stripped = pc.ascii_rtrim(words, PUNCTUATION)
        is_plain = pc.match_substring_regex(stripped, PLAIN_WORD)
        base_words = pc.if_else(is_plain, pc.ascii_lower(stripped), words)
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, PLAIN_LETTERS), "")
        pieces = pa.concat_arrays([base_words, suffixes]).dictionary_encode()
        interleaved_indices = pieces.indices.to_numpy().reshape(2, len(words)).T.ravel()
        ids = self._piece_ids(pieces.dictionary).take(interleaved_indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.to_numpy()[::2].copy(), ids.values
        )

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.array(
            pc.match_substring_regex(pieces.take(misses), PLAIN_WORD), bool
        )
        for indices, encode_fn in (
            (misses[is_plain], self._encode_joined),
            (misses[~is_plain], self._encode_apart),
        ):
            cache_indices[indices] = len(self._pieces) + np.arange(len(indices))
            self._pieces = pa.concat_arrays([self._pieces, pieces.take(indices)])
            self._ids = pa.concat_arrays(
                [self._ids, self._encoded(pieces.take(indices), encode_fn)]
            )
        ids = self._ids.take(cache_indices)
        if len(self._pieces) > CACHED_PIECES:
            self._pieces, self._ids = pieces, ids
        return ids

    def _encoded(self, pieces: pa.Array, encode_fn: Callable) -> pa.Array:
        ids = [np.empty(0, self._dtype)]
        sizes = [np.empty(0, int)]
        for start in range(0, len(pieces), PIECES_PER_CALL):
            batch_ids, batch_sizes = encode_fn(
                pieces[start : start + PIECES_PER_CALL].to_pylist()
            )
            ids.append(batch_ids)
            sizes.append(batch_sizes)
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.concatenate(sizes)), np.concatenate(ids)
        )

    def _encode_apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the pieces and the token count of each piece."""
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, int), minlength=len(pieces))
        return np.array(encoding.ids, self._dtype), sizes

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``_encode_apart``, at half the cost when the tokens mark word boundaries."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self._dtype)
        sizes = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (ids, sizes) if len(sizes) == len(words) else self._encode_apart(words)


def tokenize(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, by_word: bool = False
) -> TokenizedCorpus:
    """Tokenize each ``text`` without truncation or special tokens, then append ``eos_token_id``.

    Set ``by_word`` if the tokenizer lower-cases, drops whitespace and encodes each word
    independently of other words and punctuation, as uncased WordPiece and BPE with end-of-word
    suffixes do. This produces the same ids at a fraction of the cost.

    A null or empty text yields only the EOS token. Every row is kept regardless of its ``doc_id``,
    and other columns are ignored. The tokenizer file is read on the driver and broadcast.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(
        eos_token_id, *Tokenizer.from_str(definition).get_vocab().values()
    )
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder and its cache.
        state = broadcast_state.value
        if "encoder" not in state:
            # Each task has one core, so disable the tokenizer's own threads.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["encoder"] = (WordEncoder if by_word else TextEncoder)(
                state["definition"], dtype
            )
        for batch in batches:
            for chunk in slice_by_bytes(batch, "text", SLICE_BYTES):
                ids, offsets = state["encoder"].encode(chunk["text"])
                with_eos = np.insert(
                    ids, offsets[1:], eos_token_id
                ), offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": numpy_to_binary(*with_eos)}
                )

    text = coalesce(make_valid_utf8("text"), lit("")).alias("text")
    texts = docs.select(col("doc_id").cast("bigint"), text)
    return TokenizedCorpus(
        texts.mapInArrow(tokenize_partition, "doc_id bigint, ids binary"), dtype
    )
