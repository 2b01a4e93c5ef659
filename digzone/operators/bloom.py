"""A fixed-size Bloom filter for pruning non-matching rows before a join's shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Filter size in 64-bit words. Ten million keys give a false positive rate of about 1 in 16.
WORDS = 1 << 20


class BloomFilter:
    """A Bloom filter over a DataFrame's keys, stored in at most ``num_words`` rows.

    Each key sets three bits in one word, and the non-zero words are broadcast. Too many keys raise
    the false positive rate but never cause false negatives. The key columns must have the same
    types when the filter is built and when it is probed.
    """

    def __init__(
        self, df: DataFrame, *key: Column | str, num_words: int = WORDS
    ) -> None:
        self._key, self._words = key, num_words
        word_index, mask = self._place()
        self._table = df.groupBy(word_index.alias("bloom_word")).agg(
            bit_or(mask).alias("bloom_bits")
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._probe(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        (word_index, mask), bloom_df = self._place(), self._table
        might_contain = (word_index == bloom_df["bloom_word"]) & (
            bloom_df["bloom_bits"].bitwiseAND(mask) == mask
        )
        return df.join(broadcast(bloom_df), might_contain, how)

    def _place(self) -> tuple[Column, Column]:
        key_hash = xxhash64(*self._key)
        first_bit, second_bit, third_bit = (
            call_function(
                "shiftleft",
                lit(1).cast("bigint"),
                shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
            )
            for shift in (0, 6, 12)
        )
        word_index = pmod(shiftright(key_hash, 18), self._words)
        return word_index, first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
