"""A Bloom filter stored as a DataFrame, used to drop non-matching rows at scan time before a join shuffles them.

A key sets four bits in one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters",
2007). The DataFrame has one row per word in use, capped at `spark.dunlin.keyFilterWords`, so it can be broadcast
regardless of the number of keys. At eight keys per word, the false positive rate is about 3%.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.operators.sizing import key_filter_words

BITS_PER_KEY = 4
_BIT_ADDRESS = 6


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over a set of keys. False positives are possible, but false negatives are not.

    Keys are hashed without casting, so rows must be tested with columns of the same types, in the same order.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> KeyFilter:
        """Build a filter keyed on all columns of `keys_df`. Duplicates are combined before the shuffle."""
        size = key_filter_words(keys_df.sparkSession)
        word_index, mask = _word_index_and_mask(F.xxhash64(*keys_df.columns), size)
        return cls(
            keys_df.groupBy(word_index.alias("_filter_word")).agg(
                F.bit_or(mask).alias("_filter_bits")
            ),
            size,
        )

    def passing(
        self, df: DataFrame, *key_cols: Column | str, unless: Column | None = None
    ) -> DataFrame:
        """Return the rows whose key may be in the set. Rows that match `unless` bypass the filter."""
        word_index, mask = _word_index_and_mask(F.xxhash64(*key_cols), self.size)
        might_contain = (word_index == F.col("_filter_word")) & (
            F.col("_filter_bits").bitwiseAND(mask) == mask
        )
        if unless is None:
            return df.join(F.broadcast(self.words), might_contain, "left_semi")
        joined = df.join(F.broadcast(self.words), might_contain, "left")
        return joined.filter(unless | F.isnotnull("_filter_word")).drop(
            *self.words.columns
        )


def _word_index_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Derive a key's word index from the high bits of its hash and its bit mask from the low bits."""
    positions = (
        F.shiftright(key_hash, _BIT_ADDRESS * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    word_index = F.shiftrightunsigned(key_hash, _BIT_ADDRESS * BITS_PER_KEY) % num_words
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
