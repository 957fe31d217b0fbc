"""Filter a large table by a set of integer keys without shuffling the whole table.

Small key sets are broadcast directly. For larger sets, a bounded-size split-block Bloom filter (Putze, Sanders and
Singler, 2007) is broadcast instead. It is a regular DataFrame, built by an aggregation and probed by a join. Only rows
that pass the filter are shuffled, and an exact join removes the false positives. The false positive rate is under 1%
for 50 million keys and about 8% for 100 million.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from fitloom.operators import side_tables

# Each block is one row of the Bloom filter. A key sets one bit in each of its block's 64-bit words.
_WORDS = ["_word0", "_word1", "_word2", "_word3"]
_KEYS_PER_BLOCK = 16
# Above this load the false positive rate exceeds 50%, so the filter is not worth broadcasting.
_MAX_KEYS_PER_BLOCK = 128


class KeySet:
    """The set of values in the non-null ``key`` column of a DataFrame with at most ``n_keys`` rows, duplicates allowed."""

    def __init__(self, df: DataFrame, key: str, n_keys: int):
        self._key = key
        self._filter = None
        keys = df.select(key)
        if n_keys <= side_tables.MAX_BROADCAST_ROWS:
            self._keys = broadcast(keys)
            return
        # Deduplicate the keys to avoid skew in the exact join.
        self._keys = keys.distinct()
        self._n_blocks = min(
            -(-n_keys // _KEYS_PER_BLOCK), side_tables.MAX_BROADCAST_ROWS
        )
        if n_keys <= _MAX_KEYS_PER_BLOCK * self._n_blocks:
            words = (
                bit_or(self._bit(word_idx)).alias(word)
                for word_idx, word in enumerate(_WORDS)
            )
            self._filter = broadcast(
                keys.groupBy(self._block().alias("_block")).agg(*words)
            )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self._filter is not None:
            df = self._probed(df, "left_semi")
        return self._joined(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set. ``df`` may be scanned twice, so it must be deterministic."""
        if self._filter is None:
            return self._joined(df, "left_anti")
        return self._probed(df, "left_anti").union(
            self._joined(self._probed(df, "left_semi"), "left_anti")
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        keys = self._keys.withColumnRenamed(self._key, "_member")
        return df.join(keys, col(self._key) == col("_member"), how)

    def _probed(self, df: DataFrame, how: str) -> DataFrame:
        bit_checks = (
            col(word).bitwiseAND(self._bit(word_idx)) != 0
            for word_idx, word in enumerate(_WORDS)
        )
        return df.join(
            self._filter, reduce(and_, bit_checks, self._block() == col("_block")), how
        )

    def _hash(self) -> Column:
        # Cast to bigint so equal values of different integer types have the same hash.
        return xxhash64(col(self._key).cast("bigint"))

    def _bit(self, word_idx: int) -> Column:
        """Return the key's single-bit mask for one word, derived from six bits of its hash."""
        bit_idx = shiftright(self._hash(), 6 * word_idx).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_idx)

    def _block(self) -> Column:
        return shiftrightunsigned(self._hash(), 6 * len(_WORDS)) % self._n_blocks
