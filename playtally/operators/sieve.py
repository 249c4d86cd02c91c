"""Bloom filter for prefiltering rows on read when the key set is too large to broadcast.

This is a split-block Bloom filter stored as a DataFrame with one row per block. Each key hashes to
one block and sets one bit in each of its words. Spark builds the filter with an aggregation and
probes it with a join, so the keys themselves never leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from playtally.functions.bits import bitset_agg, bitset_contains
from playtally.session import materialize

# Caps the hash table at about 100 MB, regardless of the number of keys.
MAX_BLOCKS = 1 << 20
# The false positive rate is 1 in 1,000 up to a quarter of this limit, 1 in 30 at half of it and
# 1 in 3 at the limit. Beyond that, the filter is not worth the cost of broadcasting it.
MAX_SIEVE_KEYS = 128 * MAX_BLOCKS

_WORDS, _WORD_BITS, _KEYS_PER_BLOCK = 8, 63, 32


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored in ``blocks``, with the join condition ``fits`` to test membership."""

    blocks: DataFrame
    fits: Column

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], count: int) -> BloomFilter:
        """Build a filter on ``keys``, sized for ``count`` distinct values. Triggers a Spark job.

        Matching is null-safe. The rows to be filtered must have the same key types as ``df``.
        """
        num_blocks = min(count // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        key_hash = xxhash64(*keys)
        block_index = pmod(key_hash, lit(num_blocks))
        word_aggs = []
        might_contain = block_index == col("sieve_block")
        for word_index in range(_WORDS):
            bit_index = pmod(xxhash64(key_hash, lit(word_index)), lit(_WORD_BITS)).cast(
                "int"
            )
            word_aggs.append(bitset_agg(bit_index).alias(f"sieve_word_{word_index}"))
            might_contain &= bitset_contains(f"sieve_word_{word_index}", bit_index)
        return cls(
            materialize(df.groupBy(block_index.alias("sieve_block")).agg(*word_aggs)),
            might_contain,
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives, without a shuffle."""
        return df.join(broadcast(self.blocks), self.fits, "semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely absent, the complement of :meth:`passed`."""
        return df.join(broadcast(self.blocks), self.fits, "anti")
