"""Bloom filter pruning to reduce the rows shuffled by a join or aggregation."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.operators.joins import null_safe_join
from claimgraph.session import get_max_group_rows

# 16 bits per key, with the filter size capped at 24 MiB.
_WORDS_PER_BLOCK = 6
_KEYS_PER_BLOCK = 24
_MOST_BLOCKS = 1 << 19


class Sieve:
    """A split-block Bloom filter (Putze et al., 2007), broadcast as a table of bounded size.

    There are no false negatives. False positives are rare, but become more frequent once the filter reaches its
    maximum size. Rows with equal keys always get the same result, and nulls are treated as equal.
    """

    def __init__(self, hashes: DataFrame):
        """``hashes`` has one column, the ``xxhash64`` of each key, and is read more than once."""
        self._count = min(hashes.count() // _KEYS_PER_BLOCK + 1, _MOST_BLOCKS)
        block_index, bit_masks = self._place(F.col("hash"))
        words = (F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
        self._blocks = F.broadcast(
            hashes.toDF("hash").groupBy(block_index.alias("_block")).agg(*words)
        )

    @classmethod
    def of(cls, keys_df: DataFrame) -> "Sieve":
        """Build a filter from the rows of ``keys_df``. Probe columns must have the same types and order."""
        return cls(keys_df.select(F.xxhash64(*keys_df.columns)))

    def passed(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self._join(df, keys, "left_semi")

    def rejected(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self._join(df, keys, "left_anti")

    def _join(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        # Wrapping the hash in explode() makes Spark compute it once per row rather than once per bit.
        hashed_df = df.withColumn("_hash", F.explode(F.array(F.xxhash64(*keys))))
        block_index, bit_masks = self._place(F.col("_hash"))
        bit_checks = (
            F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()
        )
        return hashed_df.join(
            self._blocks,
            reduce(operator.and_, bit_checks, block_index == F.col("_block")),
            how,
        ).drop("_hash")

    def _place(self, key_hash: Column) -> tuple[Column, dict[str, Column]]:
        """Return the block index for a hash, and its bit mask for each word in the block."""
        bit_offsets = (
            F.shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
            for word in range(_WORDS_PER_BLOCK)
        )
        bit_masks = {
            f"_word_{word}": F.call_function("shiftleft", F.expr("1L"), offset)
            for word, offset in enumerate(bit_offsets)
        }
        return (
            F.shiftrightunsigned(key_hash, 6 * _WORDS_PER_BLOCK) % self._count,
            bit_masks,
        )


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Perform a null-safe semi join on the columns of ``keys_df``, which should be materialized.

    Few non-matching rows are shuffled.
    """
    bloom_filter = _build_key_filter(df, keys_df)
    candidates_df = bloom_filter.passed(df, keys_df.columns) if bloom_filter else df
    return null_safe_join(
        candidates_df, keys_df.distinct(), keys_df.columns, "left_semi"
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Perform a null-safe anti join, the complement of ``semi_join_keys``. ``df`` may be read twice."""
    bloom_filter = _build_key_filter(df, keys_df)
    candidates_df = bloom_filter.passed(df, keys_df.columns) if bloom_filter else df
    unmatched_df = null_safe_join(
        candidates_df, keys_df.distinct(), keys_df.columns, "left_anti"
    )
    return (
        unmatched_df.union(bloom_filter.rejected(df, keys_df.columns))
        if bloom_filter
        else unmatched_df
    )


def _build_key_filter(df: DataFrame, keys_df: DataFrame) -> Sieve | None:
    """Build a Bloom filter of ``keys_df``.

    Return None for small key sets, which Spark can broadcast directly, and for mismatched key types, which hash
    differently.
    """
    types_match = df.select(keys_df.columns).dtypes == keys_df.dtypes
    return (
        Sieve.of(keys_df)
        if types_match and keys_df.count() > get_max_group_rows(df.sparkSession)
        else None
    )
