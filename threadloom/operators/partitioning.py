"""Utilities for balancing partitions, reducing shuffle size and handling data skew."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Tables up to this size are cheap to shuffle and may have fewer row groups than there are cores.
SMALL_TABLE_BYTES = 512 * 2**20

# Maximum number of 64-bit words in a Bloom filter. The false positive rate is about 2% at ten million keys.
_FILTER_WORDS = 2**21

_KEY_HASH = "_key_hash"


def join_skewed(
    rows: DataFrame, aggregated_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a DataFrame aggregated on that key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which an aggregate on the join key does not. Adding the key's hash to the join keys forces
    another shuffle of the smaller side. That side is still broadcast if it is small enough.
    """
    if any(
        rows.schema[name].dataType != aggregated_df.schema[name].dataType
        for name in key
    ):
        return rows.join(aggregated_df, list(key), how)
    left, right = (
        df.withColumn(_KEY_HASH, xxhash64(*key)) for df in (rows, aggregated_df)
    )
    return left.join(right, [_KEY_HASH, *key], how).drop(_KEY_HASH)


def narrowed(rows: DataFrame, key: Sequence[str], keys_df: DataFrame) -> DataFrame:
    """Pre-filter ``rows`` with a Bloom filter of ``keys_df`` to reduce the shuffle in a later join.

    Use this to join a very large table to a much smaller one that is still too large to broadcast.
    Only the fixed-size filter is broadcast. There are no false negatives, but the false positive rate
    grows with the number of keys. The columns of ``keys_df`` must have the same types as ``key``.
    """
    return split_by_bloom_filter(rows, key, keys_df)[0]


def split_by_bloom_filter(
    rows: DataFrame, key: Sequence[str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches of ``keys_df`` and definite non-matches, without shuffling either."""
    if _is_small(rows):
        return rows, rows.limit(0)
    word_index, mask = _bloom_word_and_mask(keys_df.columns)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask(key)
    may_match = (col("_word") == word_index) & (col("_bits").bitwiseAND(mask) == mask)
    candidates_df, unmatched_df = (
        rows.join(broadcast(bloom_df), may_match, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates_df, unmatched_df


def repartition_if_small(df: DataFrame, *key: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if ``df`` is small and has fewer files than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *key)
        if _is_small(df) and len(df.inputFiles()) < n_cores
        else df
    )


def cluster_for_write(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition and sort stored or cached rows before a write partitioned by ``order[0]``.

    A small output partition becomes one file, while a large one is split across as many tasks as needed.
    """
    n_partitions = max(
        rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.repartitionByRange(n_partitions, *order).sortWithinPartitions(*order)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _is_small(df: DataFrame) -> bool:
    """Check whether the optimizer's size estimate (the file size for a stored table) is within ``SMALL_TABLE_BYTES``."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= SMALL_TABLE_BYTES
    )


def _bloom_word_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the three bits it sets in that word."""
    key_hash = xxhash64(*key)
    # Shifting a 64-bit value uses only the lowest six bits of the shift distance.
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), shiftright(key_hash, offset))
        for offset in (32, 40, 48)
    ]
    return pmod(key_hash, lit(_FILTER_WORDS)), reduce(lambda a, b: a.bitwiseOR(b), bits)
