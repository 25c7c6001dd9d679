"""A Parquet layout for key lookups: hash-partitioned on the first key column, with files sorted by key.

Each write chooses a power-of-two bucket count based on its size. A write with ``n`` buckets assigns IDs
starting at ``n``, so a bucket ID alone determines which values it holds, and writes with different bucket
counts can be read together.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, left, length, lit, pmod, xxhash64

BUCKET_COLUMN = "bucket"

# Approximate compressed input size per bucket. Affects only the layout, never query results.
BYTES_PER_BUCKET = 2**29

_BUCKET_COUNTS = [2**power for power in range(18)]

# Comment IDs are sequential in base 36, so IDs that differ only in a suffix of this length are close in time.
_ID_SUFFIX_LENGTH = 4


def estimate_bucket_count(df: DataFrame, min_buckets: int | None = None) -> int:
    """Estimate the bucket count from the total size of the input files of ``df``."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    required = max(
        min_buckets or 1,
        math.ceil(
            sum(size for size in sizes if size < default_size) / BYTES_PER_BUCKET
        ),
    )
    return next(
        (count for count in _BUCKET_COUNTS if count >= required), _BUCKET_COUNTS[-1]
    )


def candidate_buckets(value: Column) -> list[Column]:
    """Return the value's bucket ID for each supported bucket count. These are constant-folded for a literal."""
    return [_bucket_id(value, count) for count in _BUCKET_COUNTS]


def prune_buckets(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the buckets that may contain the values in ``keys_df``. Only bucket IDs are collected."""
    if estimate_bucket_count(df) == 1:
        return df
    finest_buckets = (
        keys_df.select(_bucket_id(keys_df[0], _BUCKET_COUNTS[-1])).distinct().collect()
    )
    bucket_ids = {
        count + bucket % count
        for (bucket,) in finest_buckets
        for count in _BUCKET_COUNTS
    }
    return df.where(
        f"{BUCKET_COLUMN} IN ({', '.join(map(str, sorted(bucket_ids)))})"
        if bucket_ids
        else "false"
    )


def id_prefix(column: str) -> Column:
    """Return the ID prefix shared by comments close in time. Bucketing on it keeps recent comments in few buckets."""
    return left(col(column), length(column) - _ID_SUFFIX_LENGTH)


def repartition_by_bucket(
    df: DataFrame, key: Sequence[str], n_buckets: int
) -> DataFrame:
    """Rebalance and sort for a write partitioned by ``bucket``. Hot keys are split across tasks, one file per task."""
    bucketed_df = df.withColumn(BUCKET_COLUMN, _bucket_id(col(key[0]), n_buckets))
    return bucketed_df.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
        BUCKET_COLUMN, *key
    )


def repartition_by_key_range(
    df: DataFrame, key: Sequence[str], n_buckets: int
) -> DataFrame:
    """Like ``repartition_by_bucket``, but range-partition on a unique key so a bucket's files do not overlap.

    Single-bucket writes skip range partitioning, as they have too few files to justify the sampling pass.
    """
    if n_buckets == 1:
        return repartition_by_bucket(df, key, n_buckets)
    bucketed_df = df.withColumn(BUCKET_COLUMN, _bucket_id(col(key[0]), n_buckets))
    return bucketed_df.repartitionByRange(BUCKET_COLUMN, *key).sortWithinPartitions(
        BUCKET_COLUMN, *key
    )


def _bucket_id(value: Column, n_buckets: int) -> Column:
    return (n_buckets + pmod(xxhash64(value), lit(n_buckets))).cast("int")
