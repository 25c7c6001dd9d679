"""Top-k, deduplication and row numbering without moving a whole group or table into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from threadloom.operators.partitioning import join_skewed
from threadloom.sources.scratch import write_snapshot

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_PARTITION_ID_COLUMN = "_task"

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    alias: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``alias``.

    Each partition is reduced to its local top ``k`` per group before the shuffle, so a skewed group
    costs no more than any other. Spark plans this step itself for ``k`` up to the window group limit threshold.
    """
    if k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        tagged_df = df.withColumn(_PARTITION_ID_COLUMN, spark_partition_id())
        df = _window_top_k(
            tagged_df, [*group_by, _PARTITION_ID_COLUMN], order_by, k, alias
        ).drop(_PARTITION_ID_COLUMN, alias)
    return _window_top_k(df, group_by, order_by, k, alias)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row according to ``order_by``."""
    return top_per_group(df, key, order_by, 1, "_first").drop("_first")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], alias: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. ``order_by`` must not have ties.

    Each range partition is numbered independently, then offset by the row counts of the preceding
    partitions. Only those counts, one per partition, are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partition_id = shiftright(alias, _ROW_BITS).cast("int")
    snapshot = write_snapshot(
        sorted_df.withColumn(alias, monotonically_increasing_id()),
        last_range=F.max(partition_id),
    )
    max_partition_id = snapshot.totals["last_range"] or 0
    partition_sizes = (
        dict(snapshot.rows.groupBy(partition_id).count().collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(max_partition_id)), initial=1
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return snapshot.rows.withColumn(
        alias, offset + col(alias).bitwiseAND(2**_ROW_BITS - 1)
    )


def with_row_number_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], alias: str
) -> DataFrame:
    """Number the rows of each non-null group from 1. Unlike a window, this splits a large group across tasks."""
    numbered_df = with_row_number(df, [*group_by, *order_by], alias)
    offsets = numbered_df.groupBy(*group_by).agg((F.min(alias) - 1).alias("_offset"))
    return (
        join_skewed(numbered_df, offsets, group_by)
        .withColumn(alias, col(alias) - col("_offset"))
        .drop("_offset")
    )


def _window_top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    alias: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(alias, row_number).where(col(alias) <= k)
