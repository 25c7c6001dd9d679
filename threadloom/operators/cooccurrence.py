"""Co-occurrence counts, computed as a tiled product of two sparse membership matrices."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    pmod,
    size,
    xxhash64,
)

from threadloom.operators.partitioning import join_skewed
from threadloom.sources.scratch import Snapshot, write_snapshot

# Approximate number of items per slice when an owner's items are split for multiplication.
SLICE_SIZE = 256

_CELLS_PER_TASK = 50_000_000


def count_shared(
    members: DataFrame,
    owner_columns: Sequence[str],
    item_column: str,
    others: DataFrame | None = None,
) -> DataFrame:
    """Count the owners shared by items ``a`` and ``b`` as ``n_shared``, given distinct owner-item rows.

    ``a`` comes from ``members`` and ``b`` from ``others``, with ``a != b``. Without ``others``, both come from
    ``members`` and ``a < b``. Callers should exclude high-degree owners that would produce a full cross product.
    Any remaining large owner has its items split into slices, so each tile (a pair of slices) is a bounded
    unit of work that can run in any task. Each task aggregates its tiles before the counts are shuffled.
    """
    row_slices = _build_item_slices(members, owner_columns, item_column)
    column_slices = (
        row_slices
        if others is None
        else _build_item_slices(others, owner_columns, item_column)
    )
    estimated_cells = math.sqrt(
        (row_slices.totals["squares"] or 0) * (column_slices.totals["squares"] or 0)
    )
    n_partitions = max(
        members.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimated_cells / _CELLS_PER_TASK),
    )

    tiles = row_slices.rows.toDF(*owner_columns, "row", "row_items", "n_rows").join(
        column_slices.rows.toDF(*owner_columns, "column", "column_items", "n_columns"),
        list(owner_columns),
    )
    a, b = col("a"), col("b")
    return (
        tiles.repartition(n_partitions, *owner_columns, "row", "column")
        .withColumn("a", explode("row_items"))
        .withColumn("b", explode("column_items"))
        .where(a < b if others is None else a != b)
        .groupBy("a", "b")
        .agg(count("*").alias("n_shared"))
    )


def _build_item_slices(
    members: DataFrame, owner_columns: Sequence[str], item_column: str
) -> Snapshot:
    slice_counts = members.groupBy(*owner_columns).agg(
        ceil(count("*") / SLICE_SIZE).alias("n_slices")
    )
    slices = (
        join_skewed(members, slice_counts, owner_columns)
        .groupBy(*owner_columns, pmod(xxhash64(item_column), "n_slices").alias("slice"))
        .agg(
            collect_list(item_column).alias("items"),
            F.max("n_slices").alias("n_slices"),
        )
    )
    return write_snapshot(
        slices, squares=F.sum(F.pow(size("items"), 2) * col("n_slices"))
    )
