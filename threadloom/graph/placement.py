"""Pre-partitioned, cached edges for iterative joins against changing vertex values.

The edges are shuffled once. Later steps shuffle only vertex values and messages.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from threadloom.operators.partitioning import cached
from threadloom.session import clone_session
from threadloom.sources.scratch import Snapshot, write_snapshot

# Approximate number of edges per salt bucket for a skewed key.
EDGES_PER_SLICE = 100_000

# Target upper and lower bounds on edges per partition, used to choose the partition count.
_MOST_EDGES_PER_TASK = 5_000_000
_FEWEST_EDGES_PER_TASK = 50_000

# These settings keep each step's per-vertex aggregates co-partitioned with the edges for the next join,
# let many steps run as one job, and let every step reuse the code generated for the first.
_FIXED_PLAN = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.useIdInClassName": "false",
}

_SLICE, _N_SLICES = "_slice", "_n_slices"


@dataclass(frozen=True)
class PartitionedEdges:
    """Edge ``rows``, partitioned and sorted by ``key``, plus a salt if there are skewed keys (``hubs``)."""

    rows: DataFrame
    key: list[str]
    hubs: DataFrame | None
    session: SparkSession

    def store(self, df: DataFrame, **totals: Column) -> Snapshot:
        """Write a snapshot of ``df`` using the loop's ``session``, whose settings avoid reshuffling the edges."""
        return write_snapshot(df, self.session, **totals)

    def join(self, values: DataFrame) -> DataFrame:
        """Inner join with a DataFrame that has one row per key, replicating skewed keys to each salt bucket."""
        if self.hubs is None:
            return self.rows.join(values, self.key)
        salts = explode(sequence(lit(0), coalesce(_N_SLICES, lit(1)) - 1))
        replicated = (
            values.join(self.hubs, self.key, "left")
            .withColumn(_SLICE, salts)
            .drop(_N_SLICES)
        )
        return self.rows.join(replicated, [*self.key, _SLICE]).drop(_SLICE)


@contextmanager
def placed(
    edges: DataFrame,
    key: Sequence[str],
    *,
    n_vertices: int = 0,
    skewed_joins: bool = False,
) -> Iterator[PartitionedEdges]:
    """Partition and cache ``edges`` for joins on ``key`` within the context. Lost partitions are reread from a snapshot.

    In a query run through ``store``, every shuffle uses the edges' partition count, so the edges are never
    reshuffled. ``n_vertices`` raises that count for a loop with more vertices than edges. Set ``skewed_joins``
    if the loop has other joins with hot keys; adaptive query execution then stays enabled to split them.
    """
    spark, key = edges.sparkSession, list(key)
    snapshot = write_snapshot(edges, n=count("*"))
    skewed_keys = (
        _find_skewed_keys(snapshot.rows, key)
        if snapshot.totals["n"] > EDGES_PER_SLICE
        else None
    )
    df, partition_cols = (
        (snapshot.rows, key)
        if skewed_keys is None
        else (_salt_edges(snapshot.rows, skewed_keys, key), [*key, _SLICE])
    )

    n_partitions = _choose_partition_count(spark, max(snapshot.totals["n"], n_vertices))
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        **({} if skewed_joins else _FIXED_PLAN),
    }
    with cached(
        df.repartition(n_partitions, *partition_cols).sortWithinPartitions(
            *partition_cols
        )
    ) as df:
        # The planner only knows a cached DataFrame's partitioning once the cache is materialized.
        df.count()
        yield PartitionedEdges(df, key, skewed_keys, clone_session(spark, settings))
    snapshot.discard()


def _choose_partition_count(spark: SparkSession, n_edges: int) -> int:
    """Choose a partition count for ``n_edges``, capped at the larger of the core and shuffle partition counts."""
    n_cores = spark.sparkContext.defaultParallelism
    usable_cores = min(n_cores, math.ceil(n_edges / _FEWEST_EDGES_PER_TASK))
    required_partitions = min(
        math.ceil(n_edges / _MOST_EDGES_PER_TASK),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(1, usable_cores, required_partitions)


def _find_skewed_keys(edges: DataFrame, key: list[str]) -> DataFrame | None:
    """Return the keys that need multiple salt buckets with their bucket counts, or None if there are none."""
    bucket_counts = edges.groupBy(*key).agg(
        ceil(count("*") / EDGES_PER_SLICE).alias(_N_SLICES)
    )
    skewed_keys = write_snapshot(bucket_counts.where(col(_N_SLICES) > 1), n=count("*"))
    return skewed_keys.rows if skewed_keys.totals["n"] else None


def _salt_edges(
    stored_edges: DataFrame, skewed_keys: DataFrame, key: list[str]
) -> DataFrame:
    """Salt edges by file name and row index, which spreads duplicate edges and is deterministic across retries."""
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    joined = stored_edges.withColumn(_SLICE, position_hash).join(
        skewed_keys, key, "left"
    )
    return joined.withColumn(_SLICE, pmod(_SLICE, coalesce(_N_SLICES, lit(1)))).drop(
        _N_SLICES
    )
