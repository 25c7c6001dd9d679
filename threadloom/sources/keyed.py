"""Merge-on-read upserts and key lookups on plain Parquet.

Each upsert appends only its own rows as a new batch under ``changes``, so it is atomic, never modifies
existing files, and has a cost independent of table size. Reads merge rows by key across batches. To limit
read amplification, recent batches are merged into progressively larger ``runs``. ``compact`` merges all
batches into ``compacted``, after which reads are plain scans again.

Concurrent writers are not supported.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from threadloom.operators.partitioning import narrowed
from threadloom.operators.ranking import first_per_key
from threadloom.session import configured
from threadloom.sources.batches import BATCH_COLUMN, BatchTable
from threadloom.sources.buckets import (
    BUCKET_COLUMN,
    estimate_bucket_count,
    candidate_buckets,
    repartition_by_key_range,
    prune_buckets,
)

# Tiered compaction fan-in: this many upserts merge into a run, this many runs into a larger run, and so on.
# Rewrites per row and batches per read both grow logarithmically with the number of upserts.
MERGE_EVERY = 16

# Reduces a DataFrame that includes the ``batch`` column to one row per key.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def keep_latest_by(*version_cols: str) -> MergeFunction:
    """Return a merge function keeping the row with the highest version (nulls lowest), then the latest batch."""
    return lambda df, key: _deduplicate_by_key(
        df, key, [desc(name) for name in (*version_cols, BATCH_COLUMN)]
    )


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table with one row per ``key``.

    Rows are bucketed by a hash of the first key column and sorted by the full key.
    Each write chooses a bucket count based on its size, with ``buckets`` as the minimum.
    The ``searchable`` columns get Parquet Bloom filters, so ``where`` can skip most row groups for
    equality predicates on those columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    merge: MergeFunction = keep_latest_by()
    buckets: int | None = None
    searchable: Sequence[str] = ()

    def next_batch(self) -> int:
        """Return the default batch ID for the next upsert."""
        return max(self._pieces(), default=-1) + 1

    def upsert(
        self,
        df: DataFrame,
        batch: int | None = None,
        precedence: Sequence[Column | str] = (),
    ) -> None:
        """Upsert ``df`` into the table. Replaying a ``batch`` ID is a no-op.

        Duplicate keys in ``df`` are resolved by keeping the first row in ``precedence`` order, or by the
        table's merge function if no order is given.
        """
        df = df.withColumn(BATCH_COLUMN, lit(0))
        deduplicated_df = (
            _deduplicate_by_key(df, self.key, precedence)
            if precedence
            else self.merge(df, self.key)
        )
        self.upsert_distinct(deduplicated_df, batch)

    def upsert_distinct(self, df: DataFrame, batch: int | None = None) -> None:
        """Like ``upsert``, for input that is already deduplicated by key."""
        next_batch = self.next_batch()
        batch = next_batch if batch is None else batch
        if batch < next_batch:
            return
        self._store(self._changes, batch, df)
        if _get_run_length(batch) > 1:
            after_batch = batch - _get_run_length(batch)
            overlaps_compacted = any(
                batch_id > after_batch for batch_id in self._compacted.finished()
            )
            self._store(
                self._compacted if overlaps_compacted else self._runs,
                batch,
                self._current(*self._scan(after_batch)),
            )

    def compact(self) -> None:
        """Rewrite the current rows as a single batch, so reads can skip all earlier batches."""
        scan_df, n_batches = self._scan()
        if n_batches > 1:
            self._store(
                self._compacted,
                self.next_batch() - 1,
                self._current(scan_df, n_batches),
            )

    def read(self) -> DataFrame:
        """Return the current row for every key."""
        return self._current(*self._scan())

    def lookup(self, first_value: Any, *other_values: Any) -> DataFrame:
        """Return the rows matching the given key prefix. Only one bucket per batch is scanned."""
        scan_df, n_batches = self._scan()
        key_literal = lit(first_value).cast(self.schema[self.key[0]].dataType)
        scan_df = scan_df.where(col(BUCKET_COLUMN).isin(candidate_buckets(key_literal)))
        for name, value in zip(
            self.key[: 1 + len(other_values)], (first_value, *other_values), strict=True
        ):
            scan_df = scan_df.where(col(name) == lit(value))
        return self._current(scan_df, n_batches)

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return all current rows in the buckets that may contain the leading key values in ``keys_df``."""
        scan_df, n_batches = self._scan()
        return self._current(prune_buckets(scan_df, keys_df), n_batches)

    def where(self, condition: Column) -> DataFrame:
        """Return the current rows matching a predicate on any column. Only candidate keys are merged."""
        scan_df, n_batches = self._scan()
        if n_batches > 1:
            scan_df = narrowed(
                scan_df, self.key, scan_df.where(condition).select(*self.key)
            )
        return self._current(scan_df, n_batches).where(condition)

    @property
    def _changes(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/changes")

    @property
    def _runs(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/runs")

    @property
    def _compacted(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/compacted")

    def _pieces(self) -> dict[int, tuple[BatchTable, int]]:
        """Map each batch ID to the table and upsert count of the largest segment ending at that ID."""
        return (
            {batch_id: (self._changes, 1) for batch_id in self._changes.finished()}
            | {
                batch_id: (self._runs, _get_run_length(batch_id))
                for batch_id in self._runs.finished()
            }
            | {
                batch_id: (self._compacted, batch_id + 1)
                for batch_id in self._compacted.finished()
            }
        )

    def _scan(self, after_batch: int = -1) -> tuple[DataFrame, int]:
        """Scan the fewest batches covering all upserts after ``after_batch``. Return the rows and batch count."""
        segments = self._pieces()
        ids_by_table = defaultdict(list)
        max_uncovered_id = math.inf
        for batch_id in sorted(segments, reverse=True):
            if after_batch < batch_id <= max_uncovered_id:
                table, n_upserts = segments[batch_id]
                ids_by_table[table].append(batch_id)
                max_uncovered_id = batch_id - n_upserts
        schema = StructType([*self.schema, StructField(BUCKET_COLUMN, IntegerType())])
        scans = [table.read(schema, ids) for table, ids in ids_by_table.items()] or [
            self._changes.read(schema, [])
        ]
        return reduce(DataFrame.unionByName, scans), sum(
            map(len, ids_by_table.values())
        )

    def _current(self, scan_df: DataFrame, n_batches: int) -> DataFrame:
        return (self.merge(scan_df, self.key) if n_batches > 1 else scan_df).select(
            *self.schema.names
        )

    def _store(self, target: BatchTable, batch: int, df: DataFrame) -> None:
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        bloom_filter_config = {
            f"parquet.bloom.filter.enabled#{name}": "true" for name in self.searchable
        }
        with configured(df.sparkSession, bloom_filter_config):
            target.write(
                batch,
                repartition_by_key_range(
                    typed_df, self.key, estimate_bucket_count(typed_df, self.buckets)
                ),
                [BUCKET_COLUMN],
            )


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Reversing the key puts its highest-cardinality column first, which sorts faster."""
    return first_per_key(df, key[::-1], order_by)


def _get_run_length(last_batch: int) -> int:
    """Return the number of upserts in the run ending at ``last_batch``, or 1 if no run ends there."""
    length = 1
    while (last_batch + 1) % (length * MERGE_EVERY) == 0:
        length *= MERGE_EVERY
    return length
