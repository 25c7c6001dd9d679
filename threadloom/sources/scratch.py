"""Scratch storage for intermediate results in the shared ``spark.checkpoint.dir`` directory.

Lineage is truncated by writing Parquet tables. These survive executor loss, support column pruning,
and give the optimizer accurate size statistics, so it only broadcasts tables that are actually small.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from threadloom.session import bind_to_session, local_checkpoint_dir
from threadloom.sources import files

# Paths returned by ``allocate_scratch_path`` in this process. Only these are ever deleted.
_allocated_paths: set[str] = set()
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")
_materialized_dfs: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or local_checkpoint_dir(spark)
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def allocate_scratch_path(
    spark: SparkSession, prefix: str, beside: str | None = None
) -> str:
    """Allocate a unique path in this application's subdirectory of the checkpoint directory.

    If ``beside`` is given, allocate a hidden sibling of that path instead, since renames require the same file system.
    """
    name = f"{prefix}-{uuid.uuid4().hex}"
    if beside:
        path = f"{files.resolve_hadoop_path(spark, beside)[1].getParent().toString() or '.'}/_{name}"
    else:
        path = f"{get_checkpoint_dir(spark)}/threadloom-{spark.sparkContext.applicationId}/{name}"
    _allocated_paths.add(path)
    _scoped_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths allocated in this context on exit. Results needed later must be written elsewhere."""
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            remove_scratch(spark, path)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a path returned by ``allocate_scratch_path``. Other paths are ignored."""
    if path in _allocated_paths:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        _allocated_paths.discard(path)


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate result and the metrics observed while writing it."""

    rows: DataFrame
    totals: dict[str, Any]
    path: str

    def discard(self) -> None:
        """Delete the snapshot's files. ``rows`` must not be read afterwards."""
        remove_scratch(self.rows.sparkSession, self.path)


def write_snapshot(
    df: DataFrame, write_session: SparkSession | None = None, **metrics: Column
) -> Snapshot:
    """Write ``df`` and compute the aggregate ``metrics`` in a single pass, using ``write_session`` if given."""
    spark = df.sparkSession
    df = bind_to_session(write_session, df) if write_session else df
    path = allocate_scratch_path(spark, "snapshot")
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    snapshot_df = spark.read.schema(df.schema).parquet(path)
    _materialized_dfs.add(snapshot_df)
    return Snapshot(snapshot_df, observation.get if metrics else {}, path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` to truncate its lineage, unless it is already materialized."""
    return df if df in _materialized_dfs else write_snapshot(df).rows
