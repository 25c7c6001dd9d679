"""Utilities for reading, safely writing and querying plain Parquet tables."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from threadloom.schema import TABLE_SCHEMAS
from threadloom.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory in ``data_dir``.

    Tables in ``schema.TABLE_SCHEMAS`` use their declared schema, which avoids a schema inference job.
    """
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def prepare_output_paths(
    spark: SparkSession, *paths: str, replace: bool = False
) -> None:
    """Raise if any output path exists or, with ``replace``, move existing paths to backups."""
    existing_paths = [path for path in paths if files.exists(spark, path)]
    if existing_paths and not replace:
        raise FileExistsError(
            f"{existing_paths[0]} already exists; ask to replace it or choose another path"
        )
    for path in existing_paths:
        files.move_to_backup(spark, path)


def write_table(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = (), replace: bool = False
) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads from it."""
    spark = df.sparkSession
    prepare_output_paths(spark, path, replace=replace)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_or_create_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path`` if a previous run committed it; otherwise build and write it."""
    if files.is_committed(spark, path):
        return spark.read.parquet(path)
    return write_table(build(), path, replace=True)


def run_sql(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``views`` and run ``statement``, binding its ``:name`` markers to ``parameters``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
