"""An append-only Parquet table partitioned by batch ID, so retrying a batch cannot duplicate rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from threadloom.sources import files
from threadloom.sources.tables import write_table

BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class BatchTable:
    """A table stored as ``path/batch=N`` partitions. A batch is visible only after its write commits."""

    spark: SparkSession
    path: str

    def finished(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        file_system, pattern = files.resolve_hadoop_path(
            self.spark, f"{self.path}/{BATCH_COLUMN}=*/_SUCCESS"
        )
        batch_dirs = (
            marker.getPath().getParent().getName()
            for marker in file_system.globStatus(pattern)
        )
        return sorted(int(batch_dir.partition("=")[2]) for batch_dir in batch_dirs)

    def has(self, number: int) -> bool:
        """Return whether the given batch is committed."""
        return files.is_committed(self.spark, self._folder(number))

    def write(
        self, number: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch, backing up any output from a previous attempt with the same ID."""
        write_table(df, self._folder(number), partition_by=partition_by, replace=True)

    def write_once(self, number: int, df: DataFrame) -> None:
        """Write a batch unless a previous attempt already committed it."""
        if not self.has(number):
            self.write(number, df)

    def read(
        self, schema: StructType | None = None, numbers: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given batches (default: all committed batches), including the ``batch`` column.

        ``schema`` is optional if at least one batch is read.
        """
        batch_dirs = [
            self._folder(number)
            for number in (self.finished() if numbers is None else numbers)
        ]
        reader = self.spark.read.option("basePath", self.path)
        if schema is None:
            return reader.parquet(*batch_dirs)
        schema_with_batch = StructType([*schema, StructField(BATCH_COLUMN, LongType())])
        if not batch_dirs:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], schema_with_batch).limit(0)
        return reader.schema(schema_with_batch).parquet(*batch_dirs)

    def _folder(self, number: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={number}"
