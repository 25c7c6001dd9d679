"""Base class for streaming jobs, handling the output path, checkpointing and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadloom.session import configured, is_local
from threadloom.sources.scratch import scratch_scope


class StreamingJob(ABC):
    """A job that stores its tables and checkpoint under ``path`` and resumes from there on restart."""

    # Spark SQL settings applied only to this job's streaming query.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, if any. New and updated rows are passed to ``store``."""
        return stream_df

    @abstractmethod
    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval``, it processes all available data and stops."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_and_tidy)
        )
        with configured(
            stream_df.sparkSession,
            {**_get_local_shuffle_config(stream_df.sparkSession), **self.settings},
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.path}/progress")
                .start()
            )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        self.start(stream_df).awaitTermination()

    def _store_and_tidy(self, rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(rows, batch_id)


def _get_local_shuffle_config(spark: SparkSession) -> dict[str, str]:
    """Return local-mode shuffle defaults. Each partition has a state store, and 200 are too many for one machine."""
    config_key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(config_key, None) is None:
        return {config_key: str(spark.sparkContext.defaultParallelism)}
    return {}
