"""A Parquet file stream source, and a helper to backfill a streaming job from a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from threadloom.sources import files
from threadloom.sources.scratch import allocate_scratch_path
from threadloom.streaming.job import StreamingJob

_DELIVERY_COLUMN = "delivery"


def stream_inbox(
    spark: SparkSession, path: str, schema: StructType, max_bytes_per_batch: int = 2**40
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, including its subdirectories."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


def backfill(
    job: StreamingJob, source_df: DataFrame, hash_cols: list[str], n_partitions: int = 3
) -> DataFrame:
    """Backfill a new job from ``source_df`` one partition at a time, and return the job's result.

    Rows are hash-partitioned on ``hash_cols``. The job stops after each partition and resumes
    from its checkpoint for the next, as it would under a scheduler.
    """
    spark = source_df.sparkSession
    staging_dir = allocate_scratch_path(spark, "backfill")
    pending_dir = f"{staging_dir}/waiting"
    inbox_dir = f"{staging_dir}/inbox"
    partition_id = pmod(xxhash64(*hash_cols), lit(n_partitions))
    source_df.withColumn(_DELIVERY_COLUMN, partition_id).write.partitionBy(
        _DELIVERY_COLUMN
    ).parquet(pending_dir)
    for name in files.list_directory(spark, pending_dir):
        if name.startswith(_DELIVERY_COLUMN):
            files.move(
                spark, f"{pending_dir}/{name}", f"{inbox_dir}/{name.replace('=', '-')}"
            )
            job.catch_up(stream_inbox(spark, inbox_dir, source_df.schema))
    return job.result()
