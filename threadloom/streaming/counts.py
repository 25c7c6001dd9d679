"""Running counts of distinct comments. Duplicate and refetched comments are counted only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import DateType, LongType

from threadloom.functions.names import is_valid_name
from threadloom.functions.times import created_period_start
from threadloom.operators.terms import find_mentions
from threadloom.schema import string_schema
from threadloom.session import configured
from threadloom.sources.keyed import KeyedTable
from threadloom.streaming.job import StreamingJob

_INTERACTION_KEY = ["author", "subreddit"]
_INTERACTION_SCHEMA = (
    string_schema(*_INTERACTION_KEY)
    .add("n_comments", LongType())
    .add("last_retrieved_on", LongType())
)

_TREND_KEY = ["term", "utc_date"]
_TREND_SCHEMA = (
    string_schema("term").add("utc_date", DateType()).add("n_comments", LongType())
)

# State is unbounded, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class InteractionCounts(StreamingJob):
    """Tracks the comment count and latest retrieval time for each valid (author, community) pair."""

    settings = _ROCKSDB_STATE_CONFIG

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.counts = KeyedTable(
            spark,
            f"{path}/counts",
            _INTERACTION_SCHEMA,
            _INTERACTION_KEY,
            _merge_interaction_counts,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(is_valid_name("author") & is_valid_name("subreddit"))
        return _compute_increments(
            valid_df, _INTERACTION_KEY, F.max("retrieved_on").alias("last_retrieved_on")
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        _apply_increments(self.counts, rows, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class TermTrend(StreamingJob):
    """Counts the comments that mention each term in a fixed ``vocabulary``, per UTC day."""

    settings = _ROCKSDB_STATE_CONFIG

    def __init__(self, spark: SparkSession, path: str, vocabulary: DataFrame):
        super().__init__(spark, path)
        self.vocabulary = vocabulary
        self.counts = KeyedTable(
            spark, f"{path}/counts", _TREND_SCHEMA, _TREND_KEY, _merge_mention_counts
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.select(
            "id", created_period_start("day").alias("utc_date"), "body"
        ).where(col("utc_date").isNotNull())
        return _compute_increments(find_mentions(dated_df, self.vocabulary), _TREND_KEY)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        _apply_increments(self.counts, rows, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


def _compute_increments(
    stream_df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit ``n_comments`` for each (``id``, key) pair in a micro-batch: 1 if first seen in this batch, else 0.

    State is keyed per comment, so hot keys do not cause skew. An aggregation is used instead of
    ``dropDuplicates`` because partial aggregation collapses duplicates before the shuffle. In a streaming
    query, ``current_timestamp`` is the batch timestamp, which is stable across replays.
    """
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(
        "id", *key
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    return grouped.agg(is_new.cast("bigint").alias("n_comments"), *aggregates).drop(
        "id"
    )


def _apply_increments(
    counts_table: KeyedTable, increments_df: DataFrame, batch_id: int
) -> None:
    if batch_id < counts_table.next_batch():
        # The counts are already written, but Spark only commits a batch's state if its rows are consumed.
        increments_df.write.format("noop").mode("append").save()
    else:
        # Spark disables adaptive query execution for stateful streams. This write is stateless and requires it.
        with configured(
            increments_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            counts_table.upsert(increments_df, batch_id)


def _merge_interaction_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.groupBy(*key).agg(
        F.sum("n_comments").alias("n_comments"),
        F.max("last_retrieved_on").alias("last_retrieved_on"),
    )


def _merge_mention_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.groupBy(*key).agg(F.sum("n_comments").alias("n_comments"))
