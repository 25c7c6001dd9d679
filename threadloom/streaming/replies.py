"""Incrementally update the reply-pair table from a stream of comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, stack
from pyspark.sql.types import IntegerType, StructType

from threadloom.operators.partitioning import narrowed
from threadloom.operators.replies import reply_pairs
from threadloom.schema import COMMENT_SCHEMA, string_schema
from threadloom.sources.batches import BATCH_COLUMN, BatchTable
from threadloom.sources.buckets import id_prefix
from threadloom.sources.keyed import KeyedTable
from threadloom.sources.scratch import materialize
from threadloom.streaming.job import StreamingJob

_INPUT_SCHEMA = StructType(
    [
        COMMENT_SCHEMA[name]
        for name in ("name", "parent_id", "subreddit", "author", "score")
    ]
)
_REPLY_PAIR_SCHEMA = string_schema(
    "subreddit", "orig_id", "resp_id", "orig_author", "resp_author"
).add("resp_score", IntegerType())
_FIELDS = ("id", "author", "score")

# Each comment is stored twice: as a parent keyed by its name, and as a reply keyed by its parent_id.
_HISTORY_KEY_SCHEMA = (
    string_schema("stem")
    .add("as_parent", "boolean")
    .add("link", "string")
    .add("serial", "long")
)
_HISTORY_SCHEMA = StructType([*_HISTORY_KEY_SCHEMA, *_INPUT_SCHEMA])


class ReplyPairs(StreamingJob):
    """Writes each parent-reply pair in the micro-batch where the second of its two comments arrives.

    Either side can arrive arbitrarily late, so history is kept in a narrow Parquet table rather than in
    stream-stream join state. This lets a skewed parent key be split across tasks. The history table is bucketed
    by comment id and compacted as it grows. Each batch reads only the buckets for its ids and shuffles only
    rows that can match.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.past = KeyedTable(
            spark,
            f"{path}/past",
            _HISTORY_SCHEMA,
            _HISTORY_KEY_SCHEMA.names,
            merge=lambda df, _: df,
        )
        self.pairs = BatchTable(spark, f"{path}/pairs")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_INPUT_SCHEMA.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(
            batch_df.withColumn("serial", monotonically_increasing_id())
        )
        role_columns = stack(lit(2), lit(True), "name", lit(False), "parent_id").alias(
            "as_parent", "link"
        )
        keyed_df = (
            new_df.select("*", role_columns)
            .dropna(subset="link")
            .withColumn("stem", id_prefix("link"))
        )
        # Write the pairs before updating history, so a replayed batch never joins against its own history rows.
        if not self.pairs.has(batch_id):
            self.pairs.write(
                batch_id,
                _build_reply_pairs(
                    new_df.drop("serial"), self.past.around(keyed_df.select("stem"))
                ),
            )
        self.past.upsert_distinct(keyed_df, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read(_REPLY_PAIR_SCHEMA).drop(BATCH_COLUMN)


def _build_reply_pairs(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    old_parents_df = narrowed(
        history_df.where("as_parent"), ["link"], new_df.select("parent_id")
    ).select(*new_df.columns)
    old_replies_df = narrowed(
        history_df.where("NOT as_parent"), ["link"], new_df.select("name")
    ).select(*new_df.columns)
    pairs_df = reply_pairs(old_parents_df.union(new_df), new_df, _FIELDS).union(
        reply_pairs(new_df, old_replies_df, _FIELDS)
    )
    return pairs_df.select(*_REPLY_PAIR_SCHEMA.names)
