"""Streaming ingestion of ``(line_id, file_name, line_text)`` archive lines into comment tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from threadloom.operators import records
from threadloom.operators.partitioning import cached
from threadloom.schema import COMMENT_SCHEMA, COMMENT_KEY, KEYED_COMMENT_SCHEMA
from threadloom.sources.archives import EVEN_SPLIT_SETTINGS, with_line_ids
from threadloom.sources.batches import BATCH_COLUMN, BatchTable
from threadloom.sources.keyed import KeyedTable, keep_latest_by
from threadloom.streaming.job import StreamingJob

_LINE_ID_FIELD = StructField("line_id", LongType())
_INGESTED_SCHEMA = StructType(
    [_LINE_ID_FIELD, StructField("file_name", StringType()), *COMMENT_SCHEMA]
)
_VERSIONED_COMMENT_SCHEMA = StructType([*KEYED_COMMENT_SCHEMA, _LINE_ID_FIELD])


class ArchiveIngest(StreamingJob):
    """Appends valid records to ``comments`` and rejected lines to ``quarantine``."""

    settings = EVEN_SPLIT_SETTINGS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.comments = BatchTable(spark, f"{path}/comments")
        self.quarantine = BatchTable(spark, f"{path}/quarantine")

    def store(self, rows: DataFrame, batch_id: int) -> None:
        with cached(
            records.clear_valid_line_text(
                records.parse_records(with_line_ids(rows), COMMENT_SCHEMA)
            )
        ) as parsed_df:
            self.quarantine.write_once(batch_id, records.get_rejected_lines(parsed_df))
            self.comments.write_once(
                batch_id,
                records.get_valid_records(parsed_df).select(*_INGESTED_SCHEMA.names),
            )

    def result(self) -> DataFrame:
        return self.comments.read(_INGESTED_SCHEMA).drop(BATCH_COLUMN)


class KeyedUpsert(StreamingJob):
    """Keeps the most recently retrieved version of each comment, regardless of arrival order."""

    settings = EVEN_SPLIT_SETTINGS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        merge_fn = keep_latest_by("retrieved_on", "line_id")
        self.comments = KeyedTable(
            spark, f"{path}/comments", _VERSIONED_COMMENT_SCHEMA, COMMENT_KEY, merge_fn
        )
        self.quarantine = BatchTable(spark, f"{path}/quarantine")

    def store(self, rows: DataFrame, batch_id: int) -> None:
        with cached(
            records.clear_valid_line_text(
                records.parse_keyed_comments(with_line_ids(rows))
            )
        ) as parsed_df:
            self.quarantine.write_once(batch_id, records.get_rejected_lines(parsed_df))
            self.comments.upsert(records.get_valid_records(parsed_df), batch_id)

    def result(self) -> DataFrame:
        return self.comments.read().drop("line_id")
