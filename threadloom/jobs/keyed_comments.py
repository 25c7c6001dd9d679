"""Load and query the comment table keyed by community id and comment id."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from threadloom.operators import records
from threadloom.schema import COMMENT_KEY, KEYED_COMMENT_SCHEMA
from threadloom.sources.archives import (
    collect_archive_names,
    listed_archives,
    read_archives,
    read_once,
)
from threadloom.sources.batches import BatchTable
from threadloom.sources.keyed import KeyedTable


def open_comments(spark: SparkSession, table_path: str) -> KeyedTable:
    """Open the keyed comment table at ``table_path``. Later loads overwrite earlier rows with the same key."""
    return KeyedTable(
        spark,
        table_path,
        KEYED_COMMENT_SCHEMA,
        COMMENT_KEY,
        searchable=("author", "link_id"),
    )


def load_archives(
    manifest: DataFrame, archive_dir: str, table_path: str, quarantine_path: str
) -> KeyedTable:
    """Upsert the listed archives in a single job, as if they were applied sequentially in manifest order.

    Within an archive, the most recently retrieved version of a comment is kept. The load is atomic
    and idempotent. Each load writes its rejected lines as one batch of the quarantine table.
    """
    spark = manifest.sparkSession
    table = open_comments(spark, table_path)
    archives = listed_archives(manifest)
    lines = read_archives(spark, archive_dir, collect_archive_names(archives))
    with read_once(records.parse_keyed_comments(lines)) as parsed:
        BatchTable(spark, quarantine_path).write(
            table.next_batch(), records.get_rejected_lines(parsed)
        )
        key_cols = list(COMMENT_KEY)
        precedence = [desc("placement"), desc("retrieved_on"), desc("line_text")]
        table.upsert_distinct(
            records.deduplicate_by_precedence(
                records.get_valid_records(parsed),
                archives,
                key_cols,
                precedence,
                KEYED_COMMENT_SCHEMA.names,
            )
        )
    return table


def load_comments(comments: DataFrame, table_path: str) -> KeyedTable:
    """Upsert the most recently retrieved version of each comment, dropping rows with a null key column."""
    table = open_comments(comments.sparkSession, table_path)
    table.upsert(comments.dropna(subset=COMMENT_KEY), precedence=[desc("retrieved_on")])
    return table


def lookup_by_key(
    table: KeyedTable, subreddit_id: str, comment_id: str | None = None
) -> DataFrame:
    """Return all comments in a community, or one if ``comment_id`` is given. Only the community's bucket is read."""
    return (
        table.lookup(subreddit_id)
        if comment_id is None
        else table.lookup(subreddit_id, comment_id)
    )


def lookup_by_attribute(table: KeyedTable, **filters: str | None) -> DataFrame:
    """Return the comments that match all given column values, such as ``author=`` or ``link_id=``."""
    if not filters:
        raise ValueError("give at least one column value to look up")
    return table.where(
        reduce(and_, (col(name) == lit(value) for name, value in filters.items()))
    )
