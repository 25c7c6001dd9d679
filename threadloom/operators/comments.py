"""Basic views of the comment table, which has one row for each fetch of a comment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_subtract

from threadloom.functions.times import (
    parse_epoch_seconds,
    parse_utc_date,
    parse_utc_timestamp,
)
from threadloom.operators.partitioning import split_by_bloom_filter
from threadloom.operators.ranking import first_per_key


def deduplicate_comments(comments: DataFrame) -> DataFrame:
    """Keep the row with the latest ``retrieved_on`` for each ``id``. Unused columns are not shuffled."""
    return first_per_key(comments, ["id"], [desc("retrieved_on")])


def deduplicate_stored_comments(comments: DataFrame) -> DataFrame:
    """Like ``deduplicate_comments``, but optimised for a stored table whose bodies are needed.

    Most ids occur only once, and those rows skip the shuffle.
    """
    duplicate_ids = comments.groupBy("id").count().where(col("count") > 1).select("id")
    possible_duplicates, unique_rows = split_by_bloom_filter(
        comments, ["id"], duplicate_ids
    )
    return deduplicate_comments(possible_duplicates).unionByName(unique_rows)


def first_page(comments: DataFrame, size: int = 50) -> DataFrame:
    """Return the first ``size`` rows ordered by id and fetch time, regardless of storage layout."""
    return comments.orderBy("id", "retrieved_on").limit(size)


def parse_utc_timestamps(comments: DataFrame) -> DataFrame:
    """Parse each row's creation and edit times, and compute the lag from creation to fetch in seconds."""
    created = col("created_utc")
    return comments.select(
        "id",
        "retrieved_on",
        parse_utc_timestamp(created).alias("created_at"),
        parse_utc_date(created).alias("created_date"),
        try_subtract(col("retrieved_on"), parse_epoch_seconds(created)).alias(
            "fetch_lag_seconds"
        ),
        parse_utc_timestamp(col("edited")).alias("edited_at"),
    )


def scaled_threshold(full_archive_threshold: int, total_rows: int) -> float:
    """Scale down a full-archive community size threshold for a smaller table."""
    return min(full_archive_threshold, total_rows / 1000)


def most_common_value(
    df: DataFrame, column: str, weight: str | None = None
) -> str | None:
    """Return the non-null value with the highest row count or total ``weight``. Ties go to the lowest value."""
    total = count("*") if weight is None else F.sum(weight)
    counts = df.where(col(column).isNotNull()).groupBy(column).agg(total.alias("total"))
    top_row = counts.orderBy(desc("total"), column).first()
    return top_row[column] if top_row else None
