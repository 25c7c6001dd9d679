"""Exact profiles of the corpus: sizes, communities, identifiers and growth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, lit, when

from threadloom.functions.names import (
    hashed_id,
    id_type_code,
    id_type_name,
    is_valid_name,
    valid_name_or_null,
)
from threadloom.functions.numbers import zero_if_null
from threadloom.functions.times import created_period_start
from threadloom.operators.comments import deduplicate_comments
from threadloom.operators.ranking import with_row_number
from threadloom.operators.replies import count_pairs_per_community, reply_pairs

ID_COLUMNS = ("name", "parent_id", "link_id", "subreddit_id")


def corpus_profile(comments: DataFrame) -> DataFrame:
    """Count the rows, columns and communities of the comment table and its reply pairs.

    Null counts as one community. The pairs are counted without being materialized.
    """
    comment_counts = comments.groupBy("subreddit_id").agg(count("*").alias("n"))
    pair_counts = count_pairs_per_community(comments).withColumnRenamed("n_pairs", "n")
    return _table_size("comments", comment_counts, len(comments.columns)).union(
        _table_size("reply_pairs", pair_counts, len(reply_pairs(comments).columns))
    )


def _table_size(
    table_name: str, community_counts: DataFrame, n_columns: int
) -> DataFrame:
    return community_counts.agg(
        lit(table_name).alias("table_name"),
        zero_if_null(F.sum("n")).alias("n_rows"),
        lit(n_columns).alias("n_columns"),
        count("*").alias("n_communities"),
    )


def community_sizes(comments: DataFrame) -> DataFrame:
    """Return ``n_comments`` for each ``subreddit``, including null."""
    return comments.groupBy("subreddit").agg(count("*").alias("n_comments"))


def community_leaderboard(comments: DataFrame) -> DataFrame:
    """Rank all communities by descending comment count, then by name, with the rank in ``place``."""
    order_by = [desc("n_comments"), asc_nulls_last("subreddit")]
    return with_row_number(community_sizes(comments), order_by, "place").select(
        "place", "subreddit", "n_comments"
    )


def id_types(comments: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Count the values of each identifier column by the entity type they reference."""
    values = comments.unpivot([], list(columns), "id_column", "value")
    counts = values.groupBy(
        "id_column", id_type_code(col("value")).alias("type_code")
    ).count()
    return counts.select(
        "id_column",
        "type_code",
        id_type_name(col("type_code")).alias("type_name"),
        col("count").alias("n_rows"),
    )


def hashed_names(comments: DataFrame) -> DataFrame:
    """Compute ``hashed_id`` for each valid author and community name, and flag hash collisions within each ``kind``."""
    name_pairs = comments.select("author", col("subreddit").alias("community"))
    names = (
        name_pairs.unpivot([], name_pairs.columns, "kind", "name")
        .where(is_valid_name("name"))
        .distinct()
    )
    names_per_hash = count("*").over(Window.partitionBy("hashed_id", "kind"))
    return names.withColumn("hashed_id", hashed_id(col("name"))).withColumn(
        "collides", names_per_hash > 1
    )


def monthly_activity(comments: DataFrame) -> DataFrame:
    """Aggregate comments, active authors, first-time authors and total score per community and UTC month."""
    dated_comments = comments.select(
        "id",
        "retrieved_on",
        "subreddit",
        "score",
        valid_name_or_null("author").alias("author"),
        created_period_start("month").alias("month_start"),
    )
    author_months = (
        deduplicate_comments(dated_comments)
        .dropna(subset=["subreddit", "month_start"])
        .groupBy("subreddit", "author", "month_start")
        .agg(count("*").alias("n"), F.sum(zero_if_null("score")).alias("score"))
    )
    # After aggregation there is one row per author, community and month, so window partitions stay small.
    first_month = F.min("month_start").over(Window.partitionBy("author", "subreddit"))
    has_author = col("author").isNotNull()
    return (
        author_months.withColumn(
            "is_new", has_author & (col("month_start") == first_month)
        )
        .groupBy("subreddit", "month_start")
        .agg(
            F.sum("n").alias("n_comments"),
            F.sum(when(has_author, 0).otherwise(col("n"))).alias("n_deleted"),
            count("author").alias("n_authors"),
            count_if("is_new").alias("n_new_authors"),
            F.sum("score").alias("total_score"),
        )
    )
