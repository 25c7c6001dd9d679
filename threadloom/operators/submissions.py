"""Operators for submissions (the posts that start threads), which have no declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    schema_of_variant,
    struct,
    to_variant_object,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from threadloom.functions.json_text import restore_number_format, with_json_object
from threadloom.functions.names import valid_name_or_null
from threadloom.functions.times import parse_epoch_seconds
from threadloom.operators.comments import deduplicate_comments
from threadloom.operators.ranking import first_per_key
from threadloom.schema import string_schema

# Expected types of the most common fields. Fields not listed here are still stored.
POST_SUMMARY_SCHEMA = (
    string_schema("id", "name", "subreddit", "author", "title", "created_utc")
    .add("score", "long")
    .add("is_self", "boolean")
    .add("upvote_ratio", "double")
    .add("media", StructType().add("embed", StructType().add("width", "long")))
    .add("report_reasons", ArrayType(StringType()))
)


def filter_json_objects(lines: DataFrame) -> DataFrame:
    """Keep the rows whose ``line_text`` is exactly one JSON object."""
    parsed = with_json_object(lines, "_post", col("line_text"), string_schema("id"))
    return parsed.where(col("_post").isNotNull()).drop("_post")


def post_summary(posts: DataFrame) -> DataFrame:
    """Select the ``POST_SUMMARY_SCHEMA`` fields with fixed types, regardless of the inferred schema.

    Missing fields and values of an unexpected type become null.
    """
    missing = {
        f.name: lit(None).cast(f.dataType)
        for f in POST_SUMMARY_SCHEMA
        if f.name not in posts.columns
    }
    return posts.withColumns(missing).select(
        "id",
        "name",
        "subreddit",
        "author",
        "title",
        _extract_typed_value("score", "BIGINT", "bigint").alias("score"),
        _extract_typed_value("is_self", "BOOLEAN", "boolean").alias("is_self"),
        _extract_typed_value("upvote_ratio", "BIGINT|DECIMAL|DOUBLE", "double").alias(
            "upvote_ratio"
        ),
        parse_epoch_seconds(col("created_utc")).alias("created_utc"),
        _extract_typed_value("media.embed.width", "BIGINT", "bigint").alias(
            "media_width"
        ),
        array_size(
            _extract_typed_value("report_reasons", "ARRAY", "array<variant>")
        ).alias("n_report_reasons"),
    )


def latest_posts(lines: DataFrame) -> DataFrame:
    """Parse raw ``(line_id, line_text)`` rows and return ``(link_id, title)`` from each post's last line."""
    text = col("line_text")
    parsed = with_json_object(
        lines, "post", text, string_schema("title").add("name", VariantType())
    )
    posts = parsed.where(schema_of_variant("post.name") == "STRING").select(
        col("post.name").cast("string").alias("link_id"),
        restore_number_format(col("post.title"), text, "title").alias("title"),
        "line_id",
    )
    return first_per_key(posts, ["link_id"], [desc("line_id")]).drop("line_id")


def thread_engagement(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Add each post's comment, top-level comment and distinct author counts, and its highest comment score."""
    thread_stats = (
        deduplicate_comments(comments)
        .groupBy("link_id")
        .agg(
            count("*").alias("n_comments"),
            count_if(col("parent_id") == col("link_id")).alias("n_top_level"),
            count_distinct(valid_name_or_null("author")).alias("n_authors"),
            F.max("score").alias("best_score"),
        )
    )
    return posts.join(thread_stats, "link_id", "left").fillna(
        0, ["n_comments", "n_top_level", "n_authors"]
    )


def _extract_typed_value(path: str, type_pattern: str, data_type: str) -> Column:
    value = try_variant_get(
        to_variant_object(struct(path.split(".")[0])), f"$.{path}", "variant"
    )
    return when(
        schema_of_variant(value).rlike(f"^(?:{type_pattern})"),
        value.try_cast(data_type),
    )
