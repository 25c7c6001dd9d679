"""Validate raw archive lines and parse them into typed records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StringType, StructType

from threadloom.functions.json_text import restore_number_format, with_json_object
from threadloom.operators.partitioning import join_skewed, split_by_bloom_filter
from threadloom.operators.ranking import first_per_key
from threadloom.schema import KEYED_COMMENT_SCHEMA, string_schema
from threadloom.sources.scratch import materialize

# Required fields, mapped to the rejection reason used when the field is missing or null.
REQUIRED_ID_FIELDS = {"id": "no_id"}
REQUIRED_KEY_FIELDS = {"id": "no_id", "subreddit_id": "no_community"}

LINE_COLUMNS = ("line_id", "file_name", "line_text")


def parse_records(
    lines: DataFrame,
    schema: StructType,
    required_fields: Mapping[str, str] = REQUIRED_ID_FIELDS,
) -> DataFrame:
    """Parse ``line_text`` into the fields of ``schema`` and add a ``reason`` to each rejected line.

    The first applicable reason is used: ``blank``, ``malformed`` (not exactly one JSON object), a reason
    from ``required_fields``, or ``bad_field`` (an invalid value for an integer or boolean field).
    String fields accept any value as its JSON text. Keys outside the schema are ignored.
    """
    text = col("line_text")
    record = col("_record")
    raw_keys = col("_keys")
    parsed_df = with_json_object(lines, "_record", text, schema)
    # Reparse only the failed lines, using a string schema, to determine the rejection reason.
    parsed_df = with_json_object(
        parsed_df, "_keys", when(record.isNull(), text), string_schema(*required_fields)
    )

    reason = when(
        record.isNull() & raw_keys.isNull(),
        when(text.rlike(r"\A[ \t]*\z"), "blank").otherwise("malformed"),
    )
    for key, missing_reason in required_fields.items():
        reason = reason.when(
            record[key].isNull() & raw_keys[key].isNull(), missing_reason
        )
    reason = reason.when(record.isNull(), "bad_field")

    fields = {
        field.name: (
            restore_number_format(record[field.name], text, field.name)
            if field.dataType == StringType()
            else record[field.name]
        )
        for field in schema
    }
    return parsed_df.withColumns({**fields, "reason": reason}).drop("_record", "_keys")


def parse_keyed_comments(lines: DataFrame) -> DataFrame:
    """Parse lines for the keyed comment table, which also requires a community id."""
    return parse_records(lines, KEYED_COMMENT_SCHEMA, REQUIRED_KEY_FIELDS)


def parse_ids(lines: DataFrame) -> DataFrame:
    """Parse only ``id``, for jobs that pass the line through unchanged."""
    return parse_records(lines, string_schema("id"))


def clear_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    """Keep ``line_text`` only for rejected lines, which halves the cache size."""
    return parsed_df.withColumn(
        "line_text", when(col("reason").isNotNull(), col("line_text"))
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return parsed_df.where(col("reason").isNull()).drop("reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their source location and rejection reason."""
    return parsed_df.where(col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def deduplicate_by_precedence(
    stored_df: DataFrame,
    manifest: DataFrame,
    key: list[str],
    precedence: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` of the first stored record per ``key``, ordered by ``precedence`` (which may use ``placement``).

    Only the few duplicate keys are ranked, so most other rows are not shuffled here.
    """
    duplicate_keys = materialize(
        stored_df.groupBy(*key).count().where(col("count") > 1).select(*key)
    )
    candidates_df, unmatched_df = split_by_bloom_filter(stored_df, key, duplicate_keys)
    duplicates_df = join_skewed(
        candidates_df.join(duplicate_keys, key, "left_semi"), manifest, ["file_name"]
    )
    deduplicated_df = first_per_key(duplicates_df, key, precedence)
    unique_df = (
        candidates_df.join(duplicate_keys, key, "left_anti")
        .unionByName(unmatched_df)
        .select(*columns)
    )
    return unique_df.unionByName(materialize(deduplicated_df.select(*columns)))


def line_counts(parsed_df: DataFrame) -> DataFrame:
    """Count total lines (``n_lines``) and valid records (``n_records``) per ``file_name``."""
    return parsed_df.groupBy("file_name").agg(
        count("*").alias("n_lines"), count_if(col("reason").isNull()).alias("n_records")
    )
