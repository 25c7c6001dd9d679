"""Text exports with one tuple or name per line, for tools that do not read Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    from_json,
    lit,
    raise_error,
    regexp_replace,
    replace,
    size,
    to_json,
    when,
)

from threadloom.functions.evaluation import evaluate_once
from threadloom.functions.names import safe_partition_value
from threadloom.operators.partitioning import cluster_for_write

_QUOTED_STRING_PATTERN = r"""u?("(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_INTERACTION_PATTERN = rf"\A\(\s*{_QUOTED_STRING_PATTERN}\s*,\s*{_QUOTED_STRING_PATTERN}\s*,\s*([0-9]+)(?:\.0*)?\s*\)\s*\z"


def write_interactions(interactions_df: DataFrame, path: str) -> None:
    """Write ``("author","community",count)`` lines. Names are escaped as JSON strings."""
    names = btrim(to_json(array("author", "subreddit")), lit("[]"))
    line = concat(lit("("), names, lit(","), col("n_comments").cast("string"), lit(")"))
    interactions_df.select(line.alias("line")).write.text(path)


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Parse interaction lines with single- or double-quoted names. Malformed lines raise an error."""
    line = col("value")
    fields = from_json(
        regexp_replace(line, _INTERACTION_PATTERN, "[$1,$2,$3]"), "array<string>"
    )
    lines_df = spark.read.text(path, lineSep="\n").where(line != "")
    parsed_df = lines_df.withColumn("fields", evaluate_once(fields))
    validated = when(
        line.startswith("(") & (size("fields") == 3), col("fields")
    ).otherwise(raise_error(concat(lit("not an interaction line: "), line)))
    return parsed_df.select(
        validated[0].alias("author"),
        validated[1].alias("subreddit"),
        validated[2].cast("bigint").alias("n_comments"),
    )


def write_ranks(ranks_df: DataFrame, path: str) -> None:
    """Write bzip2-compressed ``(rank,name)`` lines, partitioned by community and sorted by ascending rank.

    A large community spans several part files; reading them in file name order preserves the sort order.
    """
    line = concat(
        lit("("),
        col("pagerank").cast("string"),
        lit(","),
        _escape_newlines("author"),
        lit(")"),
    )
    sanitized_df = ranks_df.withColumn("subreddit", safe_partition_value("subreddit"))
    sorted_df = cluster_for_write(
        sanitized_df, "subreddit", "pagerank", "author"
    ).select("subreddit", line.alias("line"))
    sorted_df.write.partitionBy("subreddit").text(path, compression="bzip2")


def write_names(df: DataFrame, column: str, path: str) -> None:
    """Write a column as a sorted list, one name per line."""
    df.orderBy(column).select(_escape_newlines(column).alias("line")).write.text(path)


def _escape_newlines(column: str) -> Column:
    return replace(replace(col(column), lit("\n"), lit(r"\n")), lit("\r"), lit(r"\r"))
