"""Approximate profiles using a fixed-size sketch per group, built per partition and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
    year,
)

from threadloom.functions.names import valid_name_or_null
from threadloom.functions.text import tokenize
from threadloom.functions.times import created_period_start
from threadloom.operators.comments import (
    deduplicate_comments,
    deduplicate_stored_comments,
)

# The count error of a frequent-items sketch is at most 3.5 / sketch size, as a fraction of its input.
_FREQUENT_ITEMS_ERROR = 3.5

# These sketches are large and there are few years, so salt each year's first merge across this many tasks.
_MERGING_TASKS = 256


def estimate_distinct_authors(comments: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct non-deleted authors and distinct threads per community with HyperLogLog.

    The standard error is about ``2 ** (-precision / 2)``; small counts are practically exact.
    """

    def approx_distinct(column: Column) -> Column:
        # Hash the values first because the sketch ignores empty strings, which are valid names.
        return hll_sketch_estimate(
            hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), precision)
        )

    return (
        comments.where(col("subreddit").isNotNull())
        .groupBy("subreddit")
        .agg(
            count("*").alias("n_rows"),
            approx_distinct(valid_name_or_null("author")).alias("approx_authors"),
            approx_distinct(col("link_id")).alias("approx_threads"),
        )
    )


def estimate_score_quantiles(
    comments: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of the latest scores per community, as ``p50`` etc. Each value is an observed score."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("score", probabilities, math.ceil(1 / rank_error))
    return (
        deduplicate_comments(comments)
        .dropna(subset=["subreddit", "score"])
        .groupBy("subreddit")
        .agg(
            count("*").alias("n_scores"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def estimate_frequent_terms(comments: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate which terms make up at least ``min_share`` of each UTC year's tokens.

    The count error is at most a quarter of ``min_share``, so there are no false negatives and no term
    below half of ``min_share`` is reported. The full vocabulary is never shuffled.
    """
    sketch_size = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4))
    max_terms = math.ceil(2 / min_share)
    dated_comments = deduplicate_stored_comments(comments).select(
        year(created_period_start("day")).alias("utc_year"), "body"
    )
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("term"), lit(sketch_size)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(sketch_size)
    )
    yearly_top_terms = (
        dated_comments.dropna(subset="utc_year")
        .withColumn("salt", spark_partition_id() % _MERGING_TASKS)
        .select("utc_year", "salt", explode(tokenize("body")).alias("term"))
        .groupBy("utc_year", "salt")
        .agg(partial_sketch.alias("sketch"), count("*").alias("n_tokens"))
        .groupBy("utc_year")
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, lit(max_terms)).alias(
                "top"
            ),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    terms = yearly_top_terms.select(
        "utc_year", inline("top").alias("term", "approx_count"), "n_tokens"
    )
    return terms.where(col("approx_count") >= 0.75 * min_share * col("n_tokens"))
