"""Recommender input: comment counts per author and popular community."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    lit,
    size,
    sort_array,
    when,
)

from threadloom.functions.names import is_valid_name
from threadloom.operators.comments import scaled_threshold
from threadloom.operators.profile import community_sizes
from threadloom.sources.scratch import write_snapshot

# In a full archive, a community is popular if it has more comments than this.
POPULAR_COMMUNITY_THRESHOLD = 10_000


def popular_communities(
    comments: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Return communities with a valid name and more than ``threshold`` rows, including rows by deleted authors."""
    sizes = write_snapshot(community_sizes(comments), all_comments=F.sum("n_comments"))
    if threshold is None:
        threshold = scaled_threshold(
            POPULAR_COMMUNITY_THRESHOLD, sizes.totals["all_comments"] or 0
        )
    return sizes.rows.where(
        is_valid_name("subreddit") & (col("n_comments") > threshold)
    )


def interaction_counts(
    comments: DataFrame, threshold: float | None = None, **aggregates: Column
) -> DataFrame:
    """Return ``(author, subreddit, n_comments)`` and any ``aggregates`` for non-deleted authors in popular communities.

    Spark pushes the join below the aggregation if it can broadcast the communities. Otherwise the aggregation
    runs first, so a hot community's comments are never shuffled to a single task.
    """
    extra_aggregates = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    valid_comments = comments.where(is_valid_name("author"))
    counts = valid_comments.groupBy("author", "subreddit").agg(
        count("*").alias("n_comments"), *extra_aggregates
    )
    popular_counts = counts.join(
        popular_communities(comments, threshold), "subreddit", "left_semi"
    )
    return popular_counts.select(*counts.columns)


def known_favourites(requests: DataFrame, communities: DataFrame) -> DataFrame:
    """Return distinct ``(request_id, subreddit)`` rows for the ``favourites`` found in ``communities``."""
    favourites = requests.select(
        "request_id", explode(array_distinct("favourites")).alias("subreddit")
    )
    return favourites.join(communities, "subreddit", "left_semi")


def check_favourites(requests: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each request's ``accepted`` and ``refused`` favourites and its number of candidate communities."""
    known_communities = write_snapshot(
        interactions.select("subreddit").distinct().withColumn("known", lit(True)),
        n=count("*"),
    )
    favourites = requests.select(
        "request_id", explode_outer("favourites").alias("subreddit")
    )
    is_known = col("known").isNotNull()
    validated = (
        favourites.join(known_communities.rows, "subreddit", "left")
        .groupBy("request_id")
        .agg(
            sort_array(collect_set(when(is_known, col("subreddit")))).alias("accepted"),
            sort_array(collect_set(when(~is_known, col("subreddit")))).alias("refused"),
        )
    )
    n_accepted = size("accepted").cast("bigint")
    return validated.withColumn(
        "n_candidates",
        when(n_accepted > 0, known_communities.totals["n"] - n_accepted).otherwise(0),
    )
