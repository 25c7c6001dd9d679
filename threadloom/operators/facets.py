"""Facet filters, time series and drill-downs for the results of ``search.match_documents``."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    substring,
    when,
)

from threadloom.functions.names import is_valid_name
from threadloom.functions.times import created_period_start
from threadloom.operators.partitioning import join_skewed
from threadloom.operators.ranking import first_per_key
from threadloom.operators.search import is_popular
from threadloom.sources.scratch import materialize

_FACET_KEY = ["search_id", "facet", "facet_value"]


def build_facet_filter(
    community: str | None = None,
    author: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> Column:
    """Build a predicate that requires all the given filters. ``since`` and ``until`` are inclusive UTC dates."""
    condition = lit(True)
    if community is not None:
        condition &= col("subreddit") == community
    if author is not None:
        condition &= col("author") == author
    if since is not None:
        condition &= created_period_start("day") >= lit(since.isoformat()).cast("date")
    if until is not None:
        condition &= created_period_start("day") <= lit(until.isoformat()).cast("date")
    return condition


def dashboard(
    matches: DataFrame, documents: DataFrame, period: str = "month"
) -> DataFrame:
    """Aggregate matches by search and period: total and popular counts, ``share`` of ``documents``, and top match.

    ``top_id`` is the popular match with the most upvotes, with ties broken by most awards, then lowest id.
    Comments without a valid timestamp are grouped under a null ``period_start``.
    """
    period_start = created_period_start(period).alias("period_start")
    sort_key = struct(_descending_sort_key("ups"), _descending_sort_key("gilded"), "id")
    counts = matches.groupBy("search_id", period_start).agg(
        count("*").alias("n_matches"),
        count_if(is_popular()).alias("n_popular"),
        F.min(when(is_popular(), sort_key))["id"].alias("top_id"),
    )
    totals = documents.groupBy(created_period_start(period).alias("total_start")).agg(
        count("*").alias("n_total")
    )
    share = (col("n_matches") / col("n_total")).alias("share")
    joined = counts.join(totals, col("period_start").eqNullSafe(col("total_start")))
    return joined.select(
        "search_id", "period_start", "n_matches", "n_popular", share, "top_id"
    )


def drill_down(matches: DataFrame) -> DataFrame:
    """Return each search's matches for the most frequent value of each facet: ``community``, ``author`` and ``month``.

    Output rows are ``(search_id, facet, facet_value, id)``. Null and deleted values are excluded, and ties
    go to the lowest value.
    """
    facets = {
        "community": col("subreddit"),
        "author": col("author"),
        "month": _year_and_month(),
    }
    match_facets = materialize(
        matches.select(
            "search_id", "id", *(value.alias(name) for name, value in facets.items())
        )
    )
    facet_values = match_facets.unpivot(
        ["search_id", "id"], list(facets), "facet", "facet_value"
    ).where(is_valid_name("facet_value"))
    top_values = first_per_key(
        facet_values.groupBy(*_FACET_KEY).count(),
        _FACET_KEY[:2],
        [desc("count"), "facet_value"],
    )
    return join_skewed(
        facet_values, materialize(top_values), _FACET_KEY, "left_semi"
    ).select(*_FACET_KEY, "id")


def _descending_sort_key(column: str) -> Column:
    """Build a key that, sorted ascending, orders a 32-bit column descending with nulls last."""
    return coalesce(-col(column).cast("bigint"), lit(2**32)).alias(column)


def _year_and_month() -> Column:
    return substring(created_period_start("day").cast("string"), 1, len("YYYY-MM"))
