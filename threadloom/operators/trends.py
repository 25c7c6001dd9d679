"""Time series of vocabulary term mentions: trends, spike detection and seasonality.

Each job first aggregates the corpus to one count per term and period. In all later steps, including
window functions, the row count per term is bounded by the number of periods, not the corpus size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    lit,
    month,
    sequence,
    transform,
    try_divide,
    unix_date,
    when,
    year,
)

from threadloom.functions.numbers import zero_if_null
from threadloom.functions.times import created_period_start, period_start
from threadloom.operators.comments import deduplicate_comments
from threadloom.operators.ranking import first_per_key
from threadloom.operators.terms import explode_distinct_terms, with_terms
from threadloom.sources.scratch import Snapshot, write_snapshot

# Tokens are never empty, so the empty string is a safe sentinel term for total comment counts.
_TOTAL_SENTINEL = ""


def term_trend(
    comments: DataFrame, vocabulary: DataFrame, period: str = "month"
) -> DataFrame:
    """Count matching (``n_comments``) and total (``n_total``) comments per term and period in the corpus's range."""
    return term_trend_from_documents(
        _documents(comments, vocabulary), vocabulary, period
    )


def term_trend_from_documents(
    documents: DataFrame, vocabulary: DataFrame, period: str = "month"
) -> DataFrame:
    """Compute ``term_trend`` from deduplicated comments that already have a ``terms`` column."""
    counts = _count_by_period(documents, vocabulary, period)
    days = sequence(
        *(lit(counts.totals[bound]).cast("int") for bound in ("first_day", "last_day"))
    )
    period_starts = array_distinct(
        transform(days, lambda day: period_start(date_from_unix_date(day), period))
    )
    grid = vocabulary.select("term", explode(period_starts).alias("period_start"))
    term_counts, totals = _split_terms_and_totals(counts.rows)
    return (
        grid.join(term_counts, ["term", "period_start"], "left")
        .join(totals, "period_start", "left")
        .fillna(0, ["n_comments", "n_total"])
        .withColumn("share", try_divide("n_comments", "n_total"))
        .select("term", "period_start", "n_comments", "n_total", "share")
    )


def detect_spikes(
    trend: DataFrame,
    baseline_periods: int = 6,
    min_comments: int = 5,
    min_lift: int = 3,
) -> DataFrame:
    """Return the ``term_trend`` periods where a term's share is at least ``min_lift`` times its trailing baseline.

    The baseline uses add-one smoothing so that a term's first appearance has a finite ``lift``.
    """
    baseline_window = (
        Window.partitionBy("term")
        .orderBy("period_start")
        .rowsBetween(-baseline_periods, -1)
    )
    with_baseline = trend.drop("share").withColumns(
        {
            "base_comments": zero_if_null(F.sum("n_comments").over(baseline_window)),
            "base_total": zero_if_null(F.sum("n_total").over(baseline_window)),
        }
    )
    # Cast to decimal because the product of two counts can overflow 64 bits on a full archive.
    observed = col("n_comments").cast("decimal(19)") * col("base_total")
    expected = (col("base_comments") + 1).cast("decimal(19)") * col("n_total")
    spikes = with_baseline.where(
        (col("n_comments") >= min_comments) & (observed >= min_lift * expected)
    )
    return spikes.withColumn(
        "lift", try_divide(observed.cast("double"), expected.cast("double"))
    )


def seasonality(comments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the mention count, lift and peak year count of each mentioned term for all 12 calendar months.

    ``lift`` is the term's share of that month's comments divided by its share of all comments.
    """
    counts = _count_by_period(_documents(comments, vocabulary), vocabulary, "month")
    term_counts, totals = _split_terms_and_totals(
        counts.rows.withColumn("calendar_month", month("period_start"))
    )
    keys = ["term", "calendar_month"]

    with_year = term_counts.withColumn("year", year("period_start"))
    peaks = first_per_key(
        with_year, ["term", "year"], [desc("n_comments"), "calendar_month"]
    )
    peak_years = peaks.groupBy(*keys).agg(count("*").cast("int").alias("n_peak_years"))
    grid = (
        term_counts.groupBy("term")
        .agg(
            (F.sum("n_comments") / lit(counts.totals["n_comments"])).alias(
                "overall_share"
            )
        )
        .withColumn("calendar_month", explode(sequence(lit(1), lit(12))))
    )
    return (
        grid.join(
            term_counts.groupBy(*keys).agg(F.sum("n_comments").alias("n_comments")),
            keys,
            "left",
        )
        .join(peak_years, keys, "left")
        .join(
            totals.groupBy("calendar_month").agg(F.sum("n_total").alias("n_total")),
            "calendar_month",
            "left",
        )
        .fillna(0, ["n_comments", "n_peak_years"])
        .withColumn("lift", col("n_comments") / col("n_total") / col("overall_share"))
        .select(*keys, "n_comments", "lift", "n_peak_years")
    )


def _documents(comments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return deduplicate_comments(
        with_terms(
            comments.select("id", "retrieved_on", "created_utc", "body"), vocabulary
        )
    )


def _count_by_period(
    documents: DataFrame, vocabulary: DataFrame, period: str
) -> Snapshot:
    """Count mentions per term and period, and comments per period under ``_TOTAL_SENTINEL``, in one pass."""
    documents = documents.select(
        created_period_start(period).alias("period_start"), "terms"
    ).dropna(subset="period_start")
    sentinel_df = documents.sparkSession.range(1, numPartitions=1).select(
        lit(_TOTAL_SENTINEL).alias("term")
    )
    mentions = explode_distinct_terms(
        documents.withColumn("terms", array_append("terms", _TOTAL_SENTINEL)),
        vocabulary.select("term").union(sentinel_df),
    )
    return write_snapshot(
        mentions.groupBy("term", "period_start").agg(count("*").alias("n_comments")),
        first_day=F.min(unix_date("period_start")),
        last_day=F.max(unix_date("period_start")),
        n_comments=F.sum(when(col("term") == _TOTAL_SENTINEL, col("n_comments"))),
    )


def _split_terms_and_totals(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    totals = (
        counts.where(col("term") == _TOTAL_SENTINEL)
        .drop("term")
        .withColumnRenamed("n_comments", "n_total")
    )
    return counts.where(col("term") != _TOTAL_SENTINEL), totals
