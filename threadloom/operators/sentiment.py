"""Lexicon-based sentiment analysis using a word list with ``word`` and ``valence`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    lower,
    when,
)

from threadloom.functions.numbers import zero_if_null
from threadloom.functions.times import created_period_start
from threadloom.operators.comments import deduplicate_comments
from threadloom.operators.partitioning import join_skewed
from threadloom.operators.terms import explode_term_occurrences, with_terms

# Valences range from -MAX_VALENCE to +MAX_VALENCE.
MAX_VALENCE = 5


def build_lexicon(words: DataFrame) -> DataFrame:
    """Build a lexicon of lowercase terms, keeping the maximum ``valence`` for each."""
    return (
        words.dropna()
        .groupBy(lower("word").alias("term"))
        .agg(F.max("valence").alias("valence"))
    )


def comment_sentiment(comments: DataFrame, words: DataFrame) -> DataFrame:
    """Return each comment's mean valence as a ``score`` from -1 to 1, with a ``label`` based on its sign."""
    lexicon = build_lexicon(words)
    documents = deduplicate_comments(
        with_terms(comments.select("id", "retrieved_on", "body"), lexicon)
    )
    comment_valences = (
        join_skewed(
            documents.select("id", explode_outer("terms").alias("term")),
            lexicon,
            ["term"],
            "left",
        )
        .groupBy("id")
        .agg(
            count("valence").cast("int").alias("n_matched"),
            avg("valence").alias("mood"),
        )
    )
    mean_valence = col("mood")
    label = (
        when(mean_valence > 0, "positive")
        .when(mean_valence < 0, "negative")
        .otherwise("neutral")
    )
    return comment_valences.select(
        "id",
        "n_matched",
        zero_if_null(mean_valence / MAX_VALENCE).alias("score"),
        label.alias("label"),
    )


def sentiment_trend(
    comments: DataFrame, vocabulary: DataFrame, words: DataFrame, period: str = "month"
) -> DataFrame:
    """Count the positive and negative comments mentioning each term per period, and compute net sentiment."""
    # Combine the lexicon and tracked terms so that a single pass finds both topics and sentiment words.
    combined_vocabulary = (
        build_lexicon(words)
        .unionByName(
            vocabulary.select("term", lit(True).alias("watched")),
            allowMissingColumns=True,
        )
        .groupBy("term")
        .agg(F.max("valence").alias("valence"), F.max("watched").alias("watched"))
    )
    dated_comments = comments.select(
        "id", "retrieved_on", created_period_start(period).alias("period_start"), "body"
    )
    documents = deduplicate_comments(
        with_terms(dated_comments, combined_vocabulary)
    ).where(col("period_start").isNotNull())
    comment_valences = (
        explode_term_occurrences(documents, combined_vocabulary)
        .groupBy("id", "period_start")
        .agg(
            F.sum("valence").alias("mood"),
            collect_set(when(col("watched"), col("term"))).alias("topics"),
        )
    )
    return (
        comment_valences.withColumn("term", explode("topics"))
        .groupBy("term", "period_start")
        .agg(
            count("*").alias("n_comments"),
            count_if(col("mood") > 0).alias("n_positive"),
            count_if(col("mood") < 0).alias("n_negative"),
        )
        .withColumn(
            "net_sentiment", (col("n_positive") - col("n_negative")) / col("n_comments")
        )
    )
