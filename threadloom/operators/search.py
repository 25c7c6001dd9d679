"""Batch full-text search over comment bodies.

Each search has a ``search_id``, a ``query_text`` and a ``match_all`` flag, which requires all query terms
to match instead of any.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    count,
    desc,
    explode,
    get,
    log,
    size,
    when,
)

from threadloom.functions.numbers import score_sort_key
from threadloom.functions.text import tokenize
from threadloom.operators.comments import deduplicate_comments
from threadloom.operators.ranking import top_per_group
from threadloom.operators.terms import (
    explode_distinct_terms,
    explode_term_occurrences,
    build_search_vocabulary,
    with_terms,
)
from threadloom.sources.scratch import materialize, write_snapshot

TOP_HITS = 10

# BM25 parameters (Robertson and Zaragoza, 2009): term frequency saturation and length normalization.
K1 = 1.2
B = 0.75

_RESULT_COLUMNS = ["id", "subreddit", "author", "ups", "gilded"]


@dataclass(frozen=True)
class CorpusSize:
    """Number of indexed comments, including those without tokens, and their total token count."""

    n_comments: int
    n_tokens: int


def search_comments(
    comments: DataFrame, searches: DataFrame, k: int = TOP_HITS
) -> DataFrame:
    """Return the ``k`` most relevant comments per search, scanning the bodies once without an index."""
    vocabulary = build_search_vocabulary(searches)
    documents = deduplicate_comments(
        with_terms(comments.select("id", "retrieved_on", "body"), vocabulary)
    )
    # Comments without a query term only contribute to the corpus size, so their ids are not stored.
    projected_df = documents.select(
        when(size("terms") > 0, col("id")).alias("id"), "terms", "doc_length"
    )
    snapshot = write_snapshot(
        projected_df, n_comments=count("*"), n_tokens=F.sum("doc_length")
    )
    corpus = CorpusSize(snapshot.totals["n_comments"], snapshot.totals["n_tokens"] or 0)
    return rank_by_relevance(
        _count_term_frequencies(explode_term_occurrences(snapshot.rows, vocabulary)),
        corpus,
        searches,
        k,
    )


def rank_by_relevance(
    postings: DataFrame,
    corpus: CorpusSize,
    searches: DataFrame,
    k: int = TOP_HITS,
    candidate_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` matches per search by BM25. ``postings`` must hold all postings of the query terms.

    ``candidate_ids`` restricts which comments can match without affecting their relevance scores.
    """
    postings = materialize(postings)
    doc_freq, term_freq = count("*"), col("tf")
    term_idf = postings.groupBy("term").agg(
        log(1 + (corpus.n_comments - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    weighted_terms = materialize(_explode_search_terms(searches).join(term_idf, "term"))

    average_length = corpus.n_tokens / corpus.n_comments if corpus.n_tokens else 1.0
    tf_weight = (
        (K1 + 1)
        * term_freq
        / (term_freq + K1 * (1 - B + B * col("doc_length") / average_length))
    )
    candidate_postings = (
        postings
        if candidate_ids is None
        else postings.join(candidate_ids, "id", "left_semi")
    )
    matches = (
        candidate_postings.join(weighted_terms, "term")
        .groupBy("search_id", "n_needed", "id")
        .agg(
            count("*").alias("n_found"),
            F.sum(col("idf") * tf_weight).alias("relevance"),
        )
        .where(col("n_found") >= col("n_needed"))
    )
    top_matches = top_per_group(
        matches, ["search_id"], [score_sort_key("relevance").desc(), "id"], k
    )
    return top_matches.select("search_id", "place", "id", "relevance")


def search_popular(
    comments: DataFrame, searches: DataFrame, k: int = TOP_HITS
) -> DataFrame:
    """Return each search's ``k`` most upvoted matches that meet its ``min_ups`` or ``min_gilded`` threshold.

    If neither threshold is set, every match is eligible.
    """
    projected_df = comments.select(*_RESULT_COLUMNS, "retrieved_on", "body")
    return rank_by_popularity(
        deduplicate_comments(
            with_terms(projected_df, build_search_vocabulary(searches))
        ),
        searches,
        k,
    )


def rank_by_popularity(
    documents: DataFrame, searches: DataFrame, k: int = TOP_HITS
) -> DataFrame:
    """Rank as in ``search_popular``, given deduplicated comments with their query ``terms`` already extracted."""
    matches = (
        match_documents(documents, searches)
        .where(is_popular())
        .select("search_id", *_RESULT_COLUMNS)
    )
    top_matches = top_per_group(
        matches, ["search_id"], [desc("ups"), desc("gilded"), "id"], k
    )
    return top_matches.select("search_id", "place", *_RESULT_COLUMNS)


def match_documents(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per search and document with matching ``terms``, including the search id and any thresholds.

    Only the row for the first matching query term is kept, so no shuffle is needed to deduplicate matches.
    """
    threshold_columns = [
        name for name in ("min_ups", "min_gilded") if name in searches.columns
    ]
    tokenized_searches = searches.withColumn(
        "searched", array_distinct(tokenize("query_text"))
    )
    # A search that requires all its terms only needs to be joined on the first one.
    probe_terms = _explode_search_terms(
        tokenized_searches, "searched", *threshold_columns
    ).where((col("n_needed") == 1) | (col("term") == get("searched", 0)))
    matched_terms = array_intersect("searched", "present")
    return (
        explode_distinct_terms(
            documents.withColumn("present", col("terms")), probe_terms
        )
        .where(
            (size(matched_terms) >= col("n_needed"))
            & (get(matched_terms, 0) == col("term"))
        )
        .drop("term", "searched", "present", "n_needed")
    )


def is_popular() -> Column:
    """Check whether a match meets its search's ``min_ups`` or ``min_gilded``, or neither threshold is set."""
    return (
        (col("ups") >= col("min_ups"))
        | (col("gilded") >= col("min_gilded"))
        | (col("min_ups").isNull() & col("min_gilded").isNull())
    )


def _explode_search_terms(searches: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per search and distinct ``term``, with the number of terms required for a match."""
    terms = array_distinct(tokenize("query_text"))
    n_needed = when(col("match_all"), size(terms)).otherwise(1)
    return searches.select(
        "search_id",
        n_needed.alias("n_needed"),
        explode(terms).alias("term"),
        *extra_columns
    )


def _count_term_frequencies(occurrences: DataFrame) -> DataFrame:
    term_counts = occurrences.groupBy("id", "term", "doc_length").agg(
        count("*").cast("int").alias("tf")
    )
    return term_counts.select("term", "id", "tf", "doc_length")
