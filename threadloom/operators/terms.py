"""Match vocabulary terms in comment bodies. A vocabulary is a table with a unique ``term`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    sequence,
    size,
    spark_partition_id,
)

from threadloom.functions.evaluation import evaluate_once
from threadloom.functions.text import tokenize
from threadloom.operators.partitioning import join_skewed

# Vocabularies with up to this many terms are collected and inlined in the plan as a literal set.
SMALL_VOCABULARY = 5000

# Number of salt buckets per term in a salted join.
_SALTS = 64


def build_search_vocabulary(searches: DataFrame) -> DataFrame:
    """Build a vocabulary from the distinct tokens in the ``query_text`` of saved searches."""
    return searches.select(explode(tokenize("query_text")).alias("term")).distinct()


def with_terms(comments: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Replace ``body`` with its token count, ``doc_length``, and a ``terms`` array.

    ``terms`` contains every token that may be in the vocabulary. With a small vocabulary, other tokens
    are filtered out during the scan to reduce downstream shuffle size. With a large one, they remain
    until the join in ``explode_distinct_terms`` or ``explode_term_occurrences``.
    """
    return _tokenise_comments(
        comments, None if vocabulary is None else _collect_terms_if_small(vocabulary)
    )


def explode_term_occurrences(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode ``with_terms`` output to one row per term occurrence and join it to the vocabulary."""
    return join_skewed(
        documents.withColumn("term", explode("terms")).drop("terms"),
        vocabulary,
        ["term"],
    )


def explode_distinct_terms(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Deduplicate the terms within each document, then apply ``explode_term_occurrences``."""
    return explode_term_occurrences(
        documents.withColumn("terms", array_distinct("terms")), vocabulary
    )


def find_mentions(comments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per comment and matching vocabulary ``term``, without ``body``. Supports streaming.

    A small vocabulary needs no join. The join with a large one is salted, because stateful streaming
    queries cannot use adaptive query execution to handle skewed terms.
    """
    vocabulary_terms = _collect_terms_if_small(vocabulary)
    documents = _tokenise_comments(comments, vocabulary_terms)
    exploded = documents.withColumn("term", explode(array_distinct("terms"))).drop(
        "terms", "doc_length"
    )
    if vocabulary_terms is not None:
        return exploded
    salted_terms = vocabulary.select(
        "term", explode(sequence(lit(0), lit(_SALTS - 1))).alias("_salt")
    )
    return (
        exploded.withColumn("_salt", spark_partition_id() % _SALTS)
        .join(salted_terms, ["term", "_salt"])
        .drop("_salt")
    )


def _collect_terms_if_small(vocabulary: DataFrame) -> list[str] | None:
    """Collect the terms to the driver, or return None if there are more than ``SMALL_VOCABULARY``."""
    terms = [
        row.term
        for row in vocabulary.select("term").limit(SMALL_VOCABULARY + 1).collect()
    ]
    return terms if len(terms) <= SMALL_VOCABULARY else None


def _tokenise_comments(
    comments: DataFrame, vocabulary_terms: list[str] | None
) -> DataFrame:
    terms = (
        col("terms")
        if vocabulary_terms is None
        else F.filter("terms", lambda token: token.isin(vocabulary_terms))
    )
    tokenised = comments.withColumn("terms", evaluate_once(tokenize("body"))).drop(
        "body"
    )
    return tokenised.withColumns({"doc_length": size("terms"), "terms": terms})
