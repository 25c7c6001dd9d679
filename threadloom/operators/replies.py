"""Parent-reply pairs and the author graph built from them.

A pair joins a reply's ``parent_id`` to its parent's ``name``. Repeated fetches of a comment are not
deduplicated, and a pair belongs to the parent's community. Edges point from the reply author
(``src``) to the parent author (``dst``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, lit, struct

from threadloom.functions.names import is_valid_name, valid_name_or_null
from threadloom.functions.numbers import zero_if_null
from threadloom.functions.times import parse_epoch_seconds
from threadloom.graph.property_graph import Graph
from threadloom.operators.partitioning import join_skewed
from threadloom.operators.ranking import with_row_number

# Maps each ``orig_`` and ``resp_`` field of a pair to its source comment column.
PAIR_FIELDS = {
    "id": "name",
    "author": "author",
    "score": "score",
    "likes": "likes",
    "reports": "num_reports",
    "ups": "ups",
    "downs": "downs",
    "controversiality": "controversiality",
}


def reply_pairs(
    parents: DataFrame,
    replies: DataFrame | None = None,
    fields: Sequence[str] = tuple(PAIR_FIELDS),
) -> DataFrame:
    """Return one row per parent-reply pair, unfiltered. ``replies`` defaults to ``parents``. Bodies are never read."""
    replies = parents if replies is None else replies
    parent_columns = [
        col(PAIR_FIELDS[field]).alias(f"orig_{field}") for field in fields
    ]
    reply_columns = [col(PAIR_FIELDS[field]).alias(f"resp_{field}") for field in fields]
    pairs = parents.select(
        col("name").alias("parent_id"), "subreddit", *parent_columns
    ).join(replies.select("parent_id", *reply_columns), "parent_id")
    return pairs.select(
        "subreddit",
        *(f"{prefix}_{field}" for field in fields for prefix in ("orig", "resp")),
    )


def aggregate_replies(
    comments: DataFrame,
    by: Sequence[str] = ("subreddit",),
    parents: DataFrame | None = None,
) -> DataFrame:
    """Aggregate reply pairs by ``(*by, src, dst)``, with deleted authors as null.

    ``n_replies`` counts the pairs, ``total_score`` sums the reply scores, and ``score_weight`` sums
    the scores clamped to a minimum of 1. ``by`` refers to columns of the parent. ``parents`` restricts
    which comments are used as parents.
    """
    pairs = _pairs_with_parent_counts(
        comments if parents is None else parents, comments, by
    )
    parent_count = col("copies")
    return pairs.groupBy(*by, "src", "dst").agg(
        F.sum(parent_count).alias("n_replies"),
        F.sum(parent_count * zero_if_null("score")).alias("total_score"),
        F.sum(parent_count * greatest("score", lit(1))).alias("score_weight"),
    )


def aggregate_reply_pairs(pairs: DataFrame) -> DataFrame:
    """Compute ``n_replies`` as in ``aggregate_replies``, from a stored pair table."""
    endpoints = [
        valid_name_or_null("resp_author").alias("src"),
        valid_name_or_null("orig_author").alias("dst"),
    ]
    return pairs.groupBy("subreddit", *endpoints).agg(count("*").alias("n_replies"))


def live_edges(edges: DataFrame) -> DataFrame:
    """Keep edges between non-deleted authors. The deleted account would otherwise outrank everyone."""
    return edges.where(col("src").isNotNull() & col("dst").isNotNull())


def community_edges(edges: DataFrame) -> DataFrame:
    """Keep edges between non-deleted authors where ``subreddit`` is not null."""
    return live_edges(edges).where(col("subreddit").isNotNull())


def count_pairs_per_community(comments: DataFrame) -> DataFrame:
    """Return ``n_pairs`` for each ``subreddit``, regardless of author."""
    parent_counts = comments.groupBy(
        col("name").alias("parent_id"), "subreddit"
    ).count()
    return (
        parent_counts.join(comments.select("parent_id"), "parent_id")
        .groupBy("subreddit")
        .agg(F.sum("count").alias("n_pairs"))
    )


def reply_participants(comments: DataFrame) -> DataFrame:
    """Return each distinct non-deleted ``author`` on either side of a reply pair."""
    authors = _pairs_with_parent_counts(comments, comments, []).select(
        explode(array("src", "dst")).alias("author")
    )
    return authors.where(is_valid_name("author")).distinct()


def build_author_id_mapping(comments: DataFrame) -> DataFrame:
    """Assign each participant a deterministic ``author_id``: their row number when sorted by name."""
    return with_row_number(reply_participants(comments), ["author"], "author_id")


def build_author_graph(comments: DataFrame) -> Graph:
    """Build the reply graph with integer ids, names on the vertices and one edge per community and author pair."""
    vertices = build_author_id_mapping(comments).select(
        col("author_id").alias("id"), "author"
    )
    edges = live_edges(aggregate_replies(comments))
    for endpoint in ("src", "dst"):
        edges = (
            edges.join(vertices.withColumnRenamed("author", endpoint), endpoint)
            .withColumn(endpoint, col("id"))
            .drop("id")
        )
    return Graph(vertices, edges)


def find_first_repliers(comments: DataFrame) -> DataFrame:
    """Return the first ``author`` to reply to each ``parent_id`` and the number of later repliers (``n_followers``).

    Self-replies and deleted authors are excluded. Replies without a valid timestamp sort last, and ties go to the
    lowest author name. Both sides are aggregated before the join so that duplicates do not cause fan-out.
    """
    valid_df = comments.where(is_valid_name("author"))
    # Fetches may disagree on a parent's author. A replier matches all of them only if equal to both the min and max.
    parents = valid_df.groupBy(col("name").alias("parent_id")).agg(
        F.min("author").alias("lowest"), F.max("author").alias("highest")
    )
    repliers = valid_df.groupBy("parent_id", "author").agg(
        F.min(parse_epoch_seconds(col("created_utc"))).alias("time")
    )
    non_self_repliers = join_skewed(repliers, parents, ["parent_id"]).where(
        (col("author") != col("lowest")) | (col("author") != col("highest"))
    )
    first_reply = F.min(struct(col("time").isNull().alias("untimed"), "time", "author"))
    return non_self_repliers.groupBy("parent_id").agg(
        first_reply["author"].alias("author"), (count("*") - 1).alias("n_followers")
    )


def _pairs_with_parent_counts(
    parents: DataFrame, replies: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join replies to parents, aggregating duplicate parents into a ``copies`` count to avoid fan-out."""
    parent_counts = parents.groupBy(
        col("name").alias("parent_id"), *by, valid_name_or_null("author").alias("dst")
    ).agg(count("*").alias("copies"))
    return replies.select(
        "parent_id", valid_name_or_null("author").alias("src"), "score"
    ).join(parent_counts, "parent_id")
