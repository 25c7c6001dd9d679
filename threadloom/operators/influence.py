"""Author influence: the ability to attract replies, measured by PageRank on the reply graph.

``options``, such as ``iterations`` and ``reset_probability``, are passed to ``graph.pagerank.pagerank``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    try_divide,
)

from threadloom.functions.numbers import score_sort_key
from threadloom.graph.pagerank import pagerank
from threadloom.operators.comments import scaled_threshold
from threadloom.operators.partitioning import join_skewed, narrowed
from threadloom.operators.ranking import (
    with_row_number,
    with_row_number_per_group,
    top_per_group,
)
from threadloom.operators.replies import (
    live_edges,
    find_first_repliers,
    aggregate_replies,
)
from threadloom.operators.terms import find_mentions
from threadloom.sources.scratch import materialize, write_snapshot

# In a full archive, a community is ranked if it has more reply pairs than this.
ACTIVE_COMMUNITY_THRESHOLD = 1000
TOP_AUTHORS = 20


def rank_authors(
    reply_counts: DataFrame,
    by: Sequence[str] = (),
    weight: str = "n_replies",
    **options,
) -> DataFrame:
    """Return ``(*by, author, pagerank)`` for every non-deleted author, using one graph per ``by`` value."""
    return _rank(
        materialize(live_edges(reply_counts).select(*by, "src", "dst", weight)),
        by,
        weight,
        options,
    )


def active_communities(
    pair_counts: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Return the non-null communities whose ``n_pairs``, counted over all authors, exceeds ``threshold``."""
    sizes = write_snapshot(pair_counts, pairs=F.sum("n_pairs"))
    if threshold is None:
        threshold = scaled_threshold(
            ACTIVE_COMMUNITY_THRESHOLD, sizes.totals["pairs"] or 0
        )
    return sizes.rows.where(col("subreddit").isNotNull() & (col("n_pairs") > threshold))


def rank_communities(
    reply_counts: DataFrame, threshold: float | None = None, **options
) -> DataFrame:
    """Rank the authors of every active community in a single job."""
    reply_counts = materialize(
        reply_counts.select("subreddit", "src", "dst", "n_replies")
    )
    active = active_communities(
        reply_counts.groupBy("subreddit").agg(F.sum("n_replies").alias("n_pairs")),
        threshold,
    )
    edges = join_skewed(live_edges(reply_counts), active, ["subreddit"], "left_semi")
    return _rank(edges, ["subreddit"], "n_replies", options)


def rank_community(comments: DataFrame, community: str, **options) -> DataFrame:
    """Rank the authors of one community. ``sort_order`` is the row number by ascending PageRank."""
    parents = comments.where(col("subreddit") == lit(community))
    # A reply's community may differ from its parent's, so filter replies by parent id.
    replies = narrowed(comments, ["parent_id"], parents.select("name"))
    ranks = rank_authors(aggregate_replies(replies, [], parents), **options)
    ordered = with_row_number(
        ranks, [score_sort_key("pagerank"), "author"], "sort_order"
    )
    return ordered.select(lit(community).cast("string").alias("subreddit"), "*")


def rank_topics(comments: DataFrame, vocabulary: DataFrame, **options) -> DataFrame:
    """Rank authors for each ``term``, using the replies to comments that mention it."""
    parents = find_mentions(comments.select("name", "author", "body"), vocabulary)
    return rank_authors(
        aggregate_replies(comments, ["term"], parents), ["term"], **options
    )


def top_authors(ranks: DataFrame, group_column: str, k: int = TOP_AUTHORS) -> DataFrame:
    """Return the top ``k`` authors per group by PageRank, breaking ties by name."""
    top_k = top_per_group(
        ranks, [group_column], [score_sort_key("pagerank").desc(), "author"], k
    )
    return top_k.select(group_column, "place", "author", "pagerank")


def with_rank_positions(ranks: DataFrame, group_column: str) -> DataFrame:
    """Return the full ranking of each group, using the same ordering as ``top_authors``."""
    ranked = with_row_number_per_group(
        ranks, [group_column], [score_sort_key("pagerank").desc(), "author"], "place"
    )
    return ranked.select(group_column, "place", "author", "pagerank")


def standings(rankings: DataFrame, k: int = TOP_AUTHORS) -> DataFrame:
    """Return each author's number of ranked communities, number of top-``k`` positions, and best position.

    Ties for the best position are broken by ascending community name.
    """
    best_ranking = F.min(struct("place", "subreddit", "pagerank"))
    return rankings.groupBy("author").agg(
        count("*").alias("n_communities"),
        count_if(col("place") <= k).alias("n_top"),
        *(
            best_ranking[name].alias(f"best_{name}")
            for name in ("place", "subreddit", "pagerank")
        ),
    )


def with_deciles(ranks: DataFrame) -> DataFrame:
    """Add each author's PageRank ``decile`` within a single ranking, where 1 is the highest."""
    ordered = with_row_number(
        ranks, [score_sort_key("pagerank").desc(), "author"], "position"
    )
    decile = floor(10 * (col("position") - 1) / max(ordered.count(), 1)) + 1
    return ordered.withColumn("decile", decile.cast("int")).drop("position")


def follow_on_by_decile(ranks: DataFrame, comments: DataFrame) -> DataFrame:
    """For each PageRank decile, report how often its authors replied first and how many others followed."""
    first_reply_stats = (
        find_first_repliers(comments)
        .groupBy("author")
        .agg(
            count("*").alias("n_opened"),
            count_if(col("n_followers") > 0).alias("n_followed"),
            F.sum("n_followers").alias("n_followers"),
        )
    )
    return (
        with_deciles(ranks)
        .join(first_reply_stats, "author")
        .groupBy("decile")
        .agg(
            F.sum("n_opened").alias("n_opened"),
            F.sum("n_followed").alias("n_followed"),
            (F.sum("n_followers") / F.sum("n_opened")).alias("mean_followers"),
        )
    )


def reception_by_decile(ranks: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate comment scores and gilded counts by author PageRank decile, where 1 is the highest."""
    author_stats = comments.groupBy("author").agg(
        count("*").alias("n_comments"),
        count("score").alias("n_scores"),
        F.sum("score").alias("score"),
        count_if(col("gilded") > 0).alias("n_gilded"),
    )
    return (
        with_deciles(ranks)
        .join(author_stats, "author")
        .groupBy("decile")
        .agg(
            count("*").alias("n_authors"),
            avg("pagerank").alias("mean_pagerank"),
            F.sum("n_comments").alias("n_comments"),
            try_divide(F.sum("score"), F.sum("n_scores")).alias("mean_score"),
            F.sum("n_gilded").alias("n_gilded"),
        )
    )


def _rank(edges: DataFrame, by: Sequence[str], weight: str, options: dict) -> DataFrame:
    return pagerank(edges, by=by, weight=weight, **options).withColumnRenamed(
        "id", "author"
    )
