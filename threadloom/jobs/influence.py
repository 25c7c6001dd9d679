"""Rank the authors in each community, from a comment table or directly from raw archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadloom.graph.pagerank import ITERATIONS, RESET_PROBABILITY
from threadloom.operators import influence, records
from threadloom.operators.partitioning import cluster_for_write
from threadloom.operators.replies import (
    community_edges,
    reply_pairs,
    aggregate_reply_pairs,
    aggregate_replies,
)
from threadloom.schema import string_schema
from threadloom.sources import files
from threadloom.sources.archives import read_once
from threadloom.sources.buckets import (
    BUCKET_COLUMN,
    estimate_bucket_count,
    candidate_buckets,
    repartition_by_bucket,
)
from threadloom.sources.tables import (
    prepare_output_paths,
    get_or_create_table,
    write_table,
)
from threadloom.sources.tuple_text import write_ranks

_GRAPH_FIELDS = string_schema("id", "name", "parent_id", "subreddit", "author")
_RANKING_SCHEMA = f"subreddit string, place bigint, author string, pagerank double, {BUCKET_COLUMN} int"


def rank_communities(
    spark: SparkSession,
    comments_path: str,
    pairs_path: str,
    output_dir: str,
    threshold: float | None = None,
    iterations: int = ITERATIONS,
    reset_probability: float = RESET_PROBABILITY,
    replace: bool = False,
) -> DataFrame:
    """Write a ranking for every community with more than ``threshold`` reply pairs, and return the ranks.

    Reply pairs are expensive to compute, so they are saved at ``pairs_path`` and reused if they already exist.
    """
    prepare_output_paths(spark, output_dir, replace=replace)
    pairs = get_or_create_table(
        spark, pairs_path, lambda: reply_pairs(spark.read.parquet(comments_path))
    )
    ranks = influence.rank_communities(
        aggregate_reply_pairs(pairs),
        threshold,
        iterations=iterations,
        reset_probability=reset_probability,
    )
    write_ranks(ranks, output_dir)
    return ranks


def save_rankings(
    comments: DataFrame,
    path: str,
    threshold: float | None = None,
    buckets: int | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write the full ranking of every active community as Parquet, and read it back with ``read_rankings``.

    Output is bucketed by community hash, so any name is path-safe and a large community is split across tasks.
    """
    prepare_output_paths(comments.sparkSession, path, replace=replace)
    ranked = influence.with_rank_positions(
        influence.rank_communities(aggregate_replies(comments), threshold), "subreddit"
    )
    write_table(
        repartition_by_bucket(
            ranked, ["subreddit", "place"], estimate_bucket_count(ranked, buckets)
        ),
        path,
        partition_by=[BUCKET_COLUMN],
    )
    return read_rankings(comments.sparkSession, path)


def read_rankings(
    spark: SparkSession, path: str, community: str | None = None
) -> DataFrame:
    """Read the saved ``(subreddit, place, author, pagerank)`` rows, pruning to one ``community`` if given."""
    rankings = spark.read.schema(_RANKING_SCHEMA).parquet(path)
    if community is not None:
        rankings = rankings.where(
            col(BUCKET_COLUMN).isin(candidate_buckets(lit(community)))
            & (col("subreddit") == community)
        )
    return rankings.drop(BUCKET_COLUMN)


def rank_community(
    comments: DataFrame,
    community: str,
    output_dir: str,
    iterations: int = ITERATIONS,
    reset_probability: float = RESET_PROBABILITY,
    replace: bool = False,
) -> DataFrame:
    """Write the ranking of one community and return the ranks. The name may contain any characters."""
    prepare_output_paths(comments.sparkSession, output_dir, replace=replace)
    ranks = influence.rank_community(
        comments, community, iterations=iterations, reset_probability=reset_probability
    )
    write_ranks(ranks, output_dir)
    return ranks


def rank_influencers_from_archives(
    lines: DataFrame, work_dir: str, k: int = influence.TOP_AUTHORS
) -> DataFrame:
    """Return the top ``k`` authors of every community, computed from raw archive lines.

    Each stage is checkpointed as a table in ``work_dir``: ``quarantine``, ``comments``, ``pairs`` and ``rankings``.
    Rerunning with the same directory reuses the completed stages and recomputes the rest.
    """
    spark = lines.sparkSession

    def get_or_create_comments() -> DataFrame:
        if files.is_committed(spark, f"{work_dir}/comments"):
            return spark.read.parquet(f"{work_dir}/comments")
        with read_once(
            records.clear_valid_line_text(records.parse_records(lines, _GRAPH_FIELDS))
        ) as parsed:
            write_table(
                records.get_rejected_lines(parsed),
                f"{work_dir}/quarantine",
                replace=True,
            )
            comments = records.get_valid_records(parsed).select(*_GRAPH_FIELDS.names)
            return write_table(comments, f"{work_dir}/comments", replace=True)

    def build_rankings() -> DataFrame:
        pairs = get_or_create_table(
            spark,
            f"{work_dir}/pairs",
            lambda: reply_pairs(get_or_create_comments(), fields=["id", "author"]),
        )
        ranks = influence.rank_authors(
            community_edges(aggregate_reply_pairs(pairs)), ["subreddit"]
        )
        # Sorting makes community lookups as fast as partitioning would, without a directory per tiny community.
        return cluster_for_write(ranks, "subreddit", "author")

    return influence.top_authors(
        get_or_create_table(spark, f"{work_dir}/rankings", build_rankings),
        "subreddit",
        k,
    )
