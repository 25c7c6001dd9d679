"""Verify that adaptive query execution (AQE) splits skewed partitions in the joins that rely on it for hot keys."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, md5, when

from tests.helpers import LARGE_SCALE_CONF
from threadloom.graph.pagerank import pagerank
from threadloom.graph.property_graph import Graph
from threadloom.graph.triangles import triangle_count
from threadloom.graph.vertex_codes import remap_endpoints
from threadloom.models.factors import FactorModel
from threadloom.models.least_squares import AlsSettings
from threadloom.models.ratings import author_to_user_key, build_rating_matrix
from threadloom.operators import search, threads
from threadloom.session import configured
from threadloom.sources.scratch import materialize


@pytest.fixture
def edges(spark):
    """Yield skewed edges: a third of the vertices link to hub 1, which links to 0. The rest link to the next vertex."""
    with configured(spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "32"}):
        target = (
            when(col("id") <= 1, 0).when(col("id") % 3 == 0, 1).otherwise(col("id") + 1)
        )
        yield materialize(
            spark.range(30_000, numPartitions=8).select(
                col("id").alias("src"), target.alias("dst")
            )
        )


@pytest.fixture
def split_keys(monkeypatch):
    """Return a function that collects the first key of each skew join, including those in intermediate writes."""
    skew_join_keys = set()
    original_write = DataFrameWriter.parquet

    def collect_skew_join_keys(df):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        skew_join_keys.update(
            re.findall(
                r"Join\(skew=true\) \[(\w+)#", execution.executedPlan().toString()
            )
        )
        return skew_join_keys

    def write_spy(writer, *args, **kwargs):
        collect_skew_join_keys(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return collect_skew_join_keys


def interactions(edges):
    return edges.selectExpr(
        "md5(hex(src)) AS author", "hex(dst) AS subreddit", "1L AS n_comments"
    )


def test_pagerank_uses_skew_join(edges, split_keys):
    assert "dst" in split_keys(pagerank(edges, iterations=1))


def test_triangle_count_uses_skew_join(edges, split_keys):
    assert "src" in split_keys(triangle_count(Graph.from_edges(edges)))


def test_remap_endpoints_uses_skew_join(edges, split_keys):
    assert "dst" in split_keys(
        remap_endpoints(
            edges, edges.selectExpr("src AS id", "xxhash64(src) AS code"), "id", "code"
        )
    )


def test_build_rating_matrix_uses_skew_join(edges, split_keys):
    assert "subreddit" in split_keys(build_rating_matrix(interactions(edges)).ratings)


def test_score_pairs_uses_skew_join(edges, split_keys):
    pairs_df = interactions(edges)
    factors = array(lit(1.0)).alias("factors")
    users_df, items_df = (
        materialize(pairs_df.select(name, factors).distinct())
        for name in ("author", "subreddit")
    )
    assert "subreddit" in split_keys(
        FactorModel(
            author_to_user_key(users_df), items_df, AlsSettings(rank=1)
        ).score_pairs(pairs_df)
    )


def test_rank_by_relevance_uses_skew_join(edges, split_keys):
    hits_df = edges.selectExpr(
        "string(dst) AS term", "md5(hex(src)) AS id", "1 AS tf", "1 AS doc_length"
    )
    searches_df = edges.selectExpr(
        "src AS search_id", "string(src) AS query_text", "true AS match_all"
    )
    assert "term" in split_keys(
        search.rank_by_relevance(
            hits_df, search.CorpusSize(30_000, 30_000), searches_df
        )
    )


def test_thread_traversal_uses_skew_joins(edges, split_keys):
    ids = [md5(F.hex(endpoint)) for endpoint in ("src", "dst")]
    parent = when(col("src") == 0, "t3_thread").otherwise(concat(lit("t1_"), ids[1]))
    comments_df = edges.select(
        ids[0].alias("id"), parent.alias("parent_id"), lit(1).alias("retrieved_on")
    )
    split_keys(threads.reply_depth(comments_df))
    assert {"claimed", "via", "ancestor"} <= split_keys(
        threads.subtree_sizes(comments_df)
    )
