"""Tests for physical plan properties that jobs need in order to scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, xxhash64

from tests.helpers import LARGE_SCALE_CONF, get_final_plan, rows
from threadloom.graph import placement
from threadloom.operators import partitioning, records, replies, terms
from threadloom.operators.comments import (
    deduplicate_comments,
    deduplicate_stored_comments,
)
from threadloom.operators.partitioning import (
    join_skewed,
    narrowed,
    split_by_bloom_filter,
)
from threadloom.operators.ranking import with_row_number, top_per_group
from threadloom.plans import dataset, graph, profile, text
from threadloom.schema import COMMENT_SCHEMA
from threadloom.session import configured, bind_to_session
from threadloom.sources.buckets import repartition_by_bucket


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with configured(spark, LARGE_SCALE_CONF):
        key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
        yield spark.range(60_000, numPartitions=8).select(
            key.alias("key"), xxhash64("id").alias("value")
        )


def max_partition_size(df) -> int:
    return max(n for _, n in rows(df.groupBy(spark_partition_id()).count()))


def test_join_to_own_aggregate_splits_skewed_partition(skewed):
    joined_df = join_skewed(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined_df)


def test_reply_join_splits_skewed_parent_partition(skewed):
    comments_df = skewed.select(
        col("key").cast("string").alias("parent_id"),
        (col("key") - 1).cast("string").alias("name"),
        col("value").cast("string").alias("author"),
        lit("cats").alias("subreddit"),
        lit(1).alias("score"),
    )
    assert "skew=true" in get_final_plan(replies.aggregate_replies(comments_df))


@pytest.mark.parametrize(("filter_words", "most_kept"), [(2**21, 1010), (16, 60_000)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    skewed, monkeypatch, filter_words, most_kept
):
    monkeypatch.setattr(partitioning, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(partitioning, "_FILTER_WORDS", filter_words)
    lookup_df = skewed.where(col("key").between(1, 1500))
    filtered_rows = set(rows(narrowed(skewed, ["key", "value"], lookup_df)))
    assert set(rows(lookup_df)) <= filtered_rows and len(filtered_rows) <= most_kept


@pytest.mark.parametrize(("filter_words", "least_unmoved"), [(2**21, 39_900), (1, 0)])
def test_deduplication_shuffles_only_candidate_duplicates(
    skewed, monkeypatch, filter_words, least_unmoved
):
    monkeypatch.setattr(partitioning, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(partitioning, "_FILTER_WORDS", filter_words)
    comment_id = when(~col("key").between(1, 30), col("key"))
    comments_df = skewed.select(
        comment_id.alias("id"), col("value").alias("retrieved_on")
    )
    assert rows(deduplicate_stored_comments(comments_df)) == rows(
        deduplicate_comments(comments_df)
    )
    candidates_df, passthrough_df = split_by_bloom_filter(
        comments_df, ["id"], comments_df.where("id IS NULL OR id = 0").select("id")
    )
    assert 60_000 - candidates_df.count() == passthrough_df.count() >= least_unmoved


def test_skewed_bucket_is_written_by_multiple_tasks(skewed, tmp_path):
    repartition_by_bucket(skewed, ["key"], 64).write.partitionBy("bucket").parquet(
        str(tmp_path / "table")
    )
    stored_df = skewed.sparkSession.read.parquet(str(tmp_path / "table"))
    assert (
        stored_df.where("key = 0").select("_metadata.file_name").distinct().count() >= 4
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    plan = get_final_plan(top_per_group(skewed, ["key"], ["value"], 3))
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.S)


def test_top_k_above_window_group_limit_threshold_still_applies_partial_limit(skewed):
    top_k_df = top_per_group(skewed, ["key"], ["value"], 1500).where("key = 0")
    assert get_final_plan(top_k_df).count("Window [row_number()") == 2
    expected_values = sorted(
        value for (value,) in rows(skewed.where("key = 0"), "value")
    )[:1500]
    assert sorted(rows(top_k_df, "place", "value")) == list(
        enumerate(expected_values, 1)
    )


def test_edge_partitioning_splits_high_degree_vertex_and_avoids_reshuffle(
    skewed, monkeypatch
):
    monkeypatch.setattr(placement, "EDGES_PER_SLICE", 500)
    monkeypatch.setattr(placement, "_MOST_EDGES_PER_TASK", 5000)
    vertices_df = skewed.sparkSession.range(60_000).select((col("id") + 0).alias("key"))
    with placement.placed(skewed.select("key"), ["key"]) as edges:
        assert skewed.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        joined_df = bind_to_session(edges.session, edges.join(vertices_df))
        assert re.search(
            r"SortMergeJoin[^\n]*\n(?:[^\n]*Filter[^\n]*\n)?[^\n]*InMemoryTableScan",
            get_final_plan(joined_df),
        )
        assert joined_df.count() == 60_000 and max_partition_size(joined_df) < 10_000


def test_skewed_term_is_spread_across_partitions_without_aqe(skewed, monkeypatch):
    monkeypatch.setattr(terms, "SMALL_VOCABULARY", 10)
    bodies_df = skewed.select(col("key").cast("string").alias("body"))
    vocabulary_df = skewed.sparkSession.range(100).select(
        col("id").cast("string").alias("term")
    )
    with configured(skewed.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        mentions_df = terms.find_mentions(bodies_df, vocabulary_df)
        assert (
            mentions_df.count() == 20_066 and max_partition_size(mentions_df) < 10_000
        )


def test_row_numbers_are_consecutive_across_range_partitions(skewed):
    numbered_rows = rows(with_row_number(skewed, ["key", desc("value")], "n"))
    assert [
        row[2] for row in sorted(numbered_rows, key=lambda row: (row[0], -row[1]))
    ] == list(range(1, 60_001))


def test_unused_body_column_is_pruned_from_scan(spark, data_dir):
    comments_df = dataset.comments(spark, data_dir)
    for result_df in (
        replies.reply_pairs(comments_df),
        deduplicate_comments(comments_df).select("score"),
    ):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            assert not re.search(r"ReadSchema: .*body", get_final_plan(result_df))


def test_lines_are_parsed_once_and_bodies_are_tokenised_once(spark, data_dir):
    valid_df = records.get_valid_records(
        records.parse_keyed_comments(dataset.archive_lines(spark, data_dir))
    )
    # The second from_json is a fallback for lines the first rejects. Any others only parse a reformatted number.
    assert (
        len(
            re.findall(
                r"(?<!THEN regexp_replace\()from_json\(", get_final_plan(valid_df)
            )
        )
        == 2
    )
    assert (
        get_final_plan(text.search_popular(spark, data_dir)).count(
            "regexp_extract_all(lower(coalesce(body"
        )
        == 1
    )


def test_parser_codegen_stays_below_jit_method_size_limit(spark, data_dir, capsys):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        records.parse_records(
            dataset.archive_lines(spark, data_dir), COMMENT_SCHEMA
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    "query",
    [
        profile.monthly_activity,
        profile.thread_engagement,
        text.comment_sentiment,
        text.term_trend,
        graph.graph_triplets,
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_single_partition_or_python_udf(
    spark, data_dir, query
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition|Python",
            get_final_plan(query(spark, data_dir)),
        )
