"""Tests for streaming jobs with late data, restarts and replayed batches."""

from datetime import date
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    ARCHIVE_LINE_SCHEMA,
    make_comment,
    comments,
    inject_write_failure,
    make_archive_line,
    rows,
    corrupt_files_without_values,
    make_df,
)
from threadloom.models.factors import FactorModel
from threadloom.models.least_squares import AlsSettings
from threadloom.operators.postings import explode_postings
from threadloom.schema import REQUEST_SCHEMA
from threadloom.sources.archives import stream_archives
from threadloom.streaming.counts import InteractionCounts, TermTrend
from threadloom.streaming.inbox import stream_inbox
from threadloom.streaming.ingest import ArchiveIngest, KeyedUpsert
from threadloom.streaming.recommendations import Recommendations
from threadloom.streaming.replies import ReplyPairs
from threadloom.streaming.search_index import IndexUpdate


def feed_input_stream(job, input_df):
    """Append rows to the job's input directory and return a streaming DataFrame that reads it."""
    input_df.coalesce(1).write.mode("append").parquet(f"{job.path}/inbox")
    return stream_inbox(job.spark, f"{job.path}/inbox", input_df.schema)


def run_with_batch_replay(job, first_df, second_df):
    """Run two batches, forcing a replay by failing after the first is written but before Spark commits it."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("crash made up for the test")

    stream_df = feed_input_stream(job, first_df)
    with mock.patch.object(job, "store", store_then_fail), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        job.catch_up(stream_df)
    job.catch_up(feed_input_stream(job, second_df))
    return job.result()


def test_lines_are_ingested_exactly_once(spark, tmp_path):
    job = ArchiveIngest(spark, str(tmp_path))
    first_df = make_df(
        spark, ARCHIVE_LINE_SCHEMA, [(5, "feb", make_archive_line("a")), (6, "feb", "")]
    )
    late_df = make_df(spark, ARCHIVE_LINE_SCHEMA, [(1, "jan", make_archive_line("a"))])
    assert rows(run_with_batch_replay(job, first_df, late_df), "line_id", "id") == [
        (1, "a"),
        (5, "a"),
    ]
    assert rows(job.quarantine.read(), "line_id", "reason") == [(6, "blank")]


def test_stale_record_does_not_overwrite_newer_version(spark, tmp_path):
    first_batch = [
        (5, make_archive_line("a", retrieved_on=9, body="newer")),
        (6, make_archive_line("b", body="later line")),
        (7, make_archive_line("c", body="x")),
    ]
    second_batch = [
        (8, make_archive_line("a", retrieved_on=None)),
        (1, make_archive_line("b", body="earlier line")),
        (2, make_archive_line("c", retrieved_on=2)),
    ]
    batch_dfs = (
        make_df(
            spark,
            ARCHIVE_LINE_SCHEMA,
            [(line_id, "any", text) for line_id, text in lines],
        )
        for lines in (first_batch, second_batch)
    )
    actual_df = run_with_batch_replay(KeyedUpsert(spark, str(tmp_path)), *batch_dfs)
    assert rows(actual_df, "id", "body") == [
        ("a", "newer"),
        ("b", "later line"),
        ("c", None),
    ]


@pytest.mark.usefixtures("either_table_size")
def test_replies_join_parents_regardless_of_arrival_order(spark, tmp_path):
    first_df = comments(spark, make_comment("b", "a"), make_comment("c", "b"))
    second_df = comments(
        spark,
        make_comment("a"),
        make_comment("a"),
        make_comment("d", "c"),
        make_comment("e", "d"),
    )
    pairs_df = run_with_batch_replay(
        ReplyPairs(spark, str(tmp_path)), first_df, second_df
    )
    assert rows(pairs_df, "orig_id", "resp_id") == [
        (f"t1_{a}", f"t1_{b}") for a, b in ("ab", "ab", "bc", "cd", "de")
    ]


def test_small_batch_prunes_non_matching_history_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("threadloom.sources.buckets.BYTES_PER_BUCKET", 200)
    pairs_job = ReplyPairs(spark, str(tmp_path / "pairs"))
    index_job = IndexUpdate(spark, str(tmp_path / "search"))
    history_df = comments(
        spark, *(make_comment(f"{n}0000", f"{n}zzzz", body="old") for n in range(20))
    )
    for job in (pairs_job, index_job):
        job.catch_up(feed_input_stream(job, history_df))
    assert (
        corrupt_files_without_values(
            tmp_path / "pairs" / "past", "name", "t1_30000", "t1_70000"
        )
        > 5
    )
    assert (
        corrupt_files_without_values(
            tmp_path / "search" / "index" / "documents", "id", "70000"
        )
        > 5
    )

    pairs_job.catch_up(
        feed_input_stream(pairs_job, comments(spark, make_comment("3zzzz", "70000")))
    )
    assert rows(pairs_job.result(), "orig_id", "resp_id") == [
        ("t1_3zzzz", "t1_30000"),
        ("t1_70000", "t1_3zzzz"),
    ]
    index_job.catch_up(
        feed_input_stream(
            index_job,
            comments(spark, make_comment("70000", body="new", retrieved_on=2)),
        )
    )
    assert rows(index_job.result().where("id = '70000'"), "term") == [("new",)]


def test_streaming_upsert_keeps_last_archive_line_on_tie(spark, tmp_path):
    lines = [
        make_archive_line(f"c{n}", body=body)
        for body in ("earlier", "later")
        for n in range(400)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "jan").write_text("\n".join(lines))
    job = KeyedUpsert(spark, str(tmp_path / "job"))
    job.catch_up(stream_archives(spark, str(tmp_path / "in")))
    assert rows(job.result(), "body") == [("later",)] * 400


def test_interaction_counts_deduplicate_refetched_comments(spark, tmp_path):
    first_df = comments(
        spark,
        make_comment("a"),
        make_comment("a"),
        make_comment("b", author="bob", retrieved_on=5),
    )
    second_df = comments(
        spark,
        make_comment("a", retrieved_on=7),
        make_comment("c"),
        make_comment("b", author="[deleted]", retrieved_on=9),
    )
    counts_df = run_with_batch_replay(
        InteractionCounts(spark, str(tmp_path)), first_df, second_df
    )
    assert rows(counts_df) == [("ann", "cats", 2, 7), ("bob", "cats", 1, 5)]


@pytest.mark.parametrize("small_vocabulary", [0, 100])
def test_term_trend_counts_late_mentions_and_does_not_retract_on_edit(
    spark, tmp_path, monkeypatch, small_vocabulary
):
    monkeypatch.setattr("threadloom.operators.terms.SMALL_VOCABULARY", small_vocabulary)
    first_df = comments(
        spark,
        make_comment("a", body="fox Fox"),
        make_comment("b", body="fox"),
        make_comment("x", created_utc=""),
    )
    second_df = comments(
        spark,
        make_comment("a", body="fox again", retrieved_on=2),
        make_comment("b", body="edited", retrieved_on=2),
        make_comment("c", body="fox", created_utc="0"),
    )
    job = TermTrend(spark, str(tmp_path), make_df(spark, "term string", [("fox",)]))
    assert rows(run_with_batch_replay(job, first_df, second_df)) == [
        ("fox", date(1970, 1, 1), 1),
        ("fox", date(2015, 1, 1), 2),
    ]


def test_stale_postings_are_removed_despite_partial_write_failure(spark, tmp_path):
    job = IndexUpdate(spark, str(tmp_path))
    first_batch = [
        make_comment("a", body="old kept"),
        make_comment("b", body="gone"),
        make_comment("c", body=None, retrieved_on=5),
    ]
    job.catch_up(feed_input_stream(job, comments(spark, *first_batch)))
    second_batch = [
        make_comment("a", body="kept kept new", retrieved_on=2),
        make_comment("b", retrieved_on=2),
        make_comment("c", body="x"),
    ]
    stream_df = feed_input_stream(job, comments(spark, *second_batch))
    with inject_write_failure("postings"), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        job.catch_up(stream_df)
    job.catch_up(stream_df)

    expected = [("kept", "a", 2, 3), ("new", "a", 1, 3)]
    assert rows(job.result()) == expected
    # Two of the three comments were replaced, which is enough to trigger automatic index compaction.
    compacted_df = explode_postings(
        spark.read.parquet(f"{job.index.path}/postings/batch=2")
    )
    assert rows(compacted_df, "term", "id", "tf", "doc_length") == expected


def test_replayed_batch_is_indexed_exactly_once(spark, tmp_path):
    first_df = comments(spark, make_comment("a", body="fox"))
    second_df = comments(spark, make_comment("b", body="fox"))
    job = IndexUpdate(spark, str(tmp_path))
    assert rows(run_with_batch_replay(job, first_df, second_df)) == [
        ("fox", "a", 1, 1),
        ("fox", "b", 1, 1),
    ]


def test_recommendation_requests_are_processed_exactly_once(spark, tmp_path):
    factors = [
        ("cats", [1.0, 0.0]),
        ("kittens", [0.9, 0.1]),
        ("chess", [0.0, 1.0]),
        ("go", [0.1, 0.9]),
    ]
    items_df = make_df(spark, "subreddit string, factors array<float>", factors)
    job = Recommendations(
        spark,
        str(tmp_path),
        FactorModel(items_df.limit(0), items_df, AlsSettings(rank=2)),
        k=1,
    )
    first_df = make_df(spark, REQUEST_SCHEMA, [(1, ["cats"]), (2, None)])
    second_df = make_df(spark, REQUEST_SCHEMA, [(3, ["chess", "?"])])
    assert rows(
        run_with_batch_replay(job, first_df, second_df), "request_id", "subreddit"
    ) == [(1, "kittens"), (3, "go")]
