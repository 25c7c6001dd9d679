"""End-to-end CLI tests, from raw archive ingestion to query results."""

import bz2

import pytest

from tests.helpers import make_comment, comments, make_archive_line, rows, make_df
from threadloom import cli
from threadloom.commands import COMMANDS
from threadloom.schema import REQUEST_SCHEMA, TABLE_SCHEMAS


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    lines = [
        make_archive_line("a", body="red fox"),
        make_archive_line("b", parent="a", author="bob", body="blue fox"),
    ]
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives" / "rc-2015-01.bz2").write_bytes(
        bz2.compress("\n".join(lines).encode())
    )
    (tmp_path / "manifest").write_text("rc-2015-01.bz2\n")
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_convert_index_and_search(run, capsys):
    run("convert-archives @archives @comments @quarantine")
    run("build-index @comments @index --buckets 2")
    run("search @index blue,fox --match-all")
    stdout = capsys.readouterr().out
    assert "|  b|" in stdout and "|  a|" not in stdout


def test_popular_search_and_trends_from_index(run, spark, tmp_path):
    comments_df = comments(
        spark,
        make_comment("a", body="fox", ups=3),
        make_comment("b", body="red fox", ups=9),
    )
    comments_df.write.parquet(str(tmp_path / "comments"))
    run("build-index @comments @index")
    run("search-popular @index fox --min-ups 5 --save-as @popular")
    run("search @index fox --where ups<5 --save-as @narrowed")
    run("trend @index fox --save-as @trend")
    expected = {
        "popular": ("id", "b"),
        "narrowed": ("id", "a"),
        "trend": ("n_comments", 2),
    }
    for name, (column, value) in expected.items():
        assert rows(spark.read.parquet(str(tmp_path / name)), column) == [(value,)]


def test_rankings_can_be_saved_as_parquet(run, spark, tmp_path):
    comments(
        spark, make_comment("a"), make_comment("b", "a", author="bob")
    ).write.parquet(str(tmp_path / "comments"))
    run(
        "rank-communities @comments @pairs @text --iterations 1 --reset-probability 0.5 --save-as @ranks"
    )
    assert rows(spark.read.parquet(str(tmp_path / "ranks"))) == [
        ("cats", "ann", 0.75),
        ("cats", "bob", 0.5),
    ]


def test_saved_rankings_support_author_summary_and_community_lookup(
    run, spark, tmp_path
):
    run("convert-archives @archives @comments @quarantine")
    run("save-rankings @comments @rankings --top 1 --save-as @standings")
    run("show-ranking @rankings cats --save-as @cats")
    assert rows(spark.read.parquet(str(tmp_path / "standings")), "author", "n_top") == [
        ("ann", 1),
        ("bob", 0),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "cats")), "place", "author") == [
        (1, "ann"),
        (2, "bob"),
    ]


def test_filtered_matches_and_dashboard(run, spark, tmp_path):
    make_df(
        spark, TABLE_SCHEMAS["saved_searches"], [(7, "fox", True, None, None)]
    ).write.parquet(str(tmp_path / "searches"))
    run("convert-archives @archives @comments @quarantine")
    run("build-index @comments @index")
    run(
        "matches @index fox --community cats --author bob --since 2015-01-01 --until 2015-01-01 --save-as @found"
    )
    run("dashboard @index @searches --period year --save-as @chart")
    assert rows(spark.read.parquet(str(tmp_path / "found")), "id") == [("b",)]
    assert rows(
        spark.read.parquet(str(tmp_path / "chart")), "search_id", "n_matches", "top_id"
    ) == [(7, 2, "a")]


def test_index_and_search_all_fields(run, spark, tmp_path):
    run("index-archives @manifest @archives @fields")
    run("search-fields @fields body=fox author=bob retrieved_on=1 --save-as @found")
    assert rows(spark.read.parquet(str(tmp_path / "found"))) == [("b",)]


def test_update_index_upserts_comments(run, spark, tmp_path, capsys):
    comments(spark, make_comment("a", body="red fox")).write.parquet(
        str(tmp_path / "first")
    )
    comments(
        spark, make_comment("a", retrieved_on=2), make_comment("b", body="fox")
    ).write.parquet(str(tmp_path / "later"))
    for command in (
        "build-index @first @index",
        "update-index @later @index",
        "compact-index @index",
    ):
        run(command)
    run("search @index fox")
    stdout = capsys.readouterr().out
    assert "|  b|" in stdout and "|  a|" not in stdout


def test_count_interactions_train_and_recommend(run, spark, tmp_path, capsys):
    posts = [
        ("ann", "cats"),
        ("ann", "kittens"),
        ("bob", "cats"),
        ("bob", "kittens"),
        ("cy", "chess"),
    ]
    comments_df = comments(
        spark,
        *(
            make_comment("x", author=author, subreddit=community)
            for author, community in posts
        ),
    )
    comments_df.write.parquet(str(tmp_path / "comments"))
    make_df(spark, REQUEST_SCHEMA, [(7, ["kittens"])]).write.parquet(
        str(tmp_path / "requests")
    )
    run("count-interactions @comments @interactions")
    run("train-recommender @interactions @model")
    run("recommend @model cats unknown --top 1")
    assert "kittens" in capsys.readouterr().out
    run("answer-requests @model @requests --top 1 --save-as @answers")
    assert rows(
        spark.read.parquet(str(tmp_path / "answers")), "request_id", "subreddit"
    ) == [(7, "cats")]


def test_keyed_load_and_saved_lookup(run, spark, tmp_path):
    run("load-keyed @manifest @archives @keyed @quarantine")
    run("find @keyed --author bob --save-as @found")
    assert rows(spark.read.parquet(str(tmp_path / "found")), "id") == [("b",)]


def test_stream_ingest_processes_only_new_archives(run, spark, tmp_path):
    run("stream-ingest @archives @job")
    (tmp_path / "archives" / "rc-2015-02").write_text(make_archive_line("c"))
    run("stream-ingest @archives @job")
    ingested_rows = rows(
        spark.read.parquet(str(tmp_path / "job" / "comments")), "id", "file_name"
    )
    assert ingested_rows == [
        ("a", "rc-2015-01.bz2"),
        ("b", "rc-2015-01.bz2"),
        ("c", "rc-2015-02"),
    ]


def test_unknown_query_error_lists_available_queries(run):
    with pytest.raises(SystemExit, match="top_influencers"):
        run("query nothing @data")


def test_describe_does_not_require_spark_session(capsys, monkeypatch):
    monkeypatch.delattr(cli, "build_session")
    cli.main(["describe"])
    assert "reply_depth: How deep" in capsys.readouterr().out
    cli.main(["describe", "--name", "reply_depth"])
    assert "orphaned" in capsys.readouterr().out


def test_edge_list_to_components(run, spark, tmp_path):
    (tmp_path / "edges.txt").write_text("# two islands\n2 1\n3 2\n8 9\n")
    run("load-edges @edges.txt @refused --save-as @edges")
    run("find-components @edges --save-as @labels")
    labels = rows(spark.read.parquet(str(tmp_path / "labels")), "id", "component")
    assert labels == [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)]


def test_help_lists_all_commands():
    help_text = cli.build_parser().format_help()
    assert all(command.__name__.replace("_", "-") in help_text for command in COMMANDS)
