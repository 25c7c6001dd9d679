"""Tests for full community rankings, per-author ranking summaries and first repliers."""

from pyspark.sql.functions import col, floor, when

from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_rows,
    make_comment,
    comments,
    get_final_plan,
    rows,
    corrupt_files_without_values,
    make_df,
)
from threadloom.jobs.influence import read_rankings, save_rankings
from threadloom.operators.influence import standings
from threadloom.operators.ranking import with_row_number_per_group
from threadloom.operators.replies import find_first_repliers
from threadloom.session import configured


def test_row_numbering_splits_skewed_group_across_tasks(spark):
    group_col = (
        when(col("id") < 30_000, -1).otherwise(floor(col("id") / 10)).alias("group")
    )
    with configured(spark, LARGE_SCALE_CONF):
        ranked_df = with_row_number_per_group(
            spark.range(60_000).select("id", group_col), ["group"], ["id"], "place"
        )
        plan = get_final_plan(ranked_df)
    assert "Window" not in plan and "skew=true" in plan
    assert_rows(
        ranked_df.select("id", "place"),
        [(n, 1 + (n if n < 30_000 else n % 10)) for n in range(60_000)],
    )


def test_read_rankings_reads_only_matching_bucket(spark, tmp_path):
    names = ["", "a/b", "Cats", "cats", "007", "x" * 300]
    parents = [make_comment(f"q{i}", subreddit=name) for i, name in enumerate(names)]
    replies = [make_comment(f"r{i}", f"q{i}", author="bob") for i in range(len(names))]
    rankings_df = save_rankings(
        comments(spark, *parents, *replies), str(tmp_path / "rankings"), buckets=16
    )
    expected_ranking = [(1, "ann", 0.15 + 0.85 * 0.15), (2, "bob", 0.15)]
    assert_rows(
        rankings_df, [(name, *row) for name in names for row in expected_ranking]
    )
    assert corrupt_files_without_values(tmp_path, "subreddit", "007") > 1
    assert_rows(
        read_rankings(spark, str(tmp_path / "rankings"), "007"),
        [("007", *row) for row in expected_ranking],
    )


def test_ranking_summary_breaks_ties_by_community_name(spark):
    input_rows = [
        ("b", 20, "ann", 9.0),
        ("B", 20, "ann", 1.0),
        ("A", 21, "ann", 5.0),
        ("A", 22, "bob", 0.5),
    ]
    rankings_df = make_df(
        spark,
        "subreddit string, place bigint, author string, pagerank double",
        input_rows,
    )
    assert_rows(
        standings(rankings_df),
        [("ann", 3, 2, 20, "B", 1.0), ("bob", 1, 0, 22, "A", 0.5)],
    )


def test_first_replier_excludes_self_replies_and_deleted_authors(spark):
    def make_replies(parent_id, *replies):
        return [
            make_comment(
                f"{parent_id}-{author}",
                parent_id,
                author=author,
                created_utc=created_utc,
            )
            for author, created_utc in replies
        ]

    comments_df = comments(
        spark,
        *[
            make_comment("a"),
            make_comment("a"),
            make_comment("b"),
            make_comment("c", author="[deleted]"),
            make_comment("d"),
        ],
        make_comment("d", author="bob", retrieved_on=2),
        *make_replies(
            "a",
            ("ann", "1"),
            ("[deleted]", "1"),
            (None, "1"),
            ("bob", "10"),
            ("cy", "9"),
            ("cy", "99"),
        ),
        *make_replies("b", ("abe", "soon"), ("dan", "5"), ("Eve", "5")),
        *make_replies("c", ("bob", "1")),
        *make_replies("d", ("ann", None)),
        *make_replies("absent", ("bob", "1")),
    )
    assert rows(find_first_repliers(comments_df)) == [
        ("t1_a", "cy", 1),
        ("t1_b", "Eve", 2),
        ("t1_d", "ann", 0),
    ]
