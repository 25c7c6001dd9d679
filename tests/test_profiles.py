"""Edge-case tests for column expressions, exact profiles and sketches."""

from datetime import date

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.helpers import assert_rows, make_comment, comments, rows, make_df
from threadloom.functions import names
from threadloom.operators import profile, sketches, submissions
from threadloom.operators.comments import parse_utc_timestamps


def test_timestamp_parsing_accepts_only_up_to_ten_ascii_digits(spark):
    invalid_values = [
        "",
        None,
        "-1",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "12345678901",
        "١٢",
        "true",
    ]
    records = [
        make_comment("x", created_utc=value, edited=value) for value in invalid_values
    ]
    records += [
        make_comment("first", created_utc="0"),
        make_comment("last", created_utc="9999999999", edited="007"),
    ]
    assert_rows(
        parse_utc_timestamps(comments(spark, *records)),
        [
            ("first", 1, 0, date(1970, 1, 1), 1, None),
            ("last", 1, 9999999999 * 10**6, date(2286, 11, 20), -9999999998, 7 * 10**6),
            *[("x", 1, None, None, None, None)] * len(invalid_values),
        ],
    )


def test_id_prefixes(spark):
    values = ["t1_a", "t1_", "t7_a", "t8_a", "t0_a", "T1_a", " t1_a", "t10_a", "", None]
    counts_df = profile.id_types(
        comments(spark, *(make_comment("x", name=value) for value in values)), ["name"]
    )
    expected = [
        (0, "Unknown", 6),
        (1, "Comment", 2),
        (7, "Unknown", 1),
        (8, "PromoCampaign", 1),
    ]
    assert rows(counts_df.drop("id_column")) == expected


def test_hash_collisions_are_flagged_per_entity_type(spark, monkeypatch):
    monkeypatch.setattr(names, "HASHED_ID_RANGE", 1)
    records = [
        make_comment("x", author=author)
        for author in ("ann", "ann", "Ann", "[deleted]", None)
    ]
    expected = [
        ("author", "Ann", 0, True),
        ("author", "ann", 0, True),
        ("community", "cats", 0, False),
    ]
    assert rows(profile.hashed_names(comments(spark, *records))) == expected


def test_monthly_activity_uses_only_latest_comment_version(spark):
    february_epoch = "1422748800"
    comments_df = comments(
        spark,
        make_comment("a", score=2**31 - 1),
        make_comment("b", author="bob", score=1),
        make_comment("b", author="[deleted]", score=5, retrieved_on=2),
        make_comment("c", created_utc=february_epoch),
        make_comment("d", author="bob", created_utc=february_epoch),
        make_comment("e"),
        make_comment("e", created_utc="unknown", retrieved_on=2),
    )
    assert_rows(
        profile.monthly_activity(comments_df),
        [
            ("cats", date(2015, 1, 1), 2, 1, 1, 1, 2**31 + 4),
            ("cats", date(2015, 2, 1), 2, 0, 2, 1, 0),
        ],
    )


def test_posts_require_string_name(spark):
    # The truncated line is synthetic.
    lines = [
        '{"name": "t3_thread", "title": "old"}',
        '{"name": "t3_thread"}',
        '{"name": "5", "title": 5}',
    ]
    lines += ['{"name": 5}', '{"name": null}', '{"name": "cut"']
    lines_df = make_df(spark, "line_id bigint, line_text string", enumerate(lines))
    comments_df = comments(
        spark,
        make_comment("a", score=-2),
        make_comment("b", "a", author="[deleted]"),
        make_comment("c", link_id="x"),
    )
    engagement_df = submissions.thread_engagement(
        submissions.latest_posts(lines_df), comments_df
    )
    assert rows(engagement_df) == [
        ("5", "5", 0, 0, 0, None),
        ("t3_thread", None, 2, 1, 1, -2),
    ]


@pytest.fixture
def crowd(spark):
    """Return comments with high enough cardinality that the sketches must approximate."""
    return spark.range(100_000).select(
        col("id").cast("string"),
        lit(1).alias("retrieved_on"),
        lit("cats").alias("subreddit"),
        lit("1420070400").alias("created_utc"),
        lit("").alias("link_id"),
        concat(lit("user"), "id").alias("author"),
        (col("id") - 50_000).cast("int").alias("score"),
        concat(lit("rare"), "id", lit(" common"), col("id") % 500, lit("!")).alias(
            "body"
        ),
    )


def test_sketches_stay_within_error_bounds_at_high_cardinality(crowd):
    assert rows(sketches.estimate_distinct_authors(crowd)) == [
        ("cats", 100_000, pytest.approx(100_000, rel=0.03), 1)
    ]
    quantiles = rows(sketches.estimate_score_quantiles(crowd), "p50", "p90", "p99")[0]
    assert quantiles == pytest.approx((0, 40_000, 49_000), abs=100)
    term_counts = dict(
        rows(sketches.estimate_frequent_terms(crowd), "term", "approx_count")
    )
    assert term_counts == pytest.approx({f"common{n}": 200 for n in range(500)}, abs=50)
