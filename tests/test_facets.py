"""Narrowed searches, dashboards and facets, all answered from a stored index."""

from datetime import date

import pytest

from tests.helpers import (
    assert_rows,
    make_comment,
    comments,
    get_final_plan,
    rows,
    make_df,
)
from threadloom.jobs.search_index import build_index
from threadloom.operators.facets import drill_down, build_facet_filter
from threadloom.schema import TABLE_SCHEMAS

JAN, FEB = date(2015, 1, 1), date(2015, 2, 1)
END_OF_JAN = "1422748799"
START_OF_FEB = "1422748800"


@pytest.fixture(scope="module")
def index(session, tmp_path_factory):
    first = comments(
        session,
        make_comment("a", body="red fox", ups=-(2**31), gilded=1),
        make_comment(
            "b",
            body="fox fox",
            author="Bob",
            subreddit="dogs",
            gilded=2,
            created_utc=END_OF_JAN,
        ),
        make_comment("c", body="owl", ups=99, gilded=9),
        make_comment(
            "d", body="red", author="[deleted]", subreddit=None, created_utc="soon"
        ),
        make_comment(
            "e", body="fox", author="[deleted]", subreddit=None, created_utc=None
        ),
    )
    refetched = make_comment(
        "c",
        body="Fox, red",
        author="cy",
        ups=5,
        created_utc=START_OF_FEB,
        retrieved_on=2,
    )
    stored = build_index(first, str(tmp_path_factory.mktemp("facets") / "index"))
    stored.add(comments(session, refetched, make_comment("f")))
    return stored


def searches(spark, *saved):
    return make_df(spark, TABLE_SCHEMAS["saved_searches"], saved)


def test_a_comment_matches_a_search_once(spark, index):
    texts = [
        ("red fox RED", False),
        ("red fox", True),
        ("fox red", True),
        ("owl", None),
        (None, True),
        ("x red", None),
    ]
    found = index.matches(
        searches(
            spark, *((number, *text, None, None) for number, text in enumerate(texts))
        )
    )
    expected = {0: "abcde", 1: "ac", 2: "ac", 5: "acd"}
    assert rows(found, "search_id", "id") == [
        (number, key) for number, keys in expected.items() for key in keys
    ]


@pytest.mark.parametrize(
    "limits, expected",
    [
        ({}, "abce"),
        ({"community": "cats"}, "ac"),
        ({"author": "bob"}, ""),
        ({"until": date(2015, 1, 31)}, "ab"),
        ({"community": "cats", "author": "cy", "since": FEB, "until": FEB}, "c"),
    ],
)
def test_limits_combine(spark, index, limits, expected):
    found = index.matches(
        searches(spark, (1, "fox", True, None, None)), build_facet_filter(**limits)
    )
    assert rows(found, "id") == [(key,) for key in expected]


def test_a_limit_reaches_the_scan_and_does_not_revive_a_replaced_fetch(spark, index):
    found = index.matches(
        searches(spark, (1, "fox owl", False, None, None)),
        build_facet_filter(author="ann"),
    )
    plan = get_final_plan(found)
    assert "EqualTo(author,ann)" in plan and "Window" not in plan
    assert rows(found, "id") == [("a",)]


def test_the_dashboard_follows_the_latest_fetch_and_puts_null_votes_last(spark, index):
    chart = index.dashboard(
        searches(spark, (1, "fox", False, 6, 1), (2, "red", True, None, None))
    )
    expected = [
        *[
            (1, JAN, 2, 2, 2 / 3, "a"),
            (1, FEB, 1, 0, 1.0, None),
            (1, None, 1, 0, 0.5, None),
        ],
        *[
            (2, JAN, 1, 1, 1 / 3, "a"),
            (2, FEB, 1, 1, 1.0, "c"),
            (2, None, 1, 1, 0.5, "d"),
        ],
    ]
    assert_rows(chart, expected)


def test_a_narrowed_dashboard_takes_its_share_of_the_narrowed_comments(spark, index):
    chart = index.dashboard(
        searches(spark, (1, "fox", False, 0, None)),
        "year",
        build_facet_filter(community="cats"),
    )
    assert_rows(chart, [(1, JAN, 2, 1, 2 / 3, "c")])


def test_the_lowest_of_the_commonest_live_values_leads(spark, index):
    drilled = drill_down(
        index.matches(searches(spark, (1, "red fox", False, None, None)))
    )
    leading = {
        ("community", "cats"): "ac",
        ("author", "Bob"): "b",
        ("month", "2015-01"): "ab",
    }
    assert_rows(
        drilled, [(1, *facet, key) for facet, keys in leading.items() for key in keys]
    )
