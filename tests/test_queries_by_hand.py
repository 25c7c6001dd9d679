"""Check catalog queries against hand-computed results on a small dataset."""

import math
from datetime import date

import pytest

from tests.helpers import assert_rows, make_comment, make_df
from threadloom.plans import graph, influence, profile, replies, text
from threadloom.schema import TABLE_SCHEMAS

JAN_1 = "1420070400"
JAN_13 = "1421107200"
FEB_1 = "1422748800"

# Bob and Cy reply to Ann, and a deleted account replies to Bob. Cy's comment was edited between its two fetches.
DATASET = {
    "forum_comments": [
        make_comment("a", body="good fox", score=10, gilded=1, created_utc=JAN_1),
        make_comment(
            "b", "a", author="bob", body="bad bad good fox", score=2, created_utc=JAN_13
        ),
        make_comment("c", "a", author="cy", body="fox", score=1, created_utc=FEB_1),
        make_comment(
            "c",
            "a",
            author="cy",
            body="owl",
            score=None,
            created_utc=FEB_1,
            retrieved_on=2,
        ),
        make_comment(
            "d",
            "b",
            author="[deleted]",
            body="Fox!",
            subreddit=None,
            subreddit_id=None,
            created_utc=FEB_1,
        ),
    ],
    "saved_searches": [(1, "fox", True, None, None)],
    "sentiment_words": [("Good", 3), ("bad", -2)],
    "graph_vertices": [
        (1, ("Zoë", "mod", 5)),
        (2, (None, "mod", 2**31 - 1)),
        (3, ("x", "Mod", -9)),
        (4, None),
    ],
    "graph_edges": [
        (1, 2, "reply", 3),
        (1, 2, "gift", None),
        (3, 2, None, -1),
        (1, 9, "reply", 0),
    ],
}

# Bob and Cy have no incoming edges, so each keeps a rank of 0.15 and contributes all of it to Ann.
ANN_PAGERANK = 0.15 + 0.85 * 0.3

EXPECTED = {
    profile.corpus_profile: [("comments", 5, 23, 2), ("reply_pairs", 4, 17, 1)],
    profile.community_leaderboard: [(1, "cats", 4), (2, None, 1)],
    replies.author_graph_edges: [("cats", 2, 1, 1), ("cats", 3, 1, 2)],
    influence.influence_vs_score: [
        (1, 1, ANN_PAGERANK, 1, 10.0, 1),
        (4, 1, 0.15, 1, 2.0, 0),
        (7, 1, 0.15, 2, 1.0, 0),
    ],
    influence.author_standings: [
        ("ann", 1, 1, 1, "cats", ANN_PAGERANK),
        ("bob", 1, 1, 2, "cats", 0.15),
        ("cy", 1, 1, 3, "cats", 0.15),
    ],
    influence.reply_follow_on: [(4, 1, 1, 1.0)],
    influence.topic_influencers: [
        ("fox", 1, "ann", ANN_PAGERANK),
        ("fox", 2, "bob", 0.15),
        ("fox", 3, "cy", 0.15),
    ],
    text.term_seasonality: [
        ("fox", 1, 2, 1 / 0.75, 1),
        ("fox", 2, 1, 0.5 / 0.75, 0),
        *(("fox", month, 0, None, 0) for month in range(3, 13)),
    ],
    text.term_sentiment_trend: [
        ("fox", date(2015, 1, 1), 2, 1, 1, 0.0),
        ("fox", date(2015, 2, 1), 1, 0, 0, 0.0),
    ],
    text.weekly_term_trend: [
        ("fox", date(2014, 12, 29), 1, 1, 1.0),
        ("fox", date(2015, 1, 5), 0, 0, None),
        ("fox", date(2015, 1, 12), 1, 1, 1.0),
        ("fox", date(2015, 1, 19), 0, 0, None),
        ("fox", date(2015, 1, 26), 1, 2, 0.5),
    ],
    graph.map_edges: [
        (1, 2, "reply", math.log(4)),
        (1, 2, "gift", 0.0),
        (3, 2, None, 0.0),
        (1, 9, "reply", 0.0),
    ],
    graph.map_triplets: [
        (1, 2, "reply", True, 2**31 - 6),
        (1, 2, "gift", True, 2**31 - 6),
        (3, 2, None, False, 2**31 + 8),
        (1, 9, "reply", None, None),
    ],
    graph.aggregate_messages: [
        (1, 2, 2**32 - 2, 2**31 - 1),
        (3, 1, 2**31 - 1, 2**31 - 1),
    ],
    graph.map_graph_partitions: [
        *[("vertex", 1, 3), ("vertex", 3, 1)],
        *[
            ("edge", 1, -3),
            ("edge", 2, 3),
            ("edge", 3, 1),
            ("edge", 2, -1),
            ("edge", 1, 0),
            ("edge", 9, 0),
        ],
    ],
}


@pytest.fixture(scope="module")
def small_dataset(session, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("by-hand")
    for table_name, records in DATASET.items():
        make_df(session, TABLE_SCHEMAS[table_name], records).coalesce(1).write.parquet(
            f"{dataset_dir}/{table_name}.parquet"
        )
    return str(dataset_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_rows(spark, small_dataset, query):
    assert_rows(query(spark, small_dataset), EXPECTED[query])


def test_preview_returns_first_fifty_rows_by_id_and_retrieval_time(spark, tmp_path):
    records = [
        make_comment(comment_id, retrieved_on=retrieved_on)
        for comment_id in "baZ"
        for retrieved_on in range(20, 0, -1)
    ]
    make_df(spark, TABLE_SCHEMAS["forum_comments"], records).write.parquet(
        f"{tmp_path}/forum_comments.parquet"
    )
    expected = [
        (comment_id, retrieved_on)
        for comment_id, max_retrieved_on in (("Z", 20), ("a", 20), ("b", 10))
        for retrieved_on in range(1, max_retrieved_on + 1)
    ]
    assert_rows(
        profile.preview_comments(spark, str(tmp_path)).select("id", "retrieved_on"),
        expected,
    )
