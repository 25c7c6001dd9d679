"""Tests for reply pairs, author rankings and conversation trees."""

import random

import pytest

from tests import brute_force
from tests.helpers import assert_rows, make_comment, comments, rows, make_df
from threadloom.operators import cohesion, influence, replies, threads


@pytest.fixture
def conversation(spark):
    return comments(
        spark,
        make_comment("a"),
        make_comment("a"),
        make_comment("a", author="[deleted]", retrieved_on=2),
        make_comment("b", "a", author="bob", score=-3, subreddit="elsewhere"),
        make_comment("c", "b", author="bob", score=None),
        make_comment("d", "c", author=None, name=None),
        make_comment("e", "absent", author="eve"),
        make_comment("f", author="fay", parent_id=None),
    )


@pytest.fixture
def forest(spark):
    """Return a parent map and comments for a deep chain, a random tree, an orphan and two cycles (one with a tail)."""
    rng = random.Random(0)
    parents = {"c0": None, **{f"c{n}": f"c{n - 1}" for n in range(1, 34)}}
    for n in range(60):
        parents[f"r{n}"] = rng.choice(list(parents))
    parents |= {
        "orphan": "absent",
        "heir": "orphan",
        "self": "self",
        "x": "y",
        "y": "z",
        "z": "x",
        "tail": "x",
    }
    stale_duplicate = make_comment("c5", "x", retrieved_on=0)
    return parents, comments(
        spark,
        stale_duplicate,
        *(make_comment(*edge, name=None) for edge in parents.items()),
    )


def ancestors(parents, node):
    """Return the path from `node` to its root, or None if the path enters a cycle."""
    path = [node]
    while parents[path[-1]] in parents:
        if parents[path[-1]] in path:
            return None
        path.append(parents[path[-1]])
    return path


def test_reply_pairs_include_duplicate_fetches_and_use_parent_community(conversation):
    pairs_df = replies.reply_pairs(conversation)
    assert_rows(
        pairs_df.select("subreddit", "orig_author", "resp_author"),
        [("cats", "ann", "bob")] * 2
        + [
            ("cats", "[deleted]", "bob"),
            ("elsewhere", "bob", "bob"),
            ("cats", "bob", None),
        ],
    )
    reply_stats_df = replies.aggregate_replies(conversation)
    assert rows(reply_stats_df, "subreddit", "src", "dst", "n_replies") == rows(
        replies.aggregate_reply_pairs(pairs_df)
    )
    assert rows(replies.live_edges(reply_stats_df)) == [
        ("cats", "bob", "ann", 2, -6, 2),
        ("elsewhere", "bob", "bob", 1, 0, 1),
    ]
    assert rows(replies.build_author_id_mapping(conversation)) == [
        ("ann", 1),
        ("bob", 2),
    ]


def test_activity_threshold_is_exclusive_and_counts_deleted_authors(conversation):
    pair_counts_df = replies.count_pairs_per_community(conversation)
    assert rows(influence.active_communities(pair_counts_df, threshold=3)) == [
        ("cats", 4)
    ]
    assert rows(influence.active_communities(pair_counts_df, threshold=4)) == []


@pytest.mark.usefixtures("either_table_size")
def test_rank_community_handles_special_characters_in_name(spark):
    name = 'it\'s "odd" \\ %'
    input_rows = [
        make_comment("a", subreddit=name),
        make_comment("b", "a", author="bob"),
        make_comment("c", "b", author="cy"),
    ]
    ranks_df = influence.rank_community(
        comments(spark, *input_rows), name, iterations=2
    )
    expected = brute_force.pagerank([("bob", "ann", 1)])
    assert_rows(
        ranks_df, [(name, "bob", expected["bob"], 1), (name, "ann", expected["ann"], 2)]
    )


def test_top_authors_ignores_float_noise_and_breaks_ties_by_name(spark):
    ranks = [
        ("g", "b", 0.1234565 + 1e-15),
        ("g", "a", 0.1234565 - 1e-15),
        ("g", "c", 0.1),
    ]
    top_authors_df = influence.top_authors(
        make_df(spark, "g string, author string, pagerank double", ranks), "g", k=2
    )
    assert rows(top_authors_df, "place", "author") == [(1, "a"), (2, "b")]


def test_cohesion(spark):
    edges = [("x", *pair) for pair in ("ab", "ba", "bc", "ca", "cd", "dd")] + [
        ("y", "a", "b"),
        ("z", "a", "a"),
    ]
    actual_df = cohesion.community_cohesion(
        make_df(spark, "subreddit string, src string, dst string", edges)
    )
    assert_rows(actual_df, [("x", 4, 4, 1, 1, 0.6), ("y", 2, 1, 0, 0, None)])


def test_parent_edges(conversation):
    expected = [("a", "thread"), ("b", "comment"), ("c", "comment"), ("e", "missing")]
    assert rows(threads.parent_edges(conversation), "id", "dst_kind") == expected


def test_reply_depth(forest):
    parents, comments_df = forest
    paths = {node: ancestors(parents, node) for node in parents}
    expected = [
        (
            (node, path[-1], len(path) - 1, path[-1] == "orphan")
            if path
            else (node, None, None, None)
        )
        for node, path in paths.items()
    ]
    assert_rows(threads.reply_depth(comments_df), expected)


def test_subtree_sizes(forest):
    parents, comments_df = forest
    paths = [path for node in parents if (path := ancestors(parents, node))]
    subtree_depths = {
        path[0]: [
            other_path.index(path[0]) for other_path in paths if path[0] in other_path
        ]
        for path in paths
    }
    expected = [
        (node, depths.count(1), len(depths) - 1, max(depths))
        for node, depths in subtree_depths.items()
    ]
    assert_rows(threads.subtree_sizes(comments_df), expected)
