"""Check catalog queries that have no SQL equivalent against exact single-machine reference results."""

import math
from collections import Counter

import pytest

from tests import brute_force
from tests.helpers import assert_rows, rows
from threadloom.plans import (
    graph,
    ingest,
    profile,
    recommend,
    replies,
    shared_sql,
    text,
)


@pytest.fixture(scope="module")
def contacts(duck):
    edges = duck.sql("SELECT src_id, tgt_id, weight FROM graph_edges").fetchall()
    declared_vertices = {
        vertex
        for (vertex,) in duck.sql("SELECT vertex_id FROM graph_vertices").fetchall()
    }
    return edges, declared_vertices | brute_force.edge_endpoints(edges)


@pytest.mark.parametrize(
    ("query", "solve"),
    [
        (graph.connected_components, brute_force.weak_components),
        (graph.strongly_connected_components, brute_force.strong_components),
    ],
)
def test_components(spark, data_dir, contacts, query, solve):
    edges, vertices = contacts
    assert_rows(
        query(spark, data_dir), solve([edge[:2] for edge in edges], vertices).items()
    )


def test_shortest_paths(spark, data_dir, contacts):
    edges, vertices = contacts
    expected_paths = brute_force.shortest_paths(
        edges, min((edge[0] for edge in edges), default=None)
    )
    assert_rows(
        graph.pregel_shortest_paths(spark, data_dir),
        [(v, *expected_paths.get(v, (None, None))) for v in vertices],
    )


def test_converged_pagerank_is_within_one_percent(spark, data_dir, contacts):
    edges, vertices = contacts
    expected_ranks = brute_force.pagerank(
        [(src, dst, 1) for src, dst, _ in edges], vertices, iterations=150
    )
    assert dict(rows(graph.pagerank_converged(spark, data_dir))) == pytest.approx(
        expected_ranks, rel=0.01
    )


def test_author_components(spark, data_dir, duck):
    edges = [
        ((subreddit, src), (subreddit, dst))
        for subreddit, src, dst, *_ in duck.sql(
            replies.AUTHOR_REPLY_EDGES_SQL
        ).fetchall()
    ]
    labels = brute_force.weak_components(edges)
    component_sizes = Counter(labels.values())
    expected = [
        (*vertex, label[1], component_sizes[label]) for vertex, label in labels.items()
    ]
    assert_rows(replies.author_components(spark, data_dir), expected)


def test_bulk_export_round_trip(spark, data_dir, duck):
    exported = rows(ingest.bulk_index_export(spark, data_dir))
    expected = duck.sql(f"""
        WITH {shared_sql.RECORDS_CTE}, {shared_sql.LISTED_ARCHIVES_CTE}
        SELECT file_name, 'comments', 'posts', doc ->> 'id', line_text FROM records JOIN listed USING (file_name)
    """).fetchall()
    assert Counter((row[0], *row[2:]) for row in exported) == Counter(expected)
    batch_sizes = Counter(row[:2] for row in exported)
    assert all(size <= 5000 for size in batch_sizes.values())
    assert len({batch_name for _, batch_name in batch_sizes}) == len(batch_sizes)


def test_hashed_ids(spark, data_dir, duck):
    hashed_rows = rows(profile.hashed_ids(spark, data_dir))
    expected_names = duck.sql("""
        SELECT 'author', author FROM forum_comments WHERE author <> '[deleted]'
        UNION SELECT 'community', subreddit FROM forum_comments WHERE subreddit <> '[deleted]'
    """).fetchall()
    assert sorted(row[:2] for row in hashed_rows) == sorted(expected_names)
    hash_counts = Counter((kind, hashed_id) for kind, _, hashed_id, _ in hashed_rows)
    assert all(
        0 <= hashed_id < 10**9 and collides == (hash_counts[kind, hashed_id] > 1)
        for kind, _, hashed_id, collides in hashed_rows
    )
    assert (
        sum(row[3] for row in hashed_rows) <= 10 + 3 * len(expected_names) ** 2 / 10**9
    )


def test_approx_distinct_counts(spark, data_dir, duck):
    exact_counts = duck.sql("""
        SELECT subreddit, count(*), count(DISTINCT nullif(author, '[deleted]')), count(DISTINCT link_id)
        FROM forum_comments WHERE subreddit IS NOT NULL GROUP BY 1
    """).fetchall()
    for actual, expected in zip(
        sorted(rows(profile.approx_distinct_authors(spark, data_dir))),
        sorted(exact_counts),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_score_quantiles(spark, data_dir, duck):
    community_scores = duck.sql(f"""
        WITH {shared_sql.LATEST_COMMENTS_CTE}
        SELECT subreddit, list(score ORDER BY score) FROM latest
        WHERE subreddit IS NOT NULL AND score IS NOT NULL GROUP BY 1
    """).fetchall()
    actual = sorted(rows(profile.approx_score_quantiles(spark, data_dir)))
    for (name, n, *quantiles), (expected_name, scores) in zip(
        actual, sorted(community_scores), strict=True
    ):
        assert (name, n) == (expected_name, len(scores))
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                value
                in scores[
                    max(0, math.floor((q - 0.005) * n) - 1) : math.ceil((q + 0.005) * n)
                ]
            )


def test_frequent_terms(spark, data_dir, duck):
    term_count_rows = duck.sql(f"""
        WITH {shared_sql.LATEST_COMMENTS_CTE},
        uses AS (
            SELECT year({shared_sql.utc_date('created_utc')}) AS y, unnest({shared_sql.tokens('body')}) AS term
            FROM latest
        )
        SELECT y, term, count(*), sum(count(*)) OVER (PARTITION BY y) FROM uses WHERE y IS NOT NULL GROUP BY 1, 2
    """).fetchall()
    exact_counts = {row[:2]: row[2:] for row in term_count_rows}
    actual = rows(profile.approx_frequent_terms(spark, data_dir))
    assert {key for key, (n, total) in exact_counts.items() if n >= total / 1000} <= {
        row[:2] for row in actual
    }
    for year, term, estimate, n_tokens in actual:
        n, total = exact_counts[year, term]
        assert (
            n_tokens == total
            and n >= total / 2000
            and abs(estimate - n) <= total / 2000
        )


def test_community_overlap(spark, data_dir, duck):
    overlaps = duck.sql("""
        WITH members AS (
            SELECT *, count(*) OVER (PARTITION BY subreddit) AS n
            FROM (SELECT DISTINCT subreddit, author FROM forum_comments WHERE author <> '[deleted]')
        )
        SELECT a.subreddit, b.subreddit, count(*) / (any_value(a.n + b.n) - count(*))
        FROM members a JOIN members b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY 1, 2
    """).fetchall()
    exact_jaccard = {row[:2]: row[2] for row in overlaps}
    approx_jaccard = {
        row[:2]: row[2]
        for row in rows(recommend.approx_community_overlap(spark, data_dir))
    }
    high_overlap_pairs = [
        pair for pair, overlap in exact_jaccard.items() if overlap >= 0.15
    ]
    assert sum(pair in approx_jaccard for pair in high_overlap_pairs) >= 0.98 * len(
        high_overlap_pairs
    )
    assert all(
        exact_jaccard[pair] >= 0.05 and abs(estimate - exact_jaccard[pair]) <= 0.05
        for pair, estimate in approx_jaccard.items()
    )


def test_sentiment_model_beats_majority_class_baseline_on_holdout(
    spark, data_dir, duck
):
    predictions = rows(text.sentiment_model(spark, data_dir))
    expected = duck.sql(f"""
        SELECT id, CASE WHEN label IS NULL THEN 'unlabelled' WHEN call_id % 5 = 0 THEN 'test' ELSE 'train' END, label
        FROM (SELECT DISTINCT id FROM forum_comments) LEFT JOIN ({text.SERVICE_SENTIMENT_SQL}) ON id = comment_id
    """).fetchall()
    assert Counter(row[:3] for row in predictions) == Counter(expected)
    assert {row[3] for row in predictions} <= {"positive", "negative", "neutral"}
    holdout = [row[2:] for row in predictions if row[1] == "test"]
    if sum(row[1] == "train" for row in predictions) >= 1000:
        n_correct = sum(label == prediction for label, prediction in holdout)
        assert n_correct >= max(
            Counter(label for label, _ in holdout).values()
        ) + 0.2 * len(holdout)
