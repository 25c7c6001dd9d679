"""Tests for interaction counts, the ALS factor model and audience similarity."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_rows, make_comment, comments, rows, make_df
from threadloom.models import best_items, recommender
from threadloom.models.factors import FactorModel
from threadloom.models.least_squares import AlsSettings
from threadloom.models.ratings import build_rating_matrix
from threadloom.operators import audiences, cooccurrence, interactions
from threadloom.schema import REQUEST_SCHEMA

INTERACTION_SCHEMA = "author string, subreddit string, n_comments bigint"


def make_two_cluster_interactions():
    """Generate interactions where each author is active only in sports or only in arts communities."""
    rng = random.Random(0)
    return [
        (f"{cluster} fan {n}", f"{cluster}{community}", rng.randint(1, 50))
        for cluster in ("sport", "art")
        for n in range(60)
        for community in rng.sample(range(10), 5)
    ]


def test_popularity_threshold_is_exclusive_and_counts_deleted_authors(spark):
    posts = [
        ("cats", "ann"),
        ("cats", "[deleted]"),
        ("cats", None),
        ("Cats", "ann"),
        ("Cats", "bob"),
    ]
    posts += [("[deleted]", "ann"), (None, "ann")] * 3
    comments_df = comments(
        spark,
        *(
            make_comment("x", subreddit=community, author=author)
            for community, author in posts
        ),
    )
    assert rows(interactions.interaction_counts(comments_df, threshold=2)) == [
        ("ann", "cats", 1)
    ]


def test_requests_are_cleaned_and_do_not_collide_with_authors(spark):
    counts_df = make_df(spark, INTERACTION_SCHEMA, [("7", "cats", 3), ("7", "dogs", 1)])
    requests_df = make_df(
        spark,
        REQUEST_SCHEMA,
        [(7, ["cats", "cats", "Cats", None]), (8, None), (9, ["unknown"])],
    )
    assert rows(interactions.check_favourites(requests_df, counts_df)) == [
        (7, ["cats"], ["Cats"], 1),
        (8, [], [], 0),
        (9, [], ["unknown"], 0),
    ]
    assert rows(build_rating_matrix(counts_df, requests_df).ratings) == [
        ("author", "7", "cats", 1, 1, 3.0),
        ("author", "7", "dogs", 1, 2, 1.0),
        ("request", "7", "cats", 2, 1, 100.0),
    ]


def test_saved_model_recovers_synthetic_preferences(spark, tmp_path):
    matrix = build_rating_matrix(
        make_df(spark, INTERACTION_SCHEMA, make_two_cluster_interactions())
    )
    FactorModel.fit(matrix, AlsSettings(rank=2), str(tmp_path / "model"))
    model = FactorModel.load(spark, str(tmp_path / "model"))

    requests_df = make_df(
        spark,
        REQUEST_SCHEMA,
        [(1, ["art0", "art1", "art1", "unknown"]), (2, ["sport0", "sport1"]), (3, [])],
    )
    expected = [
        (request_id, f"{cluster}{n}")
        for request_id, cluster in ((1, "art"), (2, "sport"))
        for n in range(2, 10)
    ]
    assert (
        rows(
            recommender.recommend_for_requests(model, requests_df, k=8),
            "request_id",
            "subreddit",
        )
        == expected
    )

    # Training ends with a user factor update, so folding in the same users must reproduce their factors.
    fold_in_factors, trained_factors = (
        [row[2] for row in rows(users_df)]
        for users_df in (model.fold_in(matrix.ratings), model.users)
    )
    assert np.array(fold_in_factors) == pytest.approx(
        np.array(trained_factors), abs=1e-5
    )

    pairs = [("art fan 0", "art0"), ("art fan 0", "unknown"), ("stranger", "art0")]
    scored_df = model.score_pairs(
        make_df(spark, "author string, subreddit string", pairs)
    )
    assert rows(scored_df, "author", "subreddit") == pairs[:1]


@pytest.mark.parametrize("items_per_block", [4, 100])
def test_top_k_items_are_exact_for_any_block_size(spark, monkeypatch, items_per_block):
    monkeypatch.setattr(best_items, "ITEMS_PER_BLOCK", items_per_block)
    monkeypatch.setattr(best_items, "USERS_PER_BLOCK", 10)
    monkeypatch.setattr(best_items, "_SCORES_AT_ONCE", 25)
    rng = random.Random(0)
    # Small integer factors produce many exactly tied scores.
    user_factors, item_factors = (
        {f"{prefix}{n}": [float(rng.randint(-2, 2)) for _ in "xy"] for n in range(12)}
        for prefix in "ué"
    )
    seen_items = {
        user: set(rng.sample(list(item_factors), n + 1)) | {"unknown"}
        for n, user in enumerate(user_factors)
        if n
    }

    expected = []
    for user, user_vector in user_factors.items():
        scores = sorted(
            (-np.dot(user_vector, item_factors[item]), item)
            for item in item_factors.keys() - seen_items.get(user, set())
        )
        expected += [
            ("k", user, rank, item, -float(score))
            for rank, (score, item) in enumerate(scores[:3], 1)
        ]
    actual_df = best_items.recommend_top_k_items(
        make_df(
            spark,
            "user_kind string, user_name string, factors array<float>",
            [("k", *u) for u in user_factors.items()],
        ),
        make_df(spark, "subreddit string, factors array<float>", item_factors.items()),
        make_df(
            spark,
            "user_kind string, user_name string, subreddit string",
            [("k", user, item) for user in seen_items for item in seen_items[user]],
        ),
        k=3,
    )
    assert_rows(actual_df, expected)


@pytest.mark.parametrize("roamer_communities", [0, 5, 100])
def test_similar_communities_are_exact_for_any_high_degree_author_threshold(
    spark, monkeypatch, roamer_communities
):
    monkeypatch.setattr(audiences, "ROAMER_COMMUNITIES", roamer_communities)
    monkeypatch.setattr(cooccurrence, "SLICE_SIZE", 8)
    rng = random.Random(0)
    audience = {
        f"c{n}": set(rng.sample(range(300), rng.choice([0, 1, 3, 10, 60])))
        for n in range(40)
    }
    for bot_id, n_communities in enumerate([40, 25, 12, 8], 1000):
        for name in rng.sample(list(audience), n_communities):
            audience[name].add(bot_id)

    expected = []
    for a, authors_a in audience.items():
        shared_counts = {
            b: len(authors_a & authors_b)
            for b, authors_b in audience.items()
            if b != a and authors_a & authors_b
        }
        cosine = {
            b: n / math.sqrt(len(authors_a) * len(audience[b]))
            for b, n in shared_counts.items()
        }
        top_k = sorted(
            shared_counts, key=lambda b: (-math.floor(cosine[b] * 1e6 + 0.5001), b)
        )[:3]
        expected += [
            (a, rank, b, shared_counts[b], cosine[b]) for rank, b in enumerate(top_k, 1)
        ]
    counts_df = make_df(
        spark,
        INTERACTION_SCHEMA,
        [(str(author), name, 1) for name in audience for author in audience[name]],
    )
    assert_rows(audiences.similar_communities(counts_df, k=3), expected)


@pytest.mark.parametrize("roamer_communities", [0, 256])
def test_overlap_approximates_jaccard_for_sampled_and_small_audiences(
    spark, monkeypatch, roamer_communities
):
    monkeypatch.setattr(audiences, "ROAMER_COMMUNITIES", roamer_communities)
    id_ranges = {
        "big": (0, 8000),
        "near": (5500, 13500),
        "far": (13200, 21000),
        "part": (0, 1400),
        "few": (30000, 30003),
    }
    id_ranges |= {
        "one": (30000, 30001),
        **{f"club{n}": (40000 + 10 * n, 40010 + 10 * n) for n in range(30)},
    }
    audience = {
        name: {*map(str, range(*bounds)), "bot"} for name, bounds in id_ranges.items()
    }
    members = [
        (name, author)
        for name in audience
        for author in [*audience[name], "[deleted]", None]
    ]
    actual = rows(
        audiences.find_overlapping_communities(
            make_df(spark, "subreddit string, author string", members)
        )
    )

    jaccard = {
        (a, b): len(audience[a] & audience[b]) / len(audience[a] | audience[b])
        for a, b in combinations(sorted(audience), 2)
    }
    expected = {
        pair: similarity for pair, similarity in jaccard.items() if similarity >= 0.15
    }
    assert len(expected) == 3 and {row[:2]: row[2] for row in actual} == pytest.approx(
        expected, abs=0.04
    )


@pytest.fixture
def pairs_made(monkeypatch):
    """Record the number of pairs returned by each call to `count_shared`."""
    pair_counts = []

    def spy_count_shared(*args, **kwargs):
        pairs_df = cooccurrence.count_shared(*args, **kwargs)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(audiences, "count_shared", spy_count_shared)
    return pair_counts


def make_interactions_with_bot(spark, n_communities):
    members = [
        (f"{community}-{n}" if n else "bot", f"club{community:04}", 1)
        for community in range(n_communities)
        for n in range(5)
    ]
    return make_df(spark, INTERACTION_SCHEMA, members)


def test_single_bot_generates_no_overlap_candidates(spark, pairs_made):
    assert (
        rows(
            audiences.find_overlapping_communities(
                make_interactions_with_bot(spark, 2000)
            )
        )
        == []
    )
    assert sum(pairs_made) == 0


def test_similarity_candidates_from_single_bot_scale_linearly(spark, pairs_made):
    actual = rows(
        audiences.similar_communities(make_interactions_with_bot(spark, 1000)),
        "subreddit",
        "similar_subreddit",
    )
    assert len(actual) == 10_000 and {
        similar_subreddit for _, similar_subreddit in actual
    } == {f"club{n:04}" for n in range(11)}
    assert sum(pairs_made) <= 11 * 1000


def test_small_audience_overlap_is_exact_at_any_threshold(spark, monkeypatch):
    monkeypatch.setattr(audiences, "ROAMER_COMMUNITIES", 8)
    rng = random.Random(1)
    audience = {
        f"c{n:02}": set(rng.choices(range(80), range(80), k=rng.randint(1, 25)))
        for n in range(60)
    }
    overlaps = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(audience.items(), 2)
    ]
    members_df = make_df(
        spark,
        INTERACTION_SCHEMA,
        [(str(author), name, 1) for name in audience for author in audience[name]],
    )
    for threshold in (0.04, 0.2):
        actual_df = audiences.find_overlapping_communities(
            members_df, threshold, margin=0.02
        )
        assert_rows(actual_df, [row for row in overlaps if row[2] >= threshold])
    assert audiences.required_sample_size(
        0.02, 0.995
    ) > 6 * audiences.required_sample_size(0.05, 0.995)
