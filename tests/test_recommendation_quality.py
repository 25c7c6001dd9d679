"""Check that recommender queries return well-formed results and clearly outperform a random baseline."""

from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import rows
from threadloom.plans import recommend, streams


class InteractionMatrix:
    """Dense author-by-community interaction matrix for a dataset."""

    def __init__(self, triples):
        self.triples = triples
        self.authors = {
            name: i for i, name in enumerate(sorted({triple[0] for triple in triples}))
        }
        self.communities = {
            name: i for i, name in enumerate(sorted({triple[1] for triple in triples}))
        }
        self.counts = np.zeros((len(self.authors), len(self.communities)))
        self.own = defaultdict(set)
        for author, community, n in triples:
            self.counts[self.authors[author], self.communities[community]] = n
            self.own[author].add(community)
        membership = (self.counts > 0).astype(float)
        self.cosine = (
            membership.T
            @ membership
            / np.sqrt(np.outer(membership.sum(0), membership.sum(0)))
        )

    def loss(self, predictions):
        return ((1 + 0.01 * self.counts) * ((self.counts > 0) - predictions) ** 2).sum()

    def lift(self, recommendations, favourites_by_user):
        """Validate each user's ``(user, place, community, score)`` rows and return the lift of the top five.

        Lift is the mean audience cosine similarity between each user's top five recommendations and their
        favourites, divided by the same mean over all candidate communities.
        """
        recommendations_by_user = defaultdict(list)
        for user, *entry in sorted(recommendations):
            recommendations_by_user[user].append(entry)
        assert set(recommendations_by_user) == {
            user
            for user, names in favourites_by_user.items()
            if 0 < len(names) < len(self.communities)
        }
        top_affinities, candidate_affinities = [], []
        for user, entries in recommendations_by_user.items():
            candidate_communities = self.communities.keys() - favourites_by_user[user]
            assert [entry[0] for entry in entries] == list(
                range(1, min(30, len(candidate_communities)) + 1)
            )
            assert entries == sorted(entries, key=lambda entry: (-entry[2], entry[1]))
            assert len({entry[1] for entry in entries} & candidate_communities) == len(
                entries
            )
            affinity = self.cosine[
                [self.communities[name] for name in favourites_by_user[user]]
            ].sum(0)
            top_affinities += [
                affinity[self.communities[entry[1]]] for entry in entries[:5]
            ]
            candidate_affinities += [
                affinity[self.communities[name]] for name in candidate_communities
            ]
        return np.mean(top_affinities) / np.mean(candidate_affinities)


@pytest.fixture(scope="module")
def known(duck):
    return InteractionMatrix(duck.sql(recommend.INTERACTION_COUNTS_SQL).fetchall())


def test_als_factors_have_lower_loss_than_popularity_baseline(spark, data_dir, known):
    factors = rows(recommend.als_factors(spark, data_dir))
    assert len(factors) == len(known.authors) + len(known.communities)
    vectors = {row[:2]: row[2] for row in factors}
    author_factors = np.array([vectors["author", name] for name in known.authors])
    community_factors = np.array(
        [vectors["community", name] for name in known.communities]
    )
    assert author_factors.shape[1] == community_factors.shape[1] == 10
    assert known.loss(author_factors @ community_factors.T) < 0.8 * known.loss(
        (known.counts > 0).mean(0)
    )


def test_observed_interactions_score_well_above_average(spark, data_dir, known):
    scored_pairs = rows(recommend.als_score_pairs(spark, data_dir))
    assert sorted(row[:3] for row in scored_pairs) == sorted(known.triples)
    assert [row[5] for row in scored_pairs] == pytest.approx(
        [np.dot(row[3], row[4]) for row in scored_pairs], abs=1e-6
    )
    author_factors, community_factors = (
        {row[i]: row[i + 3] for row in scored_pairs} for i in (0, 1)
    )
    global_mean_score = np.mean(list(author_factors.values()), 0) @ np.mean(
        list(community_factors.values()), 0
    )
    assert np.mean([row[5] for row in scored_pairs]) >= 3 * global_mean_score > 0


def test_recommendation_lift_for_single_visitor(spark, data_dir, known):
    community_totals = known.counts.sum(0)
    favourites = sorted(
        known.communities,
        key=lambda name: (-community_totals[known.communities[name]], name),
    )[:3]
    recommendations = [
        ("visitor", *row)
        for row in rows(recommend.recommend_communities(spark, data_dir))
    ]
    assert known.lift(recommendations, {"visitor": set(favourites)}) >= 1.5


@pytest.mark.parametrize(
    "query", [recommend.recommend_batch, streams.stream_recommendations]
)
def test_recommendation_lift_for_requests(spark, data_dir, duck, known, query):
    requests = duck.sql(
        "SELECT request_id, coalesce(favourites, []) FROM recommend_requests"
    ).fetchall()
    favourites_by_request = {
        request_id: set(names) & known.communities.keys()
        for request_id, names in requests
    }
    assert known.lift(rows(query(spark, data_dir)), favourites_by_request) >= 3


def test_recommendation_lift_for_all_authors(spark, data_dir, known):
    assert (
        known.lift(rows(recommend.recommend_all_authors(spark, data_dir)), known.own)
        >= 3
    )


def test_holdout_hit_rate_beats_popularity_baseline(spark, data_dir, duck, known):
    interactions = duck.sql(
        "SELECT author, subreddit FROM forum_comments ORDER BY retrieved_on, id"
    ).fetchall()
    holdout = {
        author: community
        for author, community in interactions
        if community in known.own.get(author, ()) and len(known.own[author]) >= 3
    }
    audience_sizes = defaultdict(int)
    for author, community, _ in known.triples:
        if holdout.get(author) != community:
            audience_sizes[community] += 1
    popularity_ranking = sorted(
        audience_sizes, key=lambda name: (-audience_sizes[name], name)
    )
    expected = [
        (
            author,
            name,
            name
            in [
                c for c in popularity_ranking if c == name or c not in known.own[author]
            ][:30],
        )
        for author, name in holdout.items()
    ]

    actual = rows(recommend.recommender_holdout(spark, data_dir))
    assert sorted(
        (author, name, baseline_hit) for author, name, _, baseline_hit in actual
    ) == sorted(expected)
    if len(actual) >= 500:
        assert sum(row[2] for row in actual) >= 1.25 * sum(row[3] for row in actual)
