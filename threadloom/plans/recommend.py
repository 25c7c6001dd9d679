"""Query plans for community recommendations and similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from threadloom.jobs import recommend as jobs
from threadloom.models import ratings, recommender
from threadloom.models.factors import FactorModel
from threadloom.operators import audiences, interactions
from threadloom.plans import dataset
from threadloom.plans import shared_sql as sql
from threadloom.sources.scratch import materialize, allocate_scratch_path
from threadloom.sources.tables import read_table

_INTERACTIONS_SQL = """
popular AS (
    SELECT subreddit, count(*) AS n_comments FROM forum_comments WHERE subreddit <> '[deleted]'
    GROUP BY 1 HAVING count(*) > least(10000, (SELECT count(*) FROM forum_comments) / 1000)
),
interactions AS MATERIALIZED (
    SELECT author, subreddit, count(*) AS n_comments FROM forum_comments SEMI JOIN popular USING (subreddit)
    WHERE author <> '[deleted]' GROUP BY 1, 2
),
known AS (SELECT subreddit, count(*) AS n_authors FROM interactions GROUP BY 1)"""


def popular_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the communities that are large enough to be used as recommender input.

    A community's stored comment count must exceed 10,000 or 0.1% of the table, whichever is lower. Smaller
    communities provide too little signal. The names are also written as a text list.
    """
    return jobs.publish_communities(
        dataset.comments(spark, data_dir), allocate_scratch_path(spark, "communities")
    )


POPULAR_COMMUNITIES_SQL = f"WITH {_INTERACTIONS_SQL} SELECT * FROM popular"


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save comment counts per author and popular community, and read them back.

    The counts serve as implicit feedback, since there are no explicit ratings. They are stored as one tuple per
    text line so that the recommender can be retrained without reading the corpus. Deleted accounts are excluded.
    """
    return jobs.count_interactions(
        spark,
        dataset.comments_path(data_dir),
        allocate_scratch_path(spark, "interactions"),
    )


INTERACTION_COUNTS_SQL = f"WITH {_INTERACTIONS_SQL} SELECT * FROM interactions"


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the factor model's integer-indexed rating matrix from interactions and request favourites.

    An author's rating is their comment count in the community, and each known favourite in a request is rated
    100. ``user_id`` and ``item_id`` are collision-free, assigned in name order and returned alongside the names.
    """
    return ratings.build_rating_matrix(
        _load_interactions(spark, data_dir), _read_requests(spark, data_dir)
    ).ratings


RATING_MATRIX_SQL = f"""
WITH {_INTERACTIONS_SQL},
ratings AS (
    SELECT 'author' AS user_kind, author AS user_name, subreddit, n_comments AS rating FROM interactions
    UNION ALL SELECT DISTINCT 'request', request_id::VARCHAR, subreddit, 100
    FROM (SELECT request_id, unnest(favourites) AS subreddit FROM recommend_requests) JOIN known USING (subreddit)
)
SELECT user_kind, user_name, subreddit, dense_rank() OVER (ORDER BY user_kind, user_name)::INT AS user_id,
       dense_rank() OVER (ORDER BY subreddit)::INT AS item_id, rating::FLOAT AS rating
FROM ratings"""


def favourite_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's favourites against the known communities and count the remaining candidates.

    Use this to diagnose short or empty recommendation lists. Names are matched exactly, so misspelt or small
    communities appear in ``refused``. A request with an empty ``accepted`` list has no candidates.
    """
    return interactions.check_favourites(
        _read_requests(spark, data_dir), _load_interactions(spark, data_dir)
    )


FAVOURITE_CHECK_SQL = f"""
WITH {_INTERACTIONS_SQL},
lists AS (
    SELECT request_id, list_sort(list_distinct(coalesce(favourites, []))) AS names,
           (SELECT coalesce(list(subreddit), []) FROM known) AS known_names
    FROM recommend_requests
)
SELECT request_id, [x FOR x IN names IF list_contains(known_names, x)] AS accepted,
       [x FOR x IN names IF NOT list_contains(known_names, x)] AS refused,
       CASE WHEN len(accepted) = 0 THEN 0 ELSE len(known_names) - len(accepted) END AS n_candidates
FROM lists"""


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save ALS latent factors for authors and communities, and read them back.

    Each ``kind`` and ``name`` has ten ``factors``. The dot product of an author vector and a community vector
    predicts the author's preference for that community.
    """
    model = jobs.train_model(
        _load_interactions(spark, data_dir), allocate_scratch_path(spark, "factors")
    )
    item_factors = model.items.select(lit("community"), "subreddit", "factors")
    return (
        model.users.select("user_kind", "user_name", "factors")
        .union(item_factors)
        .toDF("kind", "name", "factors")
    )


def als_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an ALS model, then score each observed author-community pair.

    The result has one row per interaction, with both factor vectors and their dot product as ``score``. A low
    score indicates a community that is atypical for the author.
    """
    counts = materialize(_load_interactions(spark, data_dir))
    return jobs.train_model(
        counts, allocate_scratch_path(spark, "factors")
    ).score_pairs(counts)


def recommend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 30 other communities to a user whose favourites are the three most active.

    The interaction counts are saved, and the new user is added to the training data. ``score`` is the
    predicted preference.
    """
    counts_path = allocate_scratch_path(spark, "interactions")
    counts = materialize(
        jobs.count_interactions(spark, dataset.comments_path(data_dir), counts_path)
    )
    totals = counts.groupBy("subreddit").agg(F.sum("n_comments").alias("total"))
    favourites = [
        row.subreddit for row in totals.orderBy(desc("total"), "subreddit").take(3)
    ]
    return jobs.recommend(counts, favourites)


def recommend_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations for all requests with a single model fit.

    Training per request would repeat nearly all the work, so each request is added as a user in the same fit.
    Each gets the top 30 communities excluding its favourites, or no rows if none of its favourites is known.
    """
    return recommender.fit_and_recommend(
        _load_interactions(spark, data_dir), _read_requests(spark, data_dir)
    )


def recommend_all_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each author the top 30 communities they have not commented in.

    This precomputes recommendations for serving. Every candidate is scored, so the rankings are exact for
    the model.
    """
    counts = materialize(_load_interactions(spark, data_dir))
    return recommender.recommend_to_authors(
        FactorModel.fit(ratings.build_rating_matrix(counts)), counts
    )


def recommender_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model against a popularity baseline by holding out each author's latest community.

    The result has one row per author with at least three communities. ``model_hit`` and ``popularity_hit``
    indicate whether the held-out community is in each method's top 30. A useful model should have a clearly
    higher hit rate than the baseline.
    """
    return recommender.evaluate_holdout(
        *recommender.holdout_split(dataset.comments(spark, data_dir))
    )


def similar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar communities for each popular community, based on shared authors.

    ``n_shared`` counts the shared authors, and ``cosine`` normalises it by both audience sizes so that the
    largest communities do not dominate every list. The result is exact.
    """
    return audiences.similar_communities(_load_interactions(spark, data_dir))


SIMILAR_COMMUNITIES_SQL = f"""
WITH {_INTERACTIONS_SQL},
members AS (SELECT * FROM interactions JOIN known USING (subreddit)),
scored AS (
    SELECT a.subreddit, b.subreddit AS similar_subreddit, count(*) AS n_shared,
           count(*) / sqrt(any_value(a.n_authors * b.n_authors)) AS cosine
    FROM members a JOIN members b ON a.author = b.author AND a.subreddit <> b.subreddit GROUP BY 1, 2
)
SELECT subreddit,
       row_number() OVER (PARTITION BY subreddit ORDER BY {sql.sort_score('cosine')} DESC, similar_subreddit)::INT
           AS place,
       similar_subreddit, n_shared, cosine
FROM scored QUALIFY place <= 10"""


def approx_community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of communities with high audience overlap, including small communities.

    ``approx_overlap`` estimates the Jaccard similarity of the two author sets. The search targets pairs with
    at least 15% overlap, such as a community before and after a rename, and returns estimates of 10% or more.
    """
    return audiences.find_overlapping_communities(dataset.comments(spark, data_dir))


def _load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.interaction_counts(dataset.comments(spark, data_dir))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recommend_requests")
