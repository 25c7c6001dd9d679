"""Community recommendations for visitors and authors, with holdout evaluation.

A request is a row with a ``request_id`` and an array of ``favourites``. Duplicate and unknown names
are ignored, and a request without a known favourite gets no recommendations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    struct,
)

from threadloom.functions.numbers import zero_if_null
from threadloom.models.best_items import recommend_top_k_items
from threadloom.models.factors import FactorModel
from threadloom.models.least_squares import AlsSettings
from threadloom.models.ratings import (
    AUTHOR_KIND,
    REQUEST_KIND,
    USER_KEY,
    author_to_user_key,
    build_rating_matrix,
    build_request_ratings,
)
from threadloom.operators.interactions import interaction_counts
from threadloom.operators.partitioning import join_skewed
from threadloom.operators.ranking import with_row_number
from threadloom.sources.scratch import materialize

TOP_COMMUNITIES = 30
_RECOMMENDATION_COLUMNS = ("place", "subreddit", "score")


def create_single_request(spark: SparkSession, favourites: Sequence[str]) -> DataFrame:
    """Create a single-row requests DataFrame for one visitor."""
    names = lit(list(favourites)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(
        col("id").alias("request_id"), names.alias("favourites")
    )


def fit_and_recommend(
    interactions: DataFrame,
    requests: DataFrame,
    k: int = TOP_COMMUNITIES,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Fit one model with each request as a separate user, and return recommendations for all requests."""
    model = FactorModel.fit(build_rating_matrix(interactions, requests), settings)
    request_users = model.users.where(col("user_kind") == REQUEST_KIND)
    return _format_recommendations(
        recommend_top_k_items(
            request_users, model.items, build_request_ratings(requests, model.items), k
        )
    )


def recommend_for_requests(
    model: FactorModel, requests: DataFrame, k: int = TOP_COMMUNITIES
) -> DataFrame:
    """Recommend communities by folding requests into a trained model. Takes seconds and leaves the model unchanged."""
    ratings = build_request_ratings(requests, model.items)
    return _format_recommendations(
        recommend_top_k_items(
            materialize(model.fold_in(ratings)), model.items, ratings, k
        )
    )


def recommend_to_authors(
    model: FactorModel, interactions: DataFrame, k: int = TOP_COMMUNITIES
) -> DataFrame:
    """For each author in ``interactions``, return the top ``k`` communities they have not commented in."""
    seen = author_to_user_key(interactions)
    authors = model.users.where(col("user_kind") == AUTHOR_KIND).join(
        seen, USER_KEY, "left_semi"
    )
    return recommend_top_k_items(authors, model.items, seen, k).select(
        col("user_name").alias("author"), *_RECOMMENDATION_COLUMNS
    )


def holdout_split(
    comments: DataFrame, threshold: float | None = None, min_communities: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return ``(training, holdout)``, holding out the latest community of authors with at least ``min_communities``."""
    interactions = materialize(
        interaction_counts(
            comments, threshold, latest=F.max(struct("retrieved_on", "id"))
        )
    )
    latest = interactions.groupBy("author").agg(
        max_by("subreddit", "latest").alias("subreddit"), count("*").alias("n")
    )
    holdout = materialize(latest.where(col("n") >= min_communities).drop("n"))
    return (
        materialize(
            interactions.drop("latest").join(
                holdout, ["author", "subreddit"], "left_anti"
            )
        ),
        holdout,
    )


def evaluate_holdout(
    training: DataFrame,
    holdout: DataFrame,
    k: int = TOP_COMMUNITIES,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Flag whether each held-out community is in the author's top ``k``, for the model and a popularity baseline."""
    join_keys = ["author", "subreddit"]
    author_history = training.join(holdout.select("author"), "author", "left_semi")
    model = FactorModel.fit(build_rating_matrix(training), settings)
    recommendations = recommend_to_authors(model, author_history, k).select(
        *join_keys, "place"
    )

    # A held-out community's baseline rank is its overall rank minus the author's seen communities ranked above it.
    popularity_ranks = with_row_number(
        training.groupBy("subreddit").count(), [desc("count"), "subreddit"], "overall"
    ).drop("count")
    holdout_ranks = holdout.join(popularity_ranks, "subreddit", "left")
    history_ranks = author_history.join(popularity_ranks, "subreddit").select(
        "author", col("overall").alias("own_overall")
    )
    rank_offsets = (
        join_skewed(history_ranks, holdout_ranks, ["author"])
        .groupBy("author")
        .agg(count_if(col("own_overall") < col("overall")).alias("n_ahead"))
    )
    return (
        holdout_ranks.join(rank_offsets, "author", "left")
        .join(recommendations, join_keys, "left")
        .select(
            *join_keys,
            col("place").isNotNull().alias("model_hit"),
            coalesce(col("overall") - zero_if_null("n_ahead") <= k, lit(False)).alias(
                "popularity_hit"
            ),
        )
    )


def _format_recommendations(recommendations: DataFrame) -> DataFrame:
    return recommendations.select(
        col("user_name").cast("bigint").alias("request_id"), *_RECOMMENDATION_COLUMNS
    )
