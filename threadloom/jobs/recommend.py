"""Data preparation, training and inference jobs for the community recommender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadloom.models import recommender
from threadloom.models.factors import FactorModel
from threadloom.models.least_squares import AlsSettings
from threadloom.models.ratings import build_rating_matrix
from threadloom.operators.interactions import interaction_counts, popular_communities
from threadloom.sources.tables import prepare_output_paths
from threadloom.sources.tuple_text import (
    read_interactions,
    write_interactions,
    write_names,
)


def publish_communities(
    comments: DataFrame,
    output_dir: str,
    threshold: float | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write the list of communities that the recommender accepts as favourites, and return their sizes."""
    prepare_output_paths(comments.sparkSession, output_dir, replace=replace)
    popular = popular_communities(comments, threshold)
    write_names(popular, "subreddit", output_dir)
    return popular


def count_interactions(
    spark: SparkSession,
    comments_path: str,
    interactions_path: str,
    threshold: float | None = None,
    replace: bool = False,
) -> DataFrame:
    """Save each author's comment count in each popular community, and read the saved counts back."""
    prepare_output_paths(spark, interactions_path, replace=replace)
    write_interactions(
        interaction_counts(spark.read.parquet(comments_path), threshold),
        interactions_path,
    )
    return read_interactions(spark, interactions_path)


def train_model(
    interactions: DataFrame,
    model_path: str,
    settings: AlsSettings = AlsSettings(),
    replace: bool = False,
) -> FactorModel:
    """Fit and save a factor model, and return it as loaded from ``model_path``."""
    prepare_output_paths(interactions.sparkSession, model_path, replace=replace)
    return FactorModel.fit(build_rating_matrix(interactions), settings, model_path)


def recommend(
    interactions: DataFrame,
    favourites: Sequence[str],
    k: int = recommender.TOP_COMMUNITIES,
) -> DataFrame:
    """Fit a model that includes one new user, and return their top ``k`` ``(place, subreddit, score)`` rows."""
    request = recommender.create_single_request(interactions.sparkSession, favourites)
    return recommender.fit_and_recommend(interactions, request, k).drop("request_id")
