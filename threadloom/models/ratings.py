"""Integer-indexed rating matrix used to train a factor model.

A user is either an author or a visitor's request. ``user_kind`` is part of the user key, so a
request never collides with an author of the same name.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error

from threadloom.operators.interactions import known_favourites
from threadloom.operators.ranking import with_row_number
from threadloom.sources.scratch import materialize

USER_KEY = ["user_kind", "user_name"]
AUTHOR_KIND = "author"
REQUEST_KIND = "request"

# Rating assigned to a favourite community, as an equivalent number of comments.
FAVOURITE_WEIGHT = 100


@dataclass(frozen=True)
class RatingMatrix:
    """Ratings with both names and ids, plus the id-to-name lookup tables for users and items."""

    ratings: DataFrame
    users: DataFrame
    items: DataFrame


def author_to_user_key(df: DataFrame) -> DataFrame:
    """Replace the ``author`` column with the user key columns."""
    return df.select(
        lit(AUTHOR_KIND).alias("user_kind"), col("author").alias("user_name"), "*"
    ).drop("author")


def build_request_ratings(requests: DataFrame, communities: DataFrame) -> DataFrame:
    """Return one rating per request and distinct favourite found in ``communities``."""
    return known_favourites(requests, communities).select(
        lit(REQUEST_KIND).alias("user_kind"),
        col("request_id").cast("string").alias("user_name"),
        "subreddit",
        lit(FAVOURITE_WEIGHT).cast("float").alias("rating"),
    )


def build_rating_matrix(
    interactions: DataFrame, requests: DataFrame | None = None
) -> RatingMatrix:
    """Encode interactions and optional request favourites. Ids are sequential in name order, so they never collide."""
    rating = col("n_comments").cast("float").alias("rating")
    ratings = author_to_user_key(materialize(interactions)).select(
        *USER_KEY, "subreddit", rating
    )
    items = _build_id_mapping(ratings, ["subreddit"], "item_id")
    if requests is not None:
        ratings = ratings.unionByName(build_request_ratings(requests, items))
    users = _build_id_mapping(ratings, USER_KEY, "user_id")
    encoded = ratings.join(items, "subreddit").join(users, USER_KEY)
    return RatingMatrix(
        encoded.select(*USER_KEY, "subreddit", "user_id", "item_id", "rating"),
        users,
        items,
    )


def _build_id_mapping(
    ratings: DataFrame, key_columns: list[str], id_column: str
) -> DataFrame:
    mapping = with_row_number(
        ratings.select(*key_columns).distinct(), key_columns, id_column
    )
    overflow_error = raise_error(
        lit(f"more entries than a 32-bit {id_column} can number")
    )
    return mapping.withColumn(
        id_column, coalesce(col(id_column).try_cast("int"), overflow_error)
    )
