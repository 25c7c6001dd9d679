"""Latent factors from implicit feedback, using alternating least squares (Hu, Koren and Volinsky, 2008).

Training uses MLlib regardless of data size. Each community is solved in a single task, which must hold the
factor vectors of all that community's authors: about 50 bytes each at rank 10.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from threadloom.functions.numbers import dot_product
from threadloom.models.least_squares import AlsSettings, gram_matrix, solve_factors
from threadloom.models.ratings import USER_KEY, RatingMatrix, author_to_user_key
from threadloom.sources import files
from threadloom.sources.scratch import allocate_scratch_path, write_snapshot
from threadloom.sources.tables import prepare_output_paths, write_table


@dataclass(frozen=True)
class FactorModel:
    """Latent ``factors`` for each user and ``subreddit``. Their dot product is the predicted preference."""

    users: DataFrame
    items: DataFrame
    settings: AlsSettings

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        settings: AlsSettings = AlsSettings(),
        path: str | None = None,
    ) -> FactorModel:
        """Train the model and save its factors, keyed by name, to a new directory (a scratch path by default)."""
        spark = matrix.ratings.sparkSession
        path = path or allocate_scratch_path(spark, "factors")
        prepare_output_paths(spark, path)
        ratings = write_snapshot(
            matrix.ratings.select("user_id", "item_id", "rating"), n=count("*")
        )
        user_factors, item_factors = _factorise(
            ratings.rows, ratings.totals["n"], settings
        )
        write_table(
            matrix.users.join(user_factors, "user_id").drop("user_id"), f"{path}/users"
        )
        write_table(
            matrix.items.join(item_factors, "item_id").drop("item_id"), f"{path}/items"
        )
        files.write_json(spark, f"{path}/settings.json", asdict(settings))
        ratings.discard()
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a saved model."""
        return cls(
            spark.read.schema(
                "user_kind string, user_name string, factors array<float>"
            ).parquet(f"{path}/users"),
            spark.read.schema("subreddit string, factors array<float>").parquet(
                f"{path}/items"
            ),
            AlsSettings(**files.read_json(spark, f"{path}/settings.json")),
        )

    def score_pairs(self, pairs: DataFrame) -> DataFrame:
        """Add both factor vectors and the predicted ``score`` to ``(author, subreddit)`` rows.

        Rows whose author or subreddit is not in the model are dropped.
        """
        pairs_with_factors = (
            author_to_user_key(pairs)
            .join(self.users.withColumnRenamed("factors", "author_factors"), USER_KEY)
            .join(
                self.items.withColumnRenamed("factors", "community_factors"),
                "subreddit",
            )
            .withColumnRenamed("user_name", "author")
        )
        score = dot_product("author_factors", "community_factors", self.settings.rank)
        return pairs_with_factors.select(
            *pairs.columns, "author_factors", "community_factors", score.alias("score")
        )

    def fold_in(self, ratings: DataFrame) -> DataFrame:
        """Compute factors for new users from their ratings with one least-squares step, holding item factors fixed."""
        return solve_factors(
            ratings.join(self.items, "subreddit"),
            USER_KEY,
            self._item_gram,
            self.settings,
        )

    @cached_property
    def _item_gram(self) -> np.ndarray:
        return gram_matrix(self.items, self.settings.rank)


def _factorise(
    ratings: DataFrame, n_ratings: int, settings: AlsSettings
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return factors by ``user_id`` and by ``item_id``. MLlib uses the session's checkpoint directory."""
    if not n_ratings:
        null_factors = lit(None).cast("array<float>").alias("factors")
        return ratings.select("user_id", null_factors), ratings.select(
            "item_id", null_factors
        )
    # Every user block exchanges factors with every item block, so scale the block count by the square root.
    n_blocks = math.ceil(math.sqrt(n_ratings / 50_000))
    als_model = ALS(
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        implicitPrefs=True,
        rank=settings.rank,
        maxIter=settings.iterations,
        alpha=settings.alpha,
        regParam=settings.regularisation,
        seed=settings.seed,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
    ).fit(ratings)
    return als_model.userFactors.toDF("user_id", "factors"), als_model.itemFactors.toDF(
        "item_id", "factors"
    )
