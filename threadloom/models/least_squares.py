"""A single implicit-feedback alternating least squares (ALS) step, as a join and an aggregation.

Each vector's normal equations are sums over its ratings. These are partially aggregated before the shuffle,
so no task holds all the ratings of a user or community, however many there are.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, expr


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. A rating ``r`` is treated as a preference with confidence ``1 + alpha * r``."""

    rank: int = 10
    iterations: int = 10
    alpha: float = 0.01
    regularisation: float = 0.01
    seed: int = 5

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularisation <= 0:
            raise ValueError("rank, iterations and regularisation must be positive")


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the rank-by-rank Gram matrix of the ``factors`` column."""
    sums = vectors.agg(_weighted_outer_product_sums("1D", rank)).first()[0]
    return _expand_upper_triangles(np.array([[total or 0.0 for total in sums]]), rank)[
        0
    ]


def solve_factors(
    ratings_with_factors: DataFrame,
    key: Sequence[str],
    gram: np.ndarray,
    settings: AlsSettings,
) -> DataFrame:
    """Solve for the least-squares ``factors`` of each ``key``, holding the other side's factors fixed.

    ``ratings_with_factors`` pairs each ``rating`` with the fixed side's ``factors``, and ``gram`` is that side's
    ``gram_matrix``.
    """
    rank = settings.rank
    alpha = settings.alpha
    regularisation = settings.regularisation

    @arrow_udf("array<float>")
    def solve(n_ratings: pa.Array, products: pa.Array, targets: pa.Array) -> pa.Array:
        lhs = gram + alpha * _expand_upper_triangles(as_matrix(products), rank)
        # As in MLlib, scale each vector's regularisation by its number of ratings.
        lhs += regularisation * n_ratings.to_numpy()[:, None, None] * np.eye(rank)
        solutions = (
            np.linalg.solve(lhs, as_matrix(targets)[:, :, None])
            .astype(np.float32)
            .ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(solutions) + 1, rank, dtype=np.int32), solutions
        )

    targets = _array_of_sums(
        [f"(1 + {alpha}D * rating) * factors[{i}]" for i in range(rank)]
    )
    normal_equations = ratings_with_factors.groupBy(*key).agg(
        count("*").alias("n"),
        _weighted_outer_product_sums("double(rating)", rank).alias("products"),
        targets.alias("targets"),
    )
    return normal_equations.select(
        *key, solve("n", "products", "targets").alias("factors")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a float64 matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _weighted_outer_product_sums(weight: str, rank: int) -> Column:
    """Return the upper triangle of the weighted sum of each vector's outer product with itself."""
    return _array_of_sums(
        [
            f"{weight} * factors[{i}] * factors[{j}]"
            for i, j in zip(*np.triu_indices(rank))
        ]
    )


def _array_of_sums(terms: Sequence[str]) -> Column:
    return expr(f"array({', '.join(f'sum({term})' for term in terms)})")


def _expand_upper_triangles(triangles: np.ndarray, rank: int) -> np.ndarray:
    """Expand each row of upper-triangle values into a full symmetric matrix."""
    rows, columns = np.triu_indices(rank)
    matrices = np.empty((len(triangles), rank, rank))
    matrices[:, rows, columns] = matrices[:, columns, rows] = triangles
    return matrices
