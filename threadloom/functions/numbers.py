"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, lit, when

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def score_sort_key(column: str) -> Column:
    """Round a score to integer millionths so that floating-point noise does not affect sort order.

    The low-order bits of distributed sums vary between runs. The offset is slightly above 0.5
    because many scores are short decimals that would otherwise fall exactly on a rounding boundary.
    """
    return floor(col(column) * 1_000_000 + 0.5001)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double. Return null for other input, including ``NaN`` and ``Infinity``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def dot_product(left: str, right: str, size: int) -> Column:
    """Compute the dot product of two fixed-size arrays, unrolled so that it supports codegen."""
    return sum(col(left)[i].cast("double") * col(right)[i] for i in range(size))
