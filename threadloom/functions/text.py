"""Shared tokeniser for search, trends and sentiment."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract_all

# Matches runs of letters and digits joined by single apostrophes. Possessive quantifiers let
# the JVM match very long tokens iteratively instead of recursively.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:'[\p{L}\p{N}]++)*+"


def tokenize(column: Column | str) -> Column:
    """Split the full text into lowercase, unstemmed tokens, preserving order. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(column, lit(""))), lit(TOKEN_PATTERN), 0)
