"""Edge-list text format: one ``src dst`` pair of integers per line, with ``#`` comments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract

_SKIPPED_LINE_PATTERN = r"\A[ \t]*+(?:#|\z)"
_EDGE_PATTERN = r"\A[ \t]*+(-?[0-9]++)[ \t]++(-?[0-9]++)(?:[ \t]|\z)"


def parse_edge_list(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``line_text`` and return the ``(src, dst, weight)`` edges, each of weight 1, and the rejected lines.

    Blank lines and comments are skipped. Fields after the second are ignored.
    """
    text = col("line_text")
    parsed_df = lines_df.where(~text.rlike(_SKIPPED_LINE_PATTERN)).withColumns(
        {
            "src": regexp_extract(text, _EDGE_PATTERN, 1).try_cast("bigint"),
            "dst": regexp_extract(text, _EDGE_PATTERN, 2).try_cast("bigint"),
        }
    )
    is_edge = col("src").isNotNull() & col("dst").isNotNull()
    edges_df = parsed_df.where(is_edge).select("src", "dst", lit(1).alias("weight"))
    return edges_df, parsed_df.where(~is_edge).select(*lines_df.columns)
