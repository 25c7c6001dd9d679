"""Joins and diffs for vertex sets and edge sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

OTHER_COLUMN = "other"
MATCHED_COLUMN = "matched"


def join_vertex_sets(
    vertices: DataFrame, other: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``id``, adding the other set's row as the struct ``other`` and the flag ``matched``."""
    return _join_element_sets(vertices, other, ["id"], how)


def join_edge_sets(edges: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``(src, dst)``, adding the other set's row as the struct ``other`` and the flag ``matched``.

    Parallel edges cause join fan-out; merge them first with ``Graph.group_edges``.
    """
    return _join_element_sets(edges, other, ["src", "dst"], how)


def diff_vertex_sets(vertices: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows of ``other`` whose id is in both sets but whose attributes differ, using null-safe equality."""
    other_struct = struct(
        *(col(OTHER_COLUMN)[name].alias(name) for name in vertices.columns)
    )
    joined = join_vertex_sets(vertices, other)
    return joined.where(~struct(*vertices.columns).eqNullSafe(other_struct)).select(
        f"{OTHER_COLUMN}.*"
    )


def _join_element_sets(
    df: DataFrame, other: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    other_structs = other.select(*join_keys, struct("*").alias(OTHER_COLUMN))
    return df.join(other_structs, join_keys, how).withColumn(
        MATCHED_COLUMN, col(OTHER_COLUMN).isNotNull()
    )
