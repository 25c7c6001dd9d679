"""Encode vertex ids as 64-bit codes for connected components, and map the results back to ids.

Codes come from ``xxhash64`` of a single 64-bit number. On such input the hash is a permutation, so
there are no collisions. It also randomises the vertex order, which keeps the number of iterations
small on long paths and cycles, regardless of how their ids are ordered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, xxhash64
from pyspark.sql.types import IntegralType

from threadloom.graph.property_graph import edge_endpoints
from threadloom.operators.partitioning import join_skewed
from threadloom.sources.scratch import materialize


def encode(
    edges: DataFrame, group_cols: Sequence[str], vertices: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the ``(*group_cols, id, code)`` vertex mapping and the encoded ``(src, dst)`` edges."""
    ids = edge_endpoints(edges, group_cols)
    ids = (
        ids if vertices is None else ids.union(vertices.select(*group_cols, "id"))
    ).distinct()
    if not group_cols and isinstance(ids.schema["id"].dataType, IntegralType):
        hashes = {
            name: xxhash64(col(name).cast("bigint")) for name in ("id", "src", "dst")
        }
        return ids.withColumn("code", hashes["id"]), edges.select(
            hashes["src"].alias("src"), hashes["dst"].alias("dst")
        )

    codes = materialize(ids.withColumn("code", xxhash64(monotonically_increasing_id())))
    encoded_edges = remap_endpoints(edges, codes, "id", "code", group_cols)
    if group_cols:
        # Rebalance so that a small graph's edges land in one file. A large graph is still split across many.
        encoded_edges = encoded_edges.hint("rebalance", *group_cols)
    return codes, materialize(encoded_edges.select("src", "dst"))


def remap_endpoints(
    edges: DataFrame,
    mapping: DataFrame,
    old_col: str,
    new_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Map both endpoints of every edge from ``old_col`` to ``new_col`` of the ``mapping`` table."""
    for endpoint in ("src", "dst"):
        lookup = mapping.select(
            *group_cols,
            col(old_col).alias(endpoint),
            col(new_col).alias(f"new_{endpoint}"),
        )
        edges = edges.join(lookup, [endpoint, *group_cols])
    return edges.select(
        *group_cols, col("new_src").alias("src"), col("new_dst").alias("dst")
    )


def label_components(
    codes: DataFrame, assignments: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``(*group_cols, id, component, component_size)`` for every vertex in ``codes``.

    ``assignments`` has a ``code`` column; its other columns form the component key. Each component is labelled
    with its minimum vertex id. An unassigned vertex becomes a singleton component.
    """
    key_cols = [name for name in assignments.columns if name != "code"]
    vertices = materialize(codes.join(assignments, "code", "left").drop("code"))
    is_assigned = col(key_cols[0]).isNotNull()
    assigned = vertices.where(is_assigned)
    components = assigned.groupBy(*key_cols).agg(
        F.min("id").alias("component"), count("*").alias("component_size")
    )
    labelled = join_skewed(assigned, components, key_cols).select(
        *group_cols, "id", "component", "component_size"
    )
    return labelled.union(
        vertices.where(~is_assigned).select(*group_cols, "id", "id", lit(1))
    )
