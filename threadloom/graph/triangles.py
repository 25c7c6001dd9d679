"""Triangle enumeration and counting, ignoring edge direction, self-loops and parallel edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from threadloom.graph.property_graph import Graph, edge_endpoints
from threadloom.sources.scratch import materialize


def undirected_links(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per pair of distinct adjacent vertices, with ``src < dst``.

    ``mutual`` is true if the pair has edges in both directions.
    """
    is_ascending = col("src") < col("dst")
    return (
        edges.where(col("src") != col("dst"))
        .groupBy(
            *by, least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        .agg((bool_or(is_ascending) & bool_or(~is_ascending)).alias("mutual"))
    )


def link_degrees(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the undirected ``degree`` of each vertex that has at least one link."""
    return edge_endpoints(links, by).groupBy(*by, "id").agg(count("*").alias("degree"))


def list_triangles(
    links: DataFrame, degrees: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """List each triangle once, as a link ``(src, dst)`` and the array of ``apexes`` that form a triangle with it.

    Each link is oriented towards its higher-degree endpoint. This caps every out-degree at
    ``sqrt(2 * n_links)``, however skewed the graph is, which bounds every adjacency list built here.
    A link's apexes are the intersection of the adjacency lists of its two endpoints.
    """
    for endpoint in ("src", "dst"):
        degree_ranks = degrees.select(
            *by,
            col("id").alias(endpoint),
            struct("degree", "id").alias(f"{endpoint}_rank"),
        )
        links = links.join(degree_ranks, [endpoint, *by])
    low_rank_id = least("src_rank", "dst_rank")["id"]
    high_rank_id = greatest("src_rank", "dst_rank")["id"]
    src_neighbors = materialize(
        links.groupBy(*by, low_rank_id.alias("src")).agg(
            collect_list(high_rank_id).alias("ahead")
        )
    )

    dst_neighbors = src_neighbors.select(
        *by, col("src").alias("dst"), col("ahead").alias("beyond")
    )
    joined = src_neighbors.withColumn("dst", explode("ahead")).join(
        dst_neighbors, ["dst", *by]
    )
    return joined.select(
        *by, "src", "dst", array_intersect("ahead", "beyond").alias("apexes")
    )


def triangle_count(graph: Graph) -> DataFrame:
    """Return ``(id, n_triangles)`` for every vertex."""
    links = materialize(undirected_links(graph.edges).select("src", "dst"))
    triangles = list_triangles(links, materialize(link_degrees(links)))
    triangle_vertices = triangles.withColumn("apex", explode("apexes")).select(
        explode(array("src", "dst", "apex")).alias("id"), lit(1).alias("n")
    )
    all_vertices = (
        graph.vertices.select("id")
        .union(edge_endpoints(graph.edges))
        .withColumn("n", lit(0))
    )
    return (
        triangle_vertices.union(all_vertices)
        .groupBy("id")
        .agg(F.sum("n").alias("n_triangles"))
    )
