"""Adjacency lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from threadloom.graph.property_graph import VertexDefaults, Graph
from threadloom.operators.partitioning import join_skewed
from threadloom.operators.ranking import with_row_number

# The (vertex, neighbor) endpoint columns for each direction.
DIRECTIONS = {
    "out": [("src", "dst")],
    "in": [("dst", "src")],
    "either": [("src", "dst"), ("dst", "src")],
}
_ADJACENCY_KEY = ["id", "direction"]


def collect_neighbors(
    graph: Graph,
    directions: Sequence[str] = tuple(DIRECTIONS),
    defaults: VertexDefaults = None,
) -> DataFrame:
    """Collect a ``neighbors`` array for each vertex and direction, with one element per edge, sorted by id.

    Parallel edges are shuffled as one entry with a count and expanded at the end. Each list is still held
    in a single row, so use ``paginate_neighbors`` if a high-degree vertex's list may not fit in executor memory.
    """
    entries = _build_adjacency_entries(graph, directions, defaults).select(
        *_ADJACENCY_KEY, struct("neighbor", "n_edges").alias("entry")
    )
    vertex_directions = graph.vertex_ids().withColumn(
        "direction", explode(lit(list(directions)))
    )
    adjacency_lists = (
        entries.unionByName(vertex_directions, allowMissingColumns=True)
        .groupBy(*_ADJACENCY_KEY)
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )
    repeated_neighbors = transform(
        "entries",
        lambda entry: array_repeat(entry["neighbor"], entry["n_edges"].cast("int")),
    )
    return adjacency_lists.select(
        *_ADJACENCY_KEY, flatten(repeated_neighbors).alias("neighbors")
    )


def paginate_neighbors(
    graph: Graph,
    page_size: int,
    directions: Sequence[str] = tuple(DIRECTIONS),
    defaults: VertexDefaults = None,
) -> DataFrame:
    """Split each adjacency list into pages of ``page_size`` distinct ``(neighbor, n_edges)`` entries.

    Pages are numbered from 1 and ordered by neighbor id. A high-degree vertex's entries are spread
    across tasks, so no task has to hold its full list.
    """
    sort_columns = [*_ADJACENCY_KEY, col("neighbor.id")]
    entries = with_row_number(
        _build_adjacency_entries(graph, directions, defaults), sort_columns, "position"
    )
    start_positions = entries.groupBy(*_ADJACENCY_KEY).agg(
        F.min("position").alias("start")
    )
    page = floor((col("position") - col("start")) / page_size) + 1
    return (
        join_skewed(entries, start_positions, _ADJACENCY_KEY)
        .groupBy(*_ADJACENCY_KEY, page.alias("page"))
        .agg(sort_array(collect_list(struct("neighbor", "n_edges"))).alias("entries"))
    )


def _build_adjacency_entries(
    graph: Graph, directions: Sequence[str], defaults: VertexDefaults
) -> DataFrame:
    entry_structs = [
        struct(
            col(vertex_col).alias("id"),
            lit(direction).alias("direction"),
            col(neighbor_col).alias("far_id"),
        )
        for direction in directions
        for vertex_col, neighbor_col in DIRECTIONS[direction]
    ]
    entries = graph.edges.select(inline(array(*entry_structs)))
    edge_counts = entries.groupBy(*_ADJACENCY_KEY, "far_id").agg(
        count("*").alias("n_edges")
    )
    return graph.with_vertex(edge_counts, col("far_id"), "neighbor", defaults).drop(
        "far_id"
    )
