"""Pregel-style bulk-synchronous vertex programs (Malewicz et al., 2010)."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from threadloom.graph.iteration import iterations
from threadloom.graph.placement import PartitionedEdges, placed
from threadloom.graph.property_graph import MESSAGE_COLUMN, Graph, send_messages
from threadloom.operators.partitioning import join_skewed
from threadloom.sources.scratch import write_snapshot

_ACTIVE_COLUMN = "_active"
_ENDPOINT_COLUMN = "_end"


def pregel(
    graph: Graph,
    *,
    initial_message: Column,
    vertex_program: Mapping[str, Column],
    combine: Callable[[Column], Column],
    to_src: Column | None = None,
    to_dst: Column | None = None,
    accept: Column | None = None,
    source_only: bool = False,
    max_supersteps: int = 10_000,
) -> Graph:
    """Run supersteps until no vertex row receives a message, and return the resulting graph.

    ``vertex_program`` maps attribute names to expressions over a vertex's columns and ``message``. It runs
    once on every vertex with ``initial_message``, then only on vertices that receive a message. ``to_src``
    and ``to_dst`` are expressions over a triplet; null sends no message. An edge is evaluated only if one
    of its endpoints is active, meaning it just received a message. ``combine`` is the aggregate that reduces
    a vertex's messages. A combined message that fails the ``accept`` condition is ignored.

    Set ``source_only`` if the expressions read no attribute of ``dst``. Edges are then evaluated only when
    their source is active, and are never reshuffled after being partitioned by source.
    """
    initial_vertices = graph.vertices.withColumn(
        MESSAGE_COLUMN, initial_message
    ).withColumns(dict(vertex_program))
    state = write_snapshot(
        initial_vertices.drop(MESSAGE_COLUMN).withColumn(_ACTIVE_COLUMN, lit(True)),
        active=count("*"),
    )
    edges_by_source = graph.edges.select(
        col("src").alias(_ENDPOINT_COLUMN), struct("*").alias("edge")
    )

    has_message = col(MESSAGE_COLUMN).isNotNull()
    if accept is not None:
        has_message &= coalesce(accept, lit(False))
    updates = {
        name: when(has_message, expr).otherwise(col(name))
        for name, expr in vertex_program.items()
    }
    with placed(
        edges_by_source,
        [_ENDPOINT_COLUMN],
        n_vertices=state.totals["active"],
        skewed_joins=not source_only,
    ) as edges:
        for _ in iterations(max_supersteps, "the vertex program"):
            messages = send_messages(
                _get_active_triplets(state.rows, edges, source_only), to_src, to_dst
            )
            combined_messages = messages.groupBy("id").agg(
                combine(col(MESSAGE_COLUMN)).alias(MESSAGE_COLUMN)
            )
            updated = state.rows.join(combined_messages, "id", "left").withColumns(
                {**updates, _ACTIVE_COLUMN: has_message}
            )
            previous, state = state, edges.store(
                updated.drop(MESSAGE_COLUMN), active=count_if(_ACTIVE_COLUMN)
            )
            previous.discard()
            if not state.totals["active"]:
                break
    return Graph(state.rows.drop(_ACTIVE_COLUMN), graph.edges)


def shortest_paths(graph: Graph, source: Any, cost: str = "weight") -> DataFrame:
    """Return ``(id, distance, hops)`` for the lowest-cost directed path from ``source`` to every vertex.

    Ties are broken by fewest hops. Both values are null for unreachable vertices. Edges with a null
    or negative ``cost`` are ignored.
    """
    cost_graph = Graph(
        graph.vertex_ids(), graph.edges.where(col(cost) >= 0)
    ).group_edges(cost=F.min(cost))
    distance_type = (
        cost_graph.edges.select(col("cost") + lit(0).cast("bigint")).schema[0].dataType
    )
    initial_path = struct(
        lit(0).cast(distance_type).alias("distance"), lit(0).alias("hops")
    )
    candidate_path = struct(
        (col("src.best.distance") + col("edge.cost"))
        .cast(distance_type)
        .alias("distance"),
        (col("src.best.hops") + 1).alias("hops"),
    )
    result = pregel(
        cost_graph,
        initial_message=when(col("id") == lit(source), initial_path),
        vertex_program={"best": col(MESSAGE_COLUMN)},
        to_dst=when(col("src.best").isNotNull(), candidate_path),
        combine=F.min,
        accept=col("best").isNull() | (col(MESSAGE_COLUMN) < col("best")),
        source_only=True,
    )
    return result.vertices.select("id", "best.distance", "best.hops")


def _get_active_triplets(
    vertices: DataFrame, edges: PartitionedEdges, source_only: bool
) -> DataFrame:
    """Return the triplets of the edges that may send messages in this superstep."""
    sources, targets = (
        vertices.select(col("id").alias(_ENDPOINT_COLUMN), struct("*").alias(endpoint))
        for endpoint in ("src", "dst")
    )
    if source_only:
        outgoing = edges.join(sources.where(col("src")[_ACTIVE_COLUMN]))
        return outgoing.withColumn("dst", struct(col("edge.dst").alias("id")))
    triplets = join_skewed(
        edges.join(sources).withColumn(_ENDPOINT_COLUMN, col("edge.dst")),
        targets,
        [_ENDPOINT_COLUMN],
    )
    return triplets.where(col("src")[_ACTIVE_COLUMN] | col("dst")[_ACTIVE_COLUMN])
