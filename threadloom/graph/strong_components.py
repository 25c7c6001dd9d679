"""Strongly connected components, using forward-backward label propagation from many vertices at once."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, stack, when

from threadloom.graph.iteration import iterations
from threadloom.graph.placement import PartitionedEdges, placed
from threadloom.graph.vertex_codes import encode, label_components
from threadloom.operators.partitioning import join_skewed
from threadloom.sources.scratch import Snapshot, materialize, write_snapshot

_JOB_NAME = "strongly connected components"

# Each vertex appears in the search twice: once for the forward direction and once for the backward.
_SEARCH_KEY = ["code", "forward"]


def strongly_connected_components(
    edges: DataFrame,
    *,
    by: Sequence[str] = (),
    vertices: DataFrame | None = None,
    max_iterations: int = 10_000,
) -> DataFrame:
    """Return ``(*by, id, component, component_size)`` for every vertex, grouping mutually reachable vertices.

    ``component`` is the minimum vertex id in the component. The ``by`` columns split the edges into
    separate graphs, and ``vertices`` adds isolated vertices.

    Each vertex gets two labels: the minimum code that reaches it and the minimum code it reaches. If they
    are equal, it belongs to that code's component. Members of a component share both labels, so edges between
    vertices with different labels are dropped, and the search repeats on all remaining subgraphs at once.
    """
    codes, encoded_edges = encode(edges, by, vertices)
    remaining_edges = _trim_sources_and_sinks(
        encoded_edges.where(col("src") != col("dst")).distinct()
    )
    assignments = [codes.select("code", col("code").alias("leader")).limit(0)]
    for _ in iterations(max_iterations, _JOB_NAME):
        if not remaining_edges.totals["n"]:
            break
        min_reachable = _find_min_reachable_codes(remaining_edges.rows, max_iterations)
        is_resolved = col("upstream") == col("downstream")
        assignments.append(
            min_reachable.where(is_resolved).select(
                "code", col("upstream").alias("leader")
            )
        )

        unresolved = min_reachable.where(~is_resolved)
        same_label_edges = remaining_edges.rows.join(
            unresolved.withColumnRenamed("code", "src"), "src"
        ).join(
            unresolved.withColumnRenamed("code", "dst"),
            ["dst", "upstream", "downstream"],
            "left_semi",
        )
        previous = remaining_edges
        remaining_edges = _trim_sources_and_sinks(same_label_edges.select("src", "dst"))
        previous.discard()
    return label_components(codes, reduce(DataFrame.union, assignments), by)


def _trim_sources_and_sinks(edges: DataFrame) -> Snapshot:
    """Drop the edges of vertices with zero in-degree or out-degree, since they cannot be on a cycle."""
    snapshot = write_snapshot(edges, n=count("*"))
    if not snapshot.totals["n"]:
        return snapshot
    remaining_edges = snapshot.rows
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        remaining_edges = join_skewed(
            remaining_edges,
            snapshot.rows.select(col(opposite).alias(endpoint)).distinct(),
            [endpoint],
            "left_semi",
        )
    trimmed = write_snapshot(remaining_edges.select("src", "dst"), n=count("*"))
    snapshot.discard()
    return trimmed


def _find_min_reachable_codes(edges: DataFrame, max_iterations: int) -> DataFrame:
    """For each ``code``, find the minimum code that reaches it (``upstream``) and that it reaches (``downstream``)."""
    both_directions = stack(
        lit(2), "src", lit(True), "dst", "dst", lit(False), "src"
    ).alias(*_SEARCH_KEY, "listener")
    with placed(
        edges.select(both_directions), _SEARCH_KEY, skewed_joins=True
    ) as search_edges:
        self_labels = search_edges.rows.select(*_SEARCH_KEY, col("code").alias("label"))
        neighbor_labels = search_edges.rows.select(
            "listener", "forward", least("code", "listener")
        )
        initial_labels = (
            self_labels.union(neighbor_labels)
            .groupBy(*_SEARCH_KEY)
            .agg(F.min("label").alias("label"))
        )
        labels = search_edges.store(initial_labels.withColumn("changed", lit(True)))
        for _ in iterations(max_iterations, _JOB_NAME):
            previous, labels = labels, search_edges.store(
                _propagate_min_labels(labels.rows, search_edges),
                changed=count_if("changed"),
            )
            previous.discard()
            if not labels.totals["changed"]:
                break
    min_reachable = materialize(
        labels.rows.groupBy("code").agg(
            F.min(when(col("forward"), col("label"))).alias("upstream"),
            F.min(when(~col("forward"), col("label"))).alias("downstream"),
        )
    )
    labels.discard()
    return min_reachable


def _propagate_min_labels(
    labels: DataFrame, search_edges: PartitionedEdges
) -> DataFrame:
    """Run one propagation step, keeping the minimum of each vertex's current ``label`` and those it receives.

    A vertex receives labels from neighbors whose label just ``changed``. It also receives the label of the
    vertex its own label points to (pointer jumping), which lets a label advance several hops in one step.
    """
    shortcuts = labels.select(
        col("label").alias("code"), "forward", col("code").alias("listener")
    )
    messages = search_edges.join(labels.where("changed")).unionByName(
        shortcuts.join(labels, _SEARCH_KEY)
    )
    current_labels = labels.select(*_SEARCH_KEY, "label", col("label").alias("before"))
    return (
        current_labels.union(messages.select("listener", "forward", "label", lit(None)))
        .groupBy(*_SEARCH_KEY)
        .agg(
            F.min("label").alias("label"),
            (F.min("label") < F.min("before")).alias("changed"),
        )
    )
