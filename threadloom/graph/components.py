"""Weakly connected components, by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each vertex is merged into a connected vertex that precedes it in a random order, so the graph shrinks
geometrically. Before the shuffle, each task pre-aggregates its local edges into one candidate label
per vertex. This reduces the number of iterations, especially the long tail of small ones.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    xxhash64,
)

from threadloom.graph.iteration import iterations
from threadloom.graph.vertex_codes import encode, label_components, remap_endpoints
from threadloom.sources.scratch import Snapshot, materialize, write_snapshot

# Maximum number of edges a task processes at once, which bounds its memory use.
EDGES_PER_CHUNK = 1_000_000

# Extra label lookups per iteration. These vertex-only joins save iterations that would scan every edge.
_EXTRA_STEPS = 2


def connected_components(
    edges: DataFrame,
    *,
    by: Sequence[str] = (),
    vertices: DataFrame | None = None,
    max_iterations: int = 200,
) -> DataFrame:
    """Return ``(*by, id, component, component_size)`` for every vertex, ignoring edge direction.

    ``component`` is the minimum vertex id in the component. The ``by`` columns split the edges into
    separate graphs, and ``vertices`` adds isolated vertices. ``edges`` is read more than once, so it
    should be materialized or cheap to recompute.
    """
    codes, remaining_edges = encode(edges, by, vertices)
    merges, snapshots = [], []
    for _ in iterations(max_iterations, "connected components"):
        labels = _compute_min_labels(remaining_edges)
        # If no vertex has conflicting candidate labels, both endpoints of every edge share a label.
        if not labels.totals["disputed"]:
            merges.append(labels.rows.drop("disputed"))
            break
        merges.append(materialize(_resolve_merge_targets(labels.rows.drop("disputed"))))
        contracted = write_snapshot(
            _to_undirected_edges(
                remap_endpoints(remaining_edges, merges[-1], "code", "merged")
            )
        )
        remaining_edges = contracted.rows
        snapshots += [labels, contracted]
    for snapshot in snapshots:
        snapshot.discard()
    return label_components(codes, _compose_merges(merges), by)


def _compute_min_labels(edges: DataFrame) -> Snapshot:
    """Compute the minimum candidate label for each ``code`` and flag codes with conflicting candidates."""
    candidates = edges.mapInArrow(
        partial(_label_local_components, chunk_size=EDGES_PER_CHUNK),
        "code bigint, offer bigint",
    )
    min_labels = candidates.groupBy("code").agg(
        F.min("offer").alias("merged"),
        (F.min("offer") != F.max("offer")).alias("disputed"),
    )
    return write_snapshot(min_labels, disputed=count_if("disputed"))


def _resolve_merge_targets(min_labels: DataFrame) -> DataFrame:
    """Follow each vertex's label for a few hops, then hash the target to get a new random order."""
    targets = min_labels
    for _ in range(_EXTRA_STEPS):
        joined = targets.join(min_labels.toDF("merged", "next"), "merged")
        targets = joined.select("code", col("next").alias("merged"))
    return targets.withColumn("merged", xxhash64("merged"))


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("src") != col("dst"))
    return non_loop_edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).distinct()


def _compose_merges(merges: Sequence[DataFrame]) -> DataFrame:
    """Map each original ``code`` to the ``leader`` vertex its component contracted to, and the ``level`` of that merge.

    The merges are composed in reverse order, starting from the last and smallest.
    """
    *earlier_merges, last_merge = merges
    components = last_merge.select(
        "code", col("merged").alias("leader"), lit(len(earlier_merges)).alias("level")
    )
    for level, merge in reversed(list(enumerate(earlier_merges))):
        components = merge.join(
            components.withColumnRenamed("code", "merged"), "merged", "left"
        ).select(
            "code",
            coalesce("leader", "merged").alias("leader"),
            coalesce("level", lit(level)).alias("level"),
        )
    return components


def _label_local_components(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Label each vertex with the minimum code it is connected to within a chunk of edges."""
    for chunk in _iter_chunks(batches, chunk_size):
        codes, endpoint_indices = np.unique(
            np.concatenate([chunk["src"], chunk["dst"]]), return_inverse=True
        )
        roots = min_connected_ids(*np.split(endpoint_indices, 2), len(codes))
        yield pa.record_batch({"code": codes, "offer": codes[roots]})


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``size`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while buffer.num_rows >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def min_connected_ids(src: np.ndarray, dst: np.ndarray, n_vertices: int) -> np.ndarray:
    """Return the minimum id in each vertex's connected component, for vertices numbered from 0."""
    parents = np.arange(n_vertices)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged_mask = parents[src] != parents[dst]
        src = parents[src[unmerged_mask]]
        dst = parents[dst[unmerged_mask]]
    return parents
