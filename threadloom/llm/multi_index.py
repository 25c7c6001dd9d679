"""Approximate nearest neighbours by inner product, using an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised separately, so two small codebooks give a fine grid of cells. A query probes
cells nearest first until it reaches its candidate budget, and the candidates are reranked by exact score. The
budget is calibrated against brute force, so it is small for clustered vectors and large for uniform ones.

Cells are packed into shards of bounded size, and an oversized cell spans several shards. A query is routed only
to the shards of the cells it probes, and the queries for a hot shard are split across multiple tasks.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from threadloom.llm.batches import flatten_lists, iter_slices
from threadloom.llm.codebooks import Codebooks, fit_codebooks
from threadloom.llm.sampling import sample_by_hash
from threadloom.operators.ranking import first_per_key, top_per_group
from threadloom.sources.scratch import materialize
from threadloom.sources.tables import prepare_output_paths, write_table

# Approximate number of indexed vector components and of queries per task. Neither affects the result.
VALUES_PER_SHARD = 2**20
QUERIES_PER_TASK = 2048

_ENTRIES_PER_CELL = 16
_SCORES_AT_ONCE = 2**21
_NEIGHBOURS = "query_id bigint, id bigint, cell int, score double"
_CODEBOOKS = pa.schema(
    dict.fromkeys(("first", "second"), pa.list_(pa.list_(pa.float64())))
)


@dataclass(frozen=True)
class MultiIndex:
    """The ``codebooks``, the size of each cell, and the stored ``(id, vector, cell, serial)`` entries."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame


@dataclass(frozen=True)
class Calibration:
    """A per-query candidate ``budget`` and its ``recall`` measured against brute-force search."""

    budget: int
    recall: float


def build_index(
    vectors: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    max_training_rows: int = 16_384,
    max_centroids: int = 1024,
) -> MultiIndex:
    """Index all valid rows, fitting the codebooks on a hash-based sample of at most ``max_training_rows``.

    A row is invalid if its integer ``key`` is null, or if its vector is null, is zero, has a null or non-finite
    component, or is not of the most common length. Duplicate rows are indexed separately. Each half gets enough
    centroids for about 16 entries per cell, up to ``max_centroids``. One count per cell is collected to the driver.
    """
    valid_df = _filter_valid_vectors(vectors, key, vector)
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimensions, n_entries = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = valid_df.where(F.size("vector") == dimensions)
    sample = _collect_sample(valid_df, n_entries, max_training_rows)
    points = (
        _to_matrix(sample["vector"]) if sample.num_rows else np.zeros((1, dimensions))
    )
    codebooks = fit_codebooks(
        points, min(max_centroids, 1 + math.isqrt(n_entries // _ENTRIES_PER_CELL))
    )

    @arrow_udf("int")
    def assign_cells_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, _SCORES_AT_ONCE):
                yield pa.array(codebooks.cells(_to_matrix(chunk)))

    entries = materialize(
        valid_df.withColumns(
            {
                "cell": assign_cells_udf("vector"),
                "serial": monotonically_increasing_id(),
            }
        )
    )
    return MultiIndex(codebooks, _compute_cell_sizes(entries, codebooks), entries)


def save_index(index: MultiIndex, path: str) -> None:
    """Write an index to a new directory so that later jobs can search it without rebuilding it."""
    spark = index.entries.sparkSession
    prepare_output_paths(spark, path)
    write_table(index.entries, f"{path}/entries")
    centroids = {
        half: [codebook.tolist()] for half, codebook in vars(index.codebooks).items()
    }
    write_table(
        spark.createDataFrame(pa.table(centroids, schema=_CODEBOOKS)),
        f"{path}/codebooks",
    )


def load_index(spark: SparkSession, path: str) -> MultiIndex:
    """Load an index written by ``save_index``. The codebooks are written last, so a partial index fails to load."""
    codebooks = Codebooks(
        *map(np.array, spark.read.parquet(f"{path}/codebooks").first())
    )
    entries = spark.read.parquet(f"{path}/entries")
    return MultiIndex(codebooks, _compute_cell_sizes(entries, codebooks), entries)


def calibrate(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    sample_size: int = 200,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Calibration:
    """Find the smallest candidate budget that reaches the target ``recall`` on ``sample_size`` sampled queries.

    The ground-truth ``k`` nearest neighbours come from one brute-force pass over all entries.
    """
    valid_queries = _prepare_queries(index, queries, key, vector)
    sample = _collect_sample(valid_queries, valid_queries.count(), sample_size)
    if not sample.num_rows:
        return Calibration(k + 1, 1.0)
    neighbours = index.entries.mapInArrow(
        partial(_scan, queries=sample, k=k), _NEIGHBOURS
    )
    ground_truth = dict(
        _top_k_per_query(neighbours, k)
        .groupBy("query_id")
        .agg(collect_list("cell"))
        .collect()
    )
    sizes = index.cell_sizes.tolist()
    required_budgets = []
    for query_id, query in zip(sample["id"].to_pylist(), _to_matrix(sample["vector"])):
        remaining = Counter(ground_truth.get(query_id, ()))
        n_scanned = 0
        cells = index.codebooks.traverse(query)
        while remaining:
            cell = next(cells)
            required_budgets += [n_scanned + 1] * remaining.pop(cell, 0)
            n_scanned += sizes[cell]
    budget = max(
        k + 1, int(np.quantile(required_budgets or [0], recall, method="higher"))
    )
    return Calibration(
        budget, float(np.mean(np.array(required_budgets or [0]) <= budget))
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    budget: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, key, score)`` for the ``k`` nearest of each query's first ``budget`` candidates.

    The last probed cell is always scanned in full. ``score`` is the double-precision inner product of the original
    vectors, and ties go to the smaller key. Entries with the query's own key are excluded, and their duplicates
    do not count towards its budget. Invalid queries (see ``build_index``), empty input and an empty index produce
    no rows. Queries are deduplicated by key, keeping the vector that sorts first. Other columns are ignored.
    """
    spark = queries.sparkSession
    shard_size = max(1, VALUES_PER_SHARD // index.codebooks.dimensions)
    entries, sizes = _select_candidates(index, k, shard_size)
    layout = pa.table(
        {
            "cell": np.arange(len(sizes), dtype=np.int32),
            "start": np.cumsum(sizes) - sizes,
            "size": sizes,
        }
    )
    slot = col("start") + pmod(xxhash64("serial"), greatest("size", lit(1)))
    entries = entries.join(broadcast(spark.createDataFrame(layout)), "cell")
    entries = entries.select(
        floor(slot / shard_size).alias("shard"), "cell", "id", "vector"
    )

    route_queries = partial(
        _route_queries_to_shards,
        index.codebooks,
        index.cell_sizes,
        budget,
        _compute_shard_spans(sizes, shard_size),
    )
    duplicate_counts = (
        index.entries.groupBy("id")
        .agg((count("*") - 1).alias("repeats"))
        .where(col("repeats") > 0)
    )
    probes = (
        _prepare_queries(index, queries, key, vector)
        .join(duplicate_counts, "id", "left")
        .fillna({"repeats": 0})
    )
    # Query rows are small but expensive to process, so repartition explicitly instead of sizing partitions by bytes.
    probes = probes.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), xxhash64("id")
    )
    probes = materialize(
        probes.mapInArrow(
            route_queries,
            "shard bigint, id bigint, vector array<double>, cells array<int>",
        )
    )
    task_counts = materialize(
        probes.groupBy("shard").agg(ceil(count("*") / QUERIES_PER_TASK).alias("tasks"))
    )
    query_salt = pmod(xxhash64("id"), col("tasks"))
    all_salts = explode(sequence(lit(0), col("tasks") - 1))
    probes = (
        probes.join(task_counts, "shard").withColumn("task", query_salt).drop("tasks")
    )
    entries = (
        entries.join(task_counts, "shard").withColumn("task", all_salts).drop("tasks")
    )

    def rerank(shard_queries: pa.Table, shard_entries: pa.Table) -> pa.Table:
        return _search_shard(shard_queries, shard_entries, k)

    neighbours = (
        probes.groupBy("shard", "task")
        .cogroup(entries.groupBy("shard", "task"))
        .applyInArrow(rerank, _NEIGHBOURS)
    )
    return _top_k_per_query(neighbours, k).select(
        "query_id", "rank", col("id").alias(key), "score"
    )


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component) < math.inf

    vectors_df = df.select(
        col(key).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    is_valid = forall("vector", is_finite) & exists(
        "vector", lambda component: component != 0
    )
    return vectors_df.where(col("id").isNotNull() & is_valid)


def _prepare_queries(
    index: MultiIndex, queries: DataFrame, key: str, vector: str
) -> DataFrame:
    valid_queries = _filter_valid_vectors(queries, key, vector).where(
        F.size("vector") == index.codebooks.dimensions
    )
    return first_per_key(valid_queries, ["id"], ["vector"])


def _compute_cell_sizes(entries: DataFrame, codebooks: Codebooks) -> np.ndarray:
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.n_cells, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _select_candidates(
    index: MultiIndex, k: int, shard_size: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the entries that could be in any query's top ``k``, and their count per cell.

    Identical vectors tie, so only their ``k + 1`` smallest keys, with at most ``k`` duplicates each, can reach the
    top ``k``. This pruning is applied only to oversized cells, where it is worth the cost.
    """
    oversized_mask = index.cell_sizes > shard_size
    if not oversized_mask.any():
        return index.entries, index.cell_sizes
    is_oversized = col("cell").isin(np.flatnonzero(oversized_mask).tolist())
    key_rank = dense_rank().over(Window.partitionBy("cell", "vector").orderBy("id"))
    capped_df = top_per_group(
        index.entries.where(is_oversized), ["id", "vector"], ["serial"], k
    ).drop("place")
    pruned_df = materialize(
        capped_df.withColumn("place", key_rank).where(col("place") <= k + 1)
    )
    sizes = np.where(
        oversized_mask,
        _compute_cell_sizes(pruned_df, index.codebooks),
        index.cell_sizes,
    )
    return (
        index.entries.where(~is_oversized).unionByName(pruned_df.drop("place")),
        sizes,
    )


def _compute_shard_spans(
    sizes: np.ndarray, shard_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's first shard and shard count, with cells laid out contiguously."""
    ends = np.cumsum(sizes)
    first_shard = (ends - sizes) // shard_size
    return first_shard, np.where(
        sizes > 0, (ends - 1) // shard_size - first_shard + 1, 0
    )


def _collect_sample(df: DataFrame, n_rows: int, size: int) -> pa.Table:
    return sample_by_hash(df, n_rows, size, xxhash64("id", "vector")).toArrow()


def _top_k_per_query(neighbours: DataFrame, k: int) -> DataFrame:
    return top_per_group(neighbours, ["query_id"], [desc("score"), "id"], k, "rank")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values, lengths = flatten_lists(vectors)
    return values.astype(np.float64).reshape(len(lengths), lengths.max(initial=0))


def _route_queries_to_shards(
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    budget: int,
    shard_spans: tuple[np.ndarray, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard, listing the cells to probe in that shard."""
    (first_shard, n_shards), sizes = shard_spans, cell_sizes.tolist()
    for batch in batches:
        ids = batch["id"].to_pylist()
        duplicate_counts = batch["repeats"].to_pylist()
        for query_id, n_duplicates, query in zip(
            ids, duplicate_counts, _to_matrix(batch["vector"])
        ):
            probed_cells, n_candidates = [], -n_duplicates
            for cell in codebooks.traverse(query):
                probed_cells.append(cell)
                if (n_candidates := n_candidates + sizes[cell]) >= budget:
                    break
            cells = np.sort(np.array(probed_cells, np.int32))
            cells = np.repeat(cells, n_shards[cells])
            shard_offsets = np.arange(len(cells)) - np.searchsorted(cells, cells)
            shards, starts = np.unique(
                first_shard[cells] + shard_offsets, return_index=True
            )
            if len(shards):
                query_columns = {
                    "id": [query_id] * len(shards),
                    "vector": [query] * len(shards),
                }
                yield pa.record_batch(
                    {
                        "shard": shards,
                        **query_columns,
                        "cells": np.split(cells, starts[1:]),
                    }
                )


def _scan(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _search_shard(queries, pa.table(batch), k).to_batches()


def _search_shard(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` entries for each query, restricted to its ``cells`` if that column is present."""
    entries = entries.sort_by("cell")
    vectors = _to_matrix(entries["vector"])
    ids = entries["id"].to_numpy()
    cells = entries["cell"].to_numpy()
    results = [
        pa.table(
            {
                "query_id": ids[:0],
                "id": ids[:0],
                "cell": cells[:0],
                "score": np.empty(0),
            }
        )
    ]
    block_size = max(1, _SCORES_AT_ONCE // max(len(ids), 1))
    for start in range(0, queries.num_rows if len(ids) else 0, block_size):
        block = queries.slice(start, block_size)
        points = _to_matrix(block["vector"])
        query_ids = block["id"].to_numpy()
        if "cells" in block.column_names:
            scores = _score_probed_cells(points, block["cells"], vectors, cells)
        else:
            scores = points @ vectors.T
        scores[query_ids[:, None] == ids] = -np.inf
        query_idx, entry_idx, top_scores = _exact_top_k(scores, points, vectors, ids, k)
        results.append(
            pa.table(
                {
                    "query_id": query_ids[query_idx],
                    "id": ids[entry_idx],
                    "cell": cells[entry_idx],
                    "score": top_scores,
                }
            )
        )
    return pa.concat_tables(results)


def _score_probed_cells(
    points: np.ndarray, probed_cells: pa.Array, vectors: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with the entries in its probed cells. All other entries score ``-inf``."""
    shard_cells, starts, sizes = np.unique(cells, return_index=True, return_counts=True)
    requested_cells, counts = flatten_lists(probed_cells)
    in_shard = np.isin(requested_cells, shard_cells)
    probe_mask = np.zeros((len(shard_cells), len(points)), bool)
    probe_mask[
        np.searchsorted(shard_cells, requested_cells[in_shard]),
        np.repeat(np.arange(len(points)), counts)[in_shard],
    ] = True
    scores = np.full((len(points), len(vectors)), -np.inf)
    for query_mask, start, end in zip(
        probe_mask, starts.tolist(), (starts + sizes).tolist()
    ):
        scores[query_mask, start:end] = points[query_mask] @ vectors[start:end].T
    return scores


def _exact_top_k(
    scores: np.ndarray, points: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, entry indices and scores of the top ``k`` in each row of ``scores``.

    The summation order of a matrix product depends on position, so identical vectors may not tie exactly.
    Every score above or within rounding error of the ``k``-th best is therefore recomputed component by component.
    """
    kth_idx = max(scores.shape[1] - k, 0)
    error_bound = (
        4
        * points.shape[1]
        * np.finfo(float).eps
        * np.abs(points).sum(axis=1)
        * np.abs(vectors).max()
    )
    threshold = np.maximum(
        np.partition(scores, kth_idx, axis=1)[:, kth_idx] - error_bound,
        np.finfo(float).min,
    )
    query_idx, entry_idx = np.nonzero(scores >= threshold[:, None])
    exact_scores = np.zeros(len(query_idx))
    for query_components, entry_components in zip(points.T, vectors.T):
        exact_scores += query_components[query_idx] * entry_components[entry_idx]
    order = np.lexsort((ids[entry_idx], -exact_scores, query_idx))
    top_k_idx = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return query_idx[top_k_idx], entry_idx[top_k_idx], exact_scores[top_k_idx]
