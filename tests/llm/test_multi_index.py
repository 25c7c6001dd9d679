import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows, rows, make_df
from threadloom.llm import multi_index, queries
from threadloom.llm.codebooks import fit_codebooks
from threadloom.llm.multi_index import (
    build_index,
    calibrate,
    load_index,
    save_index,
    search,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def exact_neighbour_pairs(vectors, query_ids, k):
    scores = {
        query_id: (vectors * vectors[query_id]).sum(axis=1) for query_id in query_ids
    }
    top_k = {
        query_id: [n for n in np.argsort(-row, kind="stable") if n != query_id][:k]
        for query_id, row in scores.items()
    }
    return {
        (query_id, neighbour)
        for query_id, neighbours in top_k.items()
        for neighbour in neighbours
    }


def test_traverse_visits_all_cells_in_order_of_summed_distance():
    points = np.random.default_rng(0).normal(size=(200, 7))
    codebooks = fit_codebooks(points, 6)
    distances = -np.add.outer(
        codebooks.first @ points[0, :4], codebooks.second @ points[0, 4:]
    ).ravel()
    assert list(codebooks.traverse(points[0])) == np.argsort(distances).tolist()


def test_query_meets_target_recall_with_exact_scores(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    actual = sorted(queries.nearest_neighbours(spark, corpus_dir).collect())
    ground_truth = exact_neighbour_pairs(vectors, range(0, len(vectors), 20), 20)
    assert [(row.query_id, row.rank) for row in actual] == [
        (q, r + 1) for q in range(0, 500, 20) for r in range(20)
    ]
    assert [row.score for row in actual] == pytest.approx(
        [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    )
    assert (
        len(ground_truth & {(row.query_id, row.vec_id) for row in actual})
        / len(ground_truth)
        == actual[0].sample_recall
        >= 0.9
    )


def test_calibrated_budget_is_small_and_generalises_for_unnormalised_clustered_vectors(
    spark,
):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))[rng.integers(40, size=8000)]
    vectors = (
        (centres + rng.normal(size=centres.shape) / 4)
        * rng.uniform(0.7, 1.4, (8000, 1))
    ).astype("f")
    vectors_df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df, max_training_rows=2000)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    calibration = calibrate(index, queries_df, 10, sample_size=100)
    actual_pairs = set(
        rows(search(index, queries_df, 10, calibration.budget), "query_id", "vec_id")
    )
    assert index.cell_sizes.sum() == 8000 and calibration.budget < 1600
    assert (
        len(
            actual_pairs
            & exact_neighbour_pairs(vectors.astype(float), range(0, 8000, 20), 10)
        )
        >= 0.9 * 4000
    )


def test_search_shards_skewed_cell_and_breaks_ties_by_smallest_id(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(600, 9)).astype("f")
    vectors[::3] = vectors[0] * 3
    vectors_df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    unsharded_rows = rows(search(index, queries_df, 5, 100))
    monkeypatch.setattr(multi_index, "VALUES_PER_SHARD", 9 * 32)
    monkeypatch.setattr(multi_index, "QUERIES_PER_TASK", 8)
    assert rows(search(index, queries_df, 5, 100)) == unsharded_rows
    exhaustive_pairs = set(
        rows(search(index, queries_df, 5, 600), "query_id", "vec_id")
    )
    assert exhaustive_pairs == exact_neighbour_pairs(
        vectors.astype(float), range(0, 600, 20), 5
    )


def test_search_caps_duplicate_candidates_and_still_returns_k_neighbours(
    spark, monkeypatch
):
    vectors = np.random.default_rng(3).normal(size=(400, 8)).astype("f")
    vectors[0] *= 9
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [*enumerate(vectors.tolist()), *[(0, vectors[0].tolist())] * 200],
    )
    index = build_index(vectors_df)
    nearest_id = int(np.argsort(vectors @ vectors[0])[-2])
    monkeypatch.setattr(multi_index, "VALUES_PER_SHARD", 8 * 64)
    assert multi_index._select_candidates(index, 5, 64)[0].where("id = 0").count() == 5
    neighbour_ids = [
        vec_id
        for (vec_id,) in rows(
            search(index, vectors_df.where("vec_id = 0"), 5, 6), "vec_id"
        )
    ]
    assert len(set(neighbour_ids) - {0}) == 5
    assert (
        rows(
            search(index, vectors_df.where(f"vec_id = {nearest_id}"), 5, 600), "vec_id"
        )
        == [(0,)] * 5
    )


@pytest.mark.parametrize("shape", [(300, 7), (5, 1), (0, 4)])
def test_reloaded_index_returns_same_neighbours(spark, tmp_path, shape):
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        list(
            enumerate(np.random.default_rng(4).normal(size=shape).astype("f").tolist())
        ),
    )
    index = build_index(vectors_df)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    path = str(tmp_path / "index")
    save_index(index, path)
    assert rows(search(load_index(spark, path), queries_df, 3, 40)) == rows(
        search(index, queries_df, 3, 40)
    )
    with pytest.raises(FileExistsError):
        save_index(index, path)


@pytest.mark.parametrize(
    "usable, expected",
    [
        ([], []),
        ([(0, [1.0])], []),
        (
            [(0, [1.0]), (1, [-2.0]), (1, [-2.0])],
            [(0, 1, 1, -2.0), (0, 2, 1, -2.0), (1, 1, 0, -2.0)],
        ),
        (
            [(0, [1.0, 2.0]), (1, [3.0, 0.0]), (2, [1.0, 1.0, 1.0])],
            [(0, 1, 1, 3.0), (1, 1, 0, 3.0)],
        ),
    ],
)
def test_invalid_vectors_are_ignored(spark, usable, expected):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [*usable, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
    )
    vectors_df = vectors_df.selectExpr(
        "*", "'x' AS id", "'x' AS vector", "'x' AS cell", "'x' AS score"
    )
    index = build_index(vectors_df)
    assert_rows(
        search(index, vectors_df, 20, calibrate(index, vectors_df, 20).budget), expected
    )
