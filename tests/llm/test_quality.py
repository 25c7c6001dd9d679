import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import rows, make_df
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_prose,
)
from threadloom.llm import queries
from threadloom.llm.factorisation_machine import FactorisationMachine, SparseRows
from threadloom.llm.quality import (
    filter_by_quality,
    load_quality_model,
    save_quality_model,
    score_quality,
    train_quality_model,
)
from threadloom.sources.tables import read_table

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    features = np.array([0, 3, 4, 8, 2])
    values = rng.normal(size=5) / 2
    active_features = list(zip(features[:4], values))
    logit = 0.3 + sum(model.weights[i] * x for i, x in active_features)
    logit += sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in combinations(active_features, 2)
    )
    actual = model.probabilities(SparseRows(features, values, np.array([4, 1])))
    assert actual[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_model_learns_nonlinear_word_metadata_interaction(spark):
    examples = [(n, ["red", "blue"][n % 2], ["a", "b"][n // 2 % 2]) for n in range(80)]
    docs = make_df(spark, f"{DOCUMENT_SCHEMA}, site string", examples)
    labels = [int((text == "red") == (site == "a")) for _, text, site in examples]
    model = train_quality_model(
        docs,
        make_df(spark, LABEL_SCHEMA, list(enumerate(labels))),
        metadata=["site"],
        steps=1500,
    )
    assert collect_column(score_quality(docs, model), "predicted") == labels


def test_held_out_recall_is_high_for_both_classes(spark, corpus_dir):
    scored_rows = (
        queries.quality_scores(spark, corpus_dir)
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored_rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.95
        )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    for label in labels:
        label["quality"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 4 == 2
    pq.write_table(pa.Table.from_pylist(labels[::-1]), tmp_path / "labels.parquet")
    assert rows(queries.quality_scores(spark, str(tmp_path))) == rows(
        queries.quality_scores(spark, corpus_dir)
    )


def test_model_handles_edge_case_texts_and_labels(spark):
    # The all-caps texts are synthetic low-quality examples.
    texts = [
        (
            generate_prose(60, n)
            if n % 4
            else generate_prose(60, n).upper().replace(" ", "!! ")
        )
        for n in range(40)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(40)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
        (40, 0),
    ]
    train_df = make_documents_df(spark, [*texts, None])
    model = train_quality_model(
        train_df.union(train_df),
        make_df(spark, LABEL_SCHEMA, labels),
        max_training_rows=36,
    )
    text_with_low_quality_suffix = (
        generate_prose(300) + " " + generate_prose(60_000).upper().replace(" ", "!! ")
    )
    test_df = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, generate_prose(100_000, 99), text_with_low_quality_suffix],
    )
    scores = collect_column(score_quality(test_df, model), "score")
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-2] >= 0.7 > scores[-1]
    accepted_ids = {row.doc_id for row in filter_by_quality(test_df, model).collect()}
    assert accepted_ids == {
        doc_id for doc_id, score in enumerate(scores) if score >= 0.7
    }


def test_reloaded_model_returns_same_scores(spark, tmp_path):
    docs = make_df(
        spark,
        f"{DOCUMENT_SCHEMA}, site string",
        [(n, generate_prose(20 + n, n), "ab"[n % 2]) for n in range(20)],
    )
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(20)])
    path = str(tmp_path / "model")
    model = train_quality_model(docs, labels_df, metadata=["site"], steps=20)
    save_quality_model(spark, model, path)
    loaded_model = load_quality_model(spark, path, ["site"])
    assert collect_column(score_quality(docs, loaded_model), "score") == collect_column(
        score_quality(docs, model), "score"
    )
    with pytest.raises(ValueError, match="1 metadata"):
        load_quality_model(spark, path)


def test_model_trained_without_labels_accepts_all_documents(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    model = train_quality_model(docs, make_df(spark, LABEL_SCHEMA, []))
    assert collect_column(score_quality(docs, model), "score") == pytest.approx(
        [0.75] * len(EDGE_CASE_TEXTS)
    )
