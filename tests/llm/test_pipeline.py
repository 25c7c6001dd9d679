from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import rows, make_df
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose
from threadloom.llm.simhash import near_duplicate_groups
from threadloom.sources.scratch import materialize
from threadloom.sources.tables import read_table


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    edge_case_rows = [
        (None,) * 5,
        (5001, "", None, None, None),
        *[(5002, generate_prose(50_000), "en", "src1", None)] * 2,
    ]
    docs = docs.union(make_df(spark, docs.schema, edge_case_rows))
    docs = docs.withColumns(
        {name: lit("kept") for name in ("score", "fingerprint", "n_entities", "copy")}
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    _, filtered, deduplicated, pseudonymised, mixed, encoded = (
        df.collect() for df in results
    )

    labels = dict(
        read_table(spark, corpus_dir, "labels").select("doc_id", "quality").collect()
    )
    accepted_ids = {row.doc_id for row in filtered}
    assert sum(
        (doc_id in accepted_ids) != bool(label) for doc_id, label in labels.items()
    ) <= 0.01 * len(labels)

    component_ids = {
        row.component_id for row in near_duplicate_groups(results[1]).collect()
    }
    assert {row.doc_id for row in deduplicated} == component_ids and len(
        component_ids
    ) == len(deduplicated) < len(filtered)

    assert len(pseudonymised) == len(deduplicated) and any(
        "example.com" in (row.text or "") for row in deduplicated
    )
    assert not any("example.com" in (row.text or "") for row in pseudonymised)
    assert all(row.n_chars in (None, len(row.text or "")) for row in pseudonymised)

    assert set(mixed) < set(pseudonymised) and len(set(mixed)) < len(mixed)
    assert {
        (row.score, row.fingerprint, row.n_entities, row["copy"]) for row in mixed
    } == {("kept",) * 4}
    digests = sorted(sha256((row.text or "").encode()).hexdigest() for row in mixed)
    assert sorted(row.decoded_sha256 for row in encoded) == digests


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, corpus_dir, corpus, name, stage
):
    high_quality_text = corpus[
        read_table(spark, corpus_dir, "labels").where("quality = 1").first().doc_id
    ]
    edge_case_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(30_000)], 10)
    ]
    edge_case_rows += [
        (None,) * 5,
        *[(1, high_quality_text, "en", "web", len(high_quality_text))] * 2,
        (None, high_quality_text, "de", "web", -1),
    ]
    conflicting_columns = "score predicted fingerprint component_id n_entities surrogates copy shuffle_key rate row count n_tokens"
    docs = make_df(
        spark, read_table(spark, corpus_dir, "documents").schema, edge_case_rows
    )
    docs = materialize(
        docs.withColumns(dict.fromkeys(conflicting_columns.split(), lit("kept")))
    )
    result_df = materialize(stage(spark, docs, corpus_dir))
    output_rows = result_df.collect()
    input_rows = docs.collect()
    if name == "byte_bpe":
        digests = sorted(
            sha256((row.text or "").encode()).hexdigest() for row in input_rows
        )
        assert sorted(row.decoded_sha256 for row in output_rows) == digests
        return
    assert (
        result_df.dtypes == docs.dtypes
        and output_rows
        and {row[5:] for row in output_rows} == {input_rows[0][5:]}
    )
    if name == "pii_surrogates":
        assert len(output_rows) == len(input_rows) and set(EDGE_CASE_TEXTS) < {
            row.text for row in output_rows
        }
        return
    assert set(output_rows) <= set(input_rows)
    if name == "quality_classifier":
        assert sum(row.text == high_quality_text for row in output_rows) == 3
    if name == "simhash_near_dedup":
        assert sorted(
            row.doc_id
            for row in output_rows
            if row.text == high_quality_text or not (row.text or "").strip()
        ) == [1, 10]


def test_interrupted_run_resumes_after_completed_stages(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    pii_stage, mixing_stage, encoding_stage = corpus_pipeline.STAGES[2:]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [pii_stage, (mixing_stage[0], interrupt), encoding_stage],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_resumably(spark, corpus_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(pii_stage[0], interrupt), mixing_stage, encoding_stage],
    )
    resumed_rows = rows(
        corpus_pipeline.run_resumably(spark, corpus_dir, str(tmp_path)),
        "doc_id",
        "ids_sha256",
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [pii_stage, mixing_stage, encoding_stage]
    )
    assert resumed_rows == rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids_sha256"
    )


def test_empty_corpus_produces_no_rows(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
