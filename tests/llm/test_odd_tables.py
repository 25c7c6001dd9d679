"""Contract tests for all operators: empty input, duplicate rows, nulls, pass-through columns and query plans."""

import pytest
from pyspark.sql.functions import lit, size

from tests.helpers import get_final_plan, make_df
from tests.llm.samples import generate_prose
from threadloom.llm import byte_bpe, mixing, quality, queries, simhash
from threadloom.llm.secret_scan import scan_secrets
from threadloom.llm.surrogates import replace_personal_data
from threadloom.llm.syncmers import fingerprint_texts
from threadloom.llm.token_counts import count_tokens
from threadloom.llm.url_filter import classify_urls
from threadloom.sources.tables import read_table

DOCUMENT_SCHEMA_WITH_SOURCE = "doc_id bigint, text string, source string"
CONFLICTING_COLUMN_NAMES = "_argument _fields _hits _row _place _entry _draw _first key label tags fingerprint Count a.b".split()


@pytest.fixture
def operators(spark, tokenizer_dir):
    def train_and_score(df):
        labels_df = make_df(spark, "doc_id bigint, quality int", [(1, 1), (2, 0)])
        return quality.score_quality(
            df, quality.train_quality_model(df, labels_df, metadata=["source"], steps=5)
        )

    return {
        "n_tokens": lambda df: count_tokens(df, f"{tokenizer_dir}/byte_bpe_50k.json"),
        "score": train_and_score,
        "secrets": scan_secrets,
        "surrogates": lambda df: replace_personal_data(df, "key made up for the test"),
        "anchors": fingerprint_texts,
        "verdict": lambda df: classify_urls(df, url="text", rules=queries.URL_RULES),
        "decoded": lambda df: byte_bpe.encode_and_decode(
            df, queries.load_multilingual_vocabulary()
        ),
        "copy": lambda df: mixing.replicate(
            df, mixing.compute_repetition_rates(df, epochs=30)
        ).where("copy = 0"),
        "doc_id": simhash.drop_near_duplicates,
    }


@pytest.mark.parametrize(
    "output",
    [
        "n_tokens",
        "score",
        "secrets",
        "surrogates",
        "anchors",
        "verdict",
        "decoded",
        "copy",
        "doc_id",
    ],
)
def test_operators_handle_empty_input_duplicates_nulls_and_conflicting_columns(
    spark, operators, output
):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA_WITH_SOURCE,
        [
            (1, generate_prose(30), "a"),
            (1, generate_prose(30), "a"),
            (2, generate_prose(30, 1), None),
            (None,) * 3,
        ],
    )
    stale_columns = {} if output == "doc_id" else {output: lit("stale")}
    result_df = operators[output](
        docs.coalesce(1).withColumns(
            {name: lit("kept") for name in CONFLICTING_COLUMN_NAMES} | stale_columns
        )
    )
    actual = result_df.collect()
    assert len(actual) == (3 if output == "doc_id" else 4) and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    assert all(
        row[name] == "kept" and row[output] != "stale"
        for row in actual
        for name in CONFLICTING_COLUMN_NAMES
    )

    empty_result_df = operators[output](make_df(spark, DOCUMENT_SCHEMA_WITH_SOURCE, []))
    assert empty_result_df.collect() == [] and set(empty_result_df.columns) == set(
        result_df.columns
    ) - set(CONFLICTING_COLUMN_NAMES)


@pytest.mark.parametrize("output", ["secrets", "surrogates", "anchors"])
def test_expression_operators_avoid_shuffles_and_python_udfs(
    spark, operators, corpus_dir, output
):
    plan = get_final_plan(
        operators[output](read_table(spark, corpus_dir, "documents")).select(
            size(output)
        )
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Pandas"))
