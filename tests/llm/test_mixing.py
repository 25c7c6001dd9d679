import math
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id, xxhash64

from tests.helpers import assert_rows, make_df
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose
from threadloom.llm import queries
from threadloom.llm.mixing import compute_repetition_rates, replicate

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"


def make_source_documents_df(spark, **counts_by_source):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return make_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(doc_id, "text", source, 4) for doc_id, source in enumerate(sources)],
    )


def make_rates_df(spark, **rates_by_source):
    return make_df(spark, "source string, rate double", list(rates_by_source.items()))


def test_rates_use_weights_normalised_over_present_sources(spark):
    docs = make_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(1, "", "a", 60), (2, "", "a", 30), (3, "", None, 9), (4, "", "b", None)],
    )
    rates_df = compute_repetition_rates(
        docs, {"a": 1, None: 3, "absent": 9}, epochs=2, size="n_chars"
    )
    assert_rows(
        rates_df,
        [("a", 90, 0.25, 50 / 90), (None, 9, 0.75, 150 / 9), ("b", 1, 0.0, 0.0)],
    )
    assert_rows(
        compute_repetition_rates(make_source_documents_df(spark, a=9, b=1)),
        [("a", 9, 0.75, 7.5 / 9), ("b", 1, 0.25, 2.5)],
    )


@pytest.mark.parametrize("mean, n_documents", [(0.3, 500), (2.5, 500), (3000.0, 8)])
def test_copy_counts_match_poisson_inverse_cdf(spark, mean, n_documents):
    def poisson_quantile(probability):
        count, cdf = -1, 0.0
        while cdf < probability:
            count += 1
            cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        return count

    docs = make_source_documents_df(spark, a=n_documents)
    hashes = docs.select("doc_id", xxhash64(lit(7), "doc_id", "text")).collect()
    expected = [
        (doc_id, copy)
        for doc_id, row_hash in hashes
        for copy in range(poisson_quantile(row_hash % 2**64 / 2**64))
    ]
    assert_rows(
        replicate(docs, make_rates_df(spark, a=mean), seed=7).select("doc_id", "copy"),
        expected,
    )


def test_mixture_matches_target_weights_and_is_globally_shuffled(spark):
    docs = make_source_documents_df(spark, hot=8000, small=1500, tiny=500)
    weights = {"hot": 2, "small": 5, "tiny": 3}
    mixed_rows = replicate(docs, compute_repetition_rates(docs, weights)).collect()
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    for sample in (mixed_rows, mixed_rows[:3000]):
        actual_weights = {
            source: 10 * count / len(sample)
            for source, count in Counter(row.source for row in sample).items()
        }
        assert actual_weights == pytest.approx(weights, rel=0.1)
    assert (
        replicate(
            docs.repartition(3), compute_repetition_rates(docs, weights)
        ).collect()
        == mixed_rows
    )


def test_replicate_preserves_nulls_duplicates_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(100_000)]
    docs = make_df(
        spark, SOURCE_DOCUMENT_SCHEMA, [(None, text, None, None) for text in texts]
    )
    base_counts, doubled_counts = (
        Counter(
            row.text
            for row in replicate(df, compute_repetition_rates(df, epochs=20)).collect()
        )
        for df in (docs, docs.union(docs))
    )
    assert set(base_counts) == set(doubled_counts) == set(texts)
    assert (base_counts.total(), doubled_counts.total()) == pytest.approx(
        (20 * len(texts), 40 * len(texts)), rel=0.15
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_duplicates_are_sampled_independently_without_partition_skew(
    spark, hot_key
):
    docs = make_source_documents_df(spark, a=6000).union(
        make_df(spark, SOURCE_DOCUMENT_SCHEMA, [(hot_key, "same", "hot", 4)] * 3000)
    )
    docs = docs.withColumn("tags", create_map(lit("from"), "source"))
    mixed_rows = (
        replicate(docs, make_rates_df(spark, a=1.0, hot=0.5))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    hot_rows = [row for row in mixed_rows if row.source == "hot"]
    assert len(hot_rows) == pytest.approx(1500, rel=0.1) and len(
        {row.shuffle_key for row in mixed_rows}
    ) == len(mixed_rows)
    assert max(Counter(row.task for row in hot_rows).values()) < len(hot_rows) / 6
    assert all(row.tags == {"from": row.source} for row in mixed_rows)
    repartitioned_rows = replicate(
        docs.repartition(5), make_rates_df(spark, a=1.0, hot=0.5)
    ).collect()
    assert [tuple(row) for row in repartitioned_rows] == [
        row[:-1] for row in mixed_rows
    ]


def test_query_approximately_preserves_corpus_size(spark, corpus_dir, corpus):
    mixed_rows = queries.mixed_sources(spark, corpus_dir).collect()
    assert all(row.text == corpus[row.doc_id] for row in mixed_rows)
    assert sum(row.n_chars for row in mixed_rows) == pytest.approx(
        sum(map(len, corpus.values())), rel=0.2
    )
