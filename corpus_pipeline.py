"""From raw documents to a shuffled, tokenised training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
dataset directory containing the quality labels. All stages but the last preserve the input schema. Null text is
treated as empty text, long texts are never truncated, and empty input produces empty output. Extra columns,
regardless of name, pass through unchanged until the last stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from threadloom.llm import byte_bpe, quality, queries, simhash, surrogates
from threadloom.llm.columns import apply_preserving_columns
from threadloom.operators.partitioning import repartition_if_small
from threadloom.session import build_session
from threadloom.sources.scratch import scratch_scope, write_snapshot
from threadloom.sources.tables import (
    prepare_output_paths,
    read_table,
    get_or_create_table,
    write_table,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    The score depends only on the text, so duplicate rows are kept or dropped together and nulls in other columns
    have no effect. The threshold is inclusive.
    """
    return quality.filter_by_quality(
        repartition_if_small(docs), queries.fit_quality_classifier(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each near-duplicate group.

    Identical rows count as duplicates, and all null, empty and blank texts form one group. Null ids sort last, and
    ties on id are broken by row content.
    """
    return simhash.drop_near_duplicates(
        repartition_if_small(docs), shingle_words=3, max_distance=3
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts.

    No rows are dropped, and duplicate rows get the same surrogates. Null and empty texts are left unchanged.
    """

    def replace_pii(df: DataFrame) -> DataFrame:
        df = surrogates.replace_personal_data(df, queries.get_surrogate_secret(spark))
        return df.withColumn(
            "n_chars",
            when(col("n_entities") > 0, length("text")).otherwise(col("n_chars")),
        )

    return apply_preserving_columns(
        repartition_if_small(docs), ["text", "n_chars"], replace_pii
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle the documents to match the target source weights.

    Null is treated as its own source, and a null or zero ``n_chars`` counts as 1. Rows with a duplicate or null id
    are sampled independently.
    """
    return apply_preserving_columns(
        docs, ["doc_id", "text", "source", "n_chars"], queries.balanced_mixture
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and of the decoded bytes.

    Emits one row per input row, including duplicates. Null and empty texts have no tokens. The only input columns
    retained are ``doc_id`` and ``source``, either of which may be null.
    """
    encoded_df = byte_bpe.encode_and_decode(
        docs.select("doc_id", "source", "text"), queries.load_multilingual_vocabulary()
    )
    return queries.with_token_digests(encoded_df).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents`` table, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        snapshot = write_snapshot(stage(spark, docs, sf_dir))
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``work_dir`` and skip completed stages.

    Use a new directory whenever the input or the secret changes. The first two checkpoints still contain PII.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = get_or_create_table(
                spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
            )
    return docs


def main() -> None:
    """Run the pipeline and write its output."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where to store the encoded rows; it must not exist"
    )
    parser.add_argument(
        "--work-dir",
        help="keep each stage's result here, and resume after the finished ones",
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    prepare_output_paths(spark, args.output)
    run_pipeline = (
        partial(run_resumably, work_dir=args.work_dir) if args.work_dir else run
    )
    with scratch_scope(spark):
        write_table(run_pipeline(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
