"""Predefined corpus queries over a dataset directory, with DuckDB equivalents where SQL can express them.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding). Tokenizer files are read from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    format_string,
    length,
    lit,
    log2,
    octet_length,
    sha2,
    size,
    transform,
)

from threadloom.llm import (
    byte_bpe,
    mixing,
    multi_index,
    quality,
    secret_scan,
    simhash,
    surrogates,
    url_filter,
)
from threadloom.llm.columns import sanitize_text
from threadloom.llm.token_counts import count_tokens
from threadloom.operators.partitioning import repartition_if_small
from threadloom.sources.tables import read_table

log = logging.getLogger(__name__)

CONTEXT_TOKENS = 512
N_NEIGHBOURS = 20

# Spark config key for the surrogate secret. With the public default, anyone can reverse the surrogates.
SURROGATE_SECRET_SETTING = "spark.threadloom.surrogates.secret"
_PUBLIC_SURROGATE_KEY = "threadloom"

URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed a 512-token context window."""
    counts = count_tokens(
        _documents(spark, data_dir),
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. ``held_out`` rows show how well the model generalises."""
    scored = quality.score_quality(
        _documents(spark, data_dir), fit_quality_classifier(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the signature matches."""
    kinds = [signature.kind for signature in secret_scan.SIGNATURES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans,
            lambda span: format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return array_join(parts, ",")

    return secret_scan.scan_secrets(_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        (size("secrets") - size(filter_by_kind(*kinds)))
        .cast("bigint")
        .alias("n_entropy"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with personal data replaced by surrogates, along with their positions."""
    replaced = surrogates.replace_personal_data(
        _documents(spark, data_dir), get_surrogate_secret(spark)
    )
    return replaced.select("doc_id", "text", "n_entities", "surrogates")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the rule or vocabulary hits behind the verdict."""
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules=URL_RULES
    )
    return classified.drop("url")


def _format_sql_values(rows) -> str:
    return ", ".join(repr(tuple(row)) for row in rows)


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {_format_sql_values(vars(rule).values() for rule in URL_RULES)}),
terms(term, weight) AS (
    VALUES {_format_sql_values(url_filter.DEFAULT_BLOCKLIST_VOCABULARY.soft.items())},
           {_format_sql_values((term, 0) for term in url_filter.DEFAULT_BLOCKLIST_VOCABULARY.strict)}
),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract_all(lower(url_decode(coalesce(url, ''))), '\\p{{L}}+') AS words
    FROM pages
),
counted AS (
    SELECT page_id, host, path,
           (SELECT arg_max(r, length(r.host || r.path)) FROM rules r
            WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS fit,
           (SELECT count(*) FROM terms WHERE weight = 0 AND list_contains(words, term))::INT AS strict_hits,
           (SELECT count(*) FROM terms WHERE weight > 0 AND list_contains(words, term))::INT AS soft_hits,
           (SELECT coalesce(sum(weight), 0) FROM terms WHERE list_contains(words, term))::DOUBLE AS soft_weight
    FROM parsed p
)
SELECT page_id, host, path, fit.host || fit.path AS rule,
       coalesce(fit.verdict, if(strict_hits > 0 OR soft_hits >= 2 AND soft_weight >= 1.5, 'block', 'allow')) AS verdict,
       strict_hits, soft_hits, soft_weight
FROM counted
"""


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled training mixture the size of the corpus, with one row per document copy."""
    return balanced_mixture(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th vector, with recall measured on a sample."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % 20 == 0)
    index = multi_index.build_index(vectors)
    calibration = multi_index.calibrate(index, queries, N_NEIGHBOURS)
    neighbours = multi_index.search(index, queries, N_NEIGHBOURS, calibration.budget)
    return neighbours.withColumn("sample_recall", lit(calibration.recall))


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes, for verifying shards."""
    encoded = byte_bpe.encode_and_decode(
        _documents(spark, data_dir), load_multilingual_vocabulary(tokenizer_dir)
    )
    return with_token_digests(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit a quality classifier on the labels that are not held out.

    The metadata features are a document's size bucket and whether it is pure ASCII. Language and source are
    excluded so that a document's origin does not bias its score.
    """
    n_bytes = octet_length(sanitize_text("text"))
    metadata = [floor(log2(n_bytes + 1)), n_bytes == length(sanitize_text("text"))]
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return quality.train_quality_model(
        _documents(spark, data_dir), labels, metadata=metadata
    )


def balanced_mixture(documents: DataFrame) -> DataFrame:
    """Resample so that each source's share of characters is proportional to the square root of its size."""
    return mixing.replicate(
        documents, mixing.compute_repetition_rates(documents, size="n_chars")
    )


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret, or warn and fall back to the public default."""
    secret = spark.conf.get(SURROGATE_SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these surrogates",
            SURROGATE_SECRET_SETTING,
        )
    return secret or _PUBLIC_SURROGATE_KEY


def load_multilingual_vocabulary(
    tokenizer_dir: str | None = None,
) -> byte_bpe.Vocabulary:
    """Load the byte-level BPE vocabulary used to encode the corpus."""
    return byte_bpe.load_vocabulary(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the packed ids and decoded bytes, then drop the ``decoded`` column."""
    digests = {
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
