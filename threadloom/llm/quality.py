"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Spark extracts features from the full text. Only the numeric features are sent to Python, where each batch of
documents is scored with a few vectorised operations.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    get,
    lit,
    log,
    log1p,
    lower,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from threadloom.llm.arrays import let
from threadloom.llm.batches import flatten_lists, iter_slices
from threadloom.llm.columns import sanitize_text, unique_column_name, with_udf_result
from threadloom.llm.factorisation_machine import FactorisationMachine, SparseRows, fit
from threadloom.llm.sampling import sample_by_hash
from threadloom.operators.ranking import first_per_key
from threadloom.sources.scratch import materialize, write_snapshot
from threadloom.sources.tables import write_table

# Feature hashing: words map to the first block of feature indices, metadata values to the next.
WORD_FEATURES, METADATA_FEATURES = 2**17, 2**12

_N_STATISTICS = 9
_STATISTICS_OFFSET = WORD_FEATURES + METADATA_FEATURES

# Statistics differ by hundredths between texts. Unscaled, they would be learned far more slowly than word features.
_STATISTICS_SCALE = 20

# A run of symbols counts as a word, since symbols often indicate low-quality text.
_WORD_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
_CAPITAL = r"\p{Lu}"
_SYMBOL = r"[^\p{L}\p{N}\s.,]"
_FULL_STOP = r"\."

_WORDS_PER_SLICE = 2**17


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation ``machine``, its mean training statistics (``typical``) and ``metadata`` columns."""

    machine: FactorisationMachine
    typical: np.ndarray
    metadata: Sequence[Column | str]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    metadata: Sequence[Column | str] = (),
    max_training_rows: int = 20_000,
    rank: int = 8,
    steps: int = 320,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the ``label`` (0 or 1) of at most ``max_training_rows`` documents, sampled by hash of ``key``.

    Only features are collected to the driver, at four bytes per distinct hashed word. ``metadata`` lists categorical
    columns of ``documents``; null is its own category. Null labels and labels without a matching document are
    ignored, multiple labels per key are averaged, and documents are deduplicated by key.
    A model trained without labels scores every document 0.75. The result does not depend on partitioning.
    """
    valid_labels = labels.select(
        col(key).alias("key"), col(label).cast("double").alias("label")
    ).dropna()
    matched_labels = valid_labels.join(
        documents.select(col(key).alias("key")).distinct(), "key", "left_semi"
    )
    targets = write_snapshot(
        matched_labels.groupBy("key").agg(avg("label").alias("label")), n=F.count("*")
    )
    sample_hash = xxhash64("key", lit(seed))
    sampled_labels = materialize(
        sample_by_hash(
            targets.rows, targets.totals["n"], max_training_rows, sample_hash
        )
    )
    targets.discard()

    texts = documents.select(
        col(key).alias("key"),
        sanitize_text(text).alias("text"),
        _hash_metadata(metadata).alias("tags"),
    )
    examples = texts.join(broadcast(sampled_labels), "key")
    examples = examples.select(
        "key", "label", _extract_features(col("text"), col("tags")).alias("features")
    )
    sample = first_per_key(examples, ["key"], ["features"]).toArrow().sort_by("key")

    features = sample["features"].combine_chunks()
    mean_stats = _to_matrix(features.field("statistics"), _N_STATISTICS).sum(
        axis=0
    ) / max(len(features), 1)
    rows = _to_sparse_rows(features, mean_stats, len(metadata))
    machine = fit(
        rows,
        sample["label"].to_numpy(),
        _STATISTICS_OFFSET + _N_STATISTICS,
        rank,
        steps,
        seed,
    )
    return QualityModel(machine, mean_stats, metadata)


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save a model as a new single-row Parquet table, so later crawls can be scored with the same model."""
    machine = model.machine
    arrays = {
        "weights": machine.weights,
        "factors": machine.factors.ravel(),
        "typical": model.typical,
    }
    fields = {"bias": float(machine.bias), "n_metadata": len(model.metadata), **arrays}
    write_table(
        spark.createDataFrame(
            pa.table({name: [value] for name, value in fields.items()})
        ),
        path,
    )


def load_quality_model(
    spark: SparkSession, path: str, metadata: Sequence[Column | str] = ()
) -> QualityModel:
    """Load a model saved by ``save_quality_model``. ``metadata`` must match the training columns, in order."""
    table = spark.read.parquet(path).toArrow()
    if (n_metadata := table["n_metadata"][0].as_py()) != len(metadata):
        raise ValueError(
            f"the model was trained with {n_metadata} metadata columns, not {len(metadata)}"
        )
    weights, factors, mean_stats = (
        table[name][0].values.to_numpy() for name in ("weights", "factors", "typical")
    )
    machine = FactorisationMachine(
        table["bias"][0].as_py(), weights, factors.reshape(len(weights), -1)
    )
    return QualityModel(machine, mean_stats, metadata)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Texts are never truncated, and null is scored as the empty string. Rows with the same text and metadata, including
    duplicates, get the same score. Existing columns with these names are replaced. Empty input gives empty output.
    """
    scored = _with_score(documents, "score", model, text)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Keep the rows that ``score_quality`` predicts to be high quality, without adding or replacing columns."""
    score_col = unique_column_name(documents, "_score")
    return (
        _with_score(documents, score_col, model, text)
        .where(col(score_col) >= threshold)
        .drop(score_col)
    )


def _with_score(
    documents: DataFrame, output_col: str, model: QualityModel, text: str
) -> DataFrame:
    machine = model.machine
    mean_stats = model.typical
    n_tags = len(model.metadata)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            start = 0
            for words in iter_slices(batch.field("words"), _WORDS_PER_SLICE):
                yield pa.array(
                    machine.probabilities(
                        _to_sparse_rows(
                            batch.slice(start, len(words)), mean_stats, n_tags
                        )
                    )
                )
                start += len(words)

    return with_udf_result(
        documents,
        output_col,
        score,
        _extract_features(sanitize_text(text), _hash_metadata(model.metadata)),
    )


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = (xxhash64(lit(i), value) for i, value in enumerate(metadata))
    return array(
        *(WORD_FEATURES + pmod(hashed, METADATA_FEATURES) for hashed in hashes)
    ).cast("array<int>")


def _extract_features(text: Column, tags: Column) -> Column:
    """Build a struct of a text's distinct hashed ``words``, its ``statistics`` and its hashed metadata ``tags``."""

    def make_features(words: Column, unique_words: Column) -> Column:
        statistics = _compute_text_statistics(text, words, unique_words)
        return struct(
            unique_words.alias("words"),
            statistics.alias("statistics"),
            tags.alias("tags"),
        )

    tokens = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
    hashes = transform(tokens, lambda word: F.hash(word).bitwiseAND(WORD_FEATURES - 1))
    return let(
        hashes,
        lambda words: let(
            array_distinct(words),
            lambda unique_words: make_features(words, unique_words),
        ),
    )


def _compute_text_statistics(
    text: Column, words: Column, unique_words: Column
) -> Column:
    """Compute structural statistics for a text, each ranging from 0 to about 1."""

    def sqrt_ratio(count: Column, total: Column) -> Column:
        return sqrt(count / (total + 1))

    n_bytes = octet_length(text)
    n_words = size(words)
    n_adjacent_repeats = size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    )

    def make_statistics(lines: Column, chars: Column) -> Column:
        return array(
            log1p(n_words) / 16,
            log(size(unique_words) + 2) / log(n_words + 2),
            sqrt_ratio(n_words, n_bytes),
            sqrt_ratio(n_adjacent_repeats, n_words),
            *(
                sqrt_ratio(regexp_count(chars, lit(pattern)), n_bytes)
                for pattern in (_CAPITAL, _SYMBOL, _FULL_STOP)
            ),
            sqrt_ratio(size(lines) - 1, n_bytes),
            sqrt_ratio(size(lines) - size(array_distinct(lines)), size(lines)),
        )

    # Stripping lower-case letters and spaces leaves few characters, so the counts need only one pass over the full text.
    stripped = regexp_replace(text, "[a-z ]+", "")
    return let(
        split(text, "\n"),
        lambda lines: let(stripped, lambda chars: make_statistics(lines, chars)),
    )


def _to_sparse_rows(
    features: pa.StructArray, mean_stats: np.ndarray, n_tags: int
) -> SparseRows:
    """Build the sparse model input, with L2-normalised word features and mean-centred statistics."""
    words, n_words = flatten_lists(features.field("words"))
    statistics = _STATISTICS_SCALE * (
        _to_matrix(features.field("statistics"), _N_STATISTICS) - mean_stats
    )
    tags = _to_matrix(features.field("tags"), n_tags)
    stat_indices = np.broadcast_to(
        _STATISTICS_OFFSET + np.arange(_N_STATISTICS), statistics.shape
    )
    row_ends = np.repeat(np.cumsum(n_words), _N_STATISTICS + n_tags)
    word_values = np.repeat(
        1 / np.sqrt(np.maximum(n_words, 1), dtype=np.float32), n_words
    )
    return SparseRows(
        np.insert(words, row_ends, np.hstack([stat_indices, tags]).ravel()),
        np.insert(
            word_values,
            row_ends,
            np.hstack([statistics, np.full(tags.shape, 0.25)]).ravel(),
        ),
        n_words + _N_STATISTICS + n_tags,
    )


def _to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return flatten_lists(lists)[0].reshape(len(lists), width)
