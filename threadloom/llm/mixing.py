"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its target size in the mixture divided by its input size. Each document is
repeated a Poisson-distributed number of times with that mean, so every source meets its share in expectation.
All randomness comes from hashing the document and the seed, so retried tasks produce the same rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from threadloom.llm.arrays import collection_literal, count_below, let, prefix_scan
from threadloom.llm.columns import unique_column_name
from threadloom.sources.scratch import materialize, write_snapshot

# A document with more copies than this is replicated across multiple tasks.
COPIES_PER_TASK = 1024

# Counts more than this many standard deviations from the mean have a probability below the hash's resolution.
_MAX_STD_DEVIATIONS = 10


def compute_repetition_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    source: str = "source",
    size: str | None = None,
) -> DataFrame:
    """Compute the input ``size``, target ``share`` and repetition ``rate`` of each ``source``.

    Shares are ``weights`` normalised over the sources present; unlisted sources get zero. Without ``weights``,
    shares are proportional to source size raised to ``exponent``, which upsamples small sources. The mixture is
    ``epochs`` times the size of the input. ``size`` names a column such as a token count, in which nulls and
    values below 1 count as 1; by default, documents are counted. Null is treated as a regular source.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("weights and epochs must not be negative")
    doc_size = greatest(col(size).cast("bigint"), lit(1)) if size else lit(1)
    sizes = documents.groupBy(col(source).cast("string").alias("source")).agg(
        F.sum(doc_size).alias("size")
    )
    weight = (
        F.pow("size", exponent) if weights is None else _lookup_source_weight(weights)
    )
    # Sum as decimals so that the total does not depend on row order.
    total_weight = F.sum(col("weight").cast("decimal(38, 18)"))
    snapshot = write_snapshot(
        sizes.withColumn("weight", weight), size=F.sum("size"), weight=total_weight
    )
    share = col("weight") / float(snapshot.totals["weight"] or 1)
    rate = share * epochs * float(snapshot.totals["size"] or 0) / col("size")
    return snapshot.rows.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def replicate(
    documents: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replicate each document at its source's ``rate`` and globally shuffle the copies.

    ``copy`` is the zero-based copy index. Rows are sorted across all partitions by the random ``shuffle_key``,
    and sorting by it restores that order. The copy count is sampled from a hash of ``key`` and the full ``text``,
    either of which may be null or empty. Rows with duplicate keys, including exact duplicates, are sampled and
    shuffled independently. Sources without a rate are dropped, and empty input produces empty output. Existing
    ``copy`` and ``shuffle_key`` columns are overwritten.
    """
    poisson_tables = rates.select(
        struct("source").alias("source"),
        _build_poisson_table(col("rate")).alias("table"),
    )
    snapshot = write_snapshot(
        poisson_tables, most=F.max(col("table.fewest") + F.size("table.cumulative"))
    )
    lookup_col, draw_col, salt_col = (
        unique_column_name(documents, name) for name in ("_entry", "_draw", "_twin")
    )
    lookup_df = snapshot.rows.select(struct("source", "table").alias(lookup_col))
    join_key = struct(col(source).cast("string").alias("source"))
    joined_df = _disambiguate_duplicate_keys(documents, key, salt_col).join(
        lookup_df, join_key == col(lookup_col)["source"]
    )

    row_hash = xxhash64(lit(seed), key, text, salt_col)
    count = _poisson_quantile(
        col(lookup_col)["table"], (shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    )
    sampled_df = joined_df.withColumn(
        draw_col, explode(array(struct(row_hash.alias("hash"), count.alias("count"))))
    )
    copies_df = _repeat_rows(
        sampled_df.drop(lookup_col, salt_col),
        draw_col,
        "copy",
        snapshot.totals["most"] or 0,
    )
    keyed_df = copies_df.withColumn(
        "shuffle_key", shiftrightunsigned(xxhash64(col(draw_col)["hash"], "copy"), 1)
    )

    # Shuffle keys are uniform, so equal-width range partitions are balanced without a global sort's sampling pass.
    n_partitions = _get_shuffle_partitions(documents)
    partition_id = shiftright(shiftright("shuffle_key", 32) * n_partitions, 31).cast(
        "int"
    )
    return (
        keyed_df.drop(draw_col)
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("shuffle_key")
    )


def _disambiguate_duplicate_keys(
    documents: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Add ``salt_col``: null for rows with a unique key, and a distinct hash for each row with a duplicate key.

    Exact duplicates are interchangeable, so they are counted and then regenerated with sequence numbers. A task
    thus receives at most one of them from each partition, and the result does not depend on input partitioning.
    """
    key_counts = documents.groupBy(xxhash64(key).alias(salt_col)).count()
    duplicate_keys = write_snapshot(
        key_counts.where(col("count") > 1), most=F.max("count")
    )
    null_salt = lit(None).cast("bigint")
    if not duplicate_keys.totals["most"]:
        duplicate_keys.discard()
        return documents.withColumn(salt_col, null_salt)
    hashed_df = documents.withColumn(salt_col, xxhash64(key))
    unique_df, duplicates_df = (
        hashed_df.join(duplicate_keys.rows, salt_col, how).drop(salt_col)
        for how in ("left_anti", "left_semi")
    )

    # JSON distinguishes null from "null", and the string cast preserves the microseconds that JSON drops.
    digest = sha2(concat(to_json("row"), col("row").cast("string")), 256)
    grouped = duplicates_df.select(struct("*").alias("row")).groupBy(
        digest.alias("hash")
    )
    counts_df = grouped.agg(first("row").alias("row"), F.count("*").alias("count"))
    counts_df = materialize(
        counts_df.select("row.*", struct("hash", "count").alias(salt_col))
    )
    index_col = unique_column_name(documents, "_number")
    indexed_df = _repeat_rows(
        counts_df, salt_col, index_col, duplicate_keys.totals["most"]
    )
    salted_df = indexed_df.withColumn(
        salt_col, xxhash64(col(salt_col)["hash"], index_col)
    ).drop(index_col)
    return unique_df.withColumn(salt_col, null_salt).union(salted_df)


def _repeat_rows(
    df: DataFrame, draw_col: str, index_col: str, max_count: int
) -> DataFrame:
    """Repeat rows by the ``(hash, count)`` struct in ``draw_col``, indexed from 0. Assumes ``count <= max_count``."""
    start_col = unique_column_name(df, "_first")
    count = col(draw_col)["count"]
    chunks_df = df.withColumn(
        start_col, explode(_exclusive_range(lit(0), count, COPIES_PER_TASK))
    )
    if max_count > COPIES_PER_TASK:
        chunks_df = chunks_df.repartition(
            _get_shuffle_partitions(df), draw_col, start_col
        )
    copy_indices = _exclusive_range(
        col(start_col), least(count, col(start_col) + COPIES_PER_TASK)
    )
    return chunks_df.withColumn(index_col, explode(copy_indices)).drop(start_col)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    weight_map = collection_literal(
        {name: weight for name, weight in weights.items() if name is not None},
        "map<string, double>",
    )
    source_weight = coalesce(try_element_at(weight_map, col("source")), lit(0.0))
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def _build_poisson_table(mean: Column) -> Column:
    """Build an unnormalised Poisson CDF: the ``cumulative`` weights of the counts starting at ``fewest``.

    Each count's weight is ``mean / count`` times the previous weight. Working in log space from
    ``fewest`` keeps the table short and avoids underflow for any mean.
    """
    margin = _MAX_STD_DEVIATIONS * (sqrt(mean) + 2)
    min_count = greatest(floor(mean - margin), lit(0))
    log_ratios = transform(
        sequence(min_count + 1, ceil(mean + margin)), lambda count: log(mean / count)
    )
    weights = array_prepend(
        transform(prefix_scan(log_ratios), lambda log_weight: exp(log_weight)), 1.0
    )
    cumulative = when(mean > 0, prefix_scan(weights)).otherwise(array(lit(1.0)))
    return struct(min_count.alias("fewest"), cumulative.alias("cumulative"))


def _poisson_quantile(table: Column, probability: Column) -> Column:
    cumulative = table["cumulative"]
    return table["fewest"] + let(
        probability * element_at(cumulative, -1),
        lambda mass: count_below(cumulative, mass),
    )


def _exclusive_range(start: Column, stop: Column, step: int = 1) -> Column:
    return when(stop > start, sequence(start, stop - 1, lit(step)))
