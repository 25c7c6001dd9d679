"""Data profiling for raw archives before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from threadloom.functions.json_text import with_json_kinds
from threadloom.functions.numbers import zero_if_null
from threadloom.operators.ranking import with_row_number
from threadloom.operators.records import line_counts, parse_ids
from threadloom.sources.bulk import BATCH_SIZE
from threadloom.sources.scratch import materialize


def json_key_profile(lines: DataFrame) -> DataFrame:
    """Count occurrences of each top-level JSON key by value type in ``(dataset, line_text)`` rows.

    ``share`` is relative to the number of lines in the dataset that are JSON objects.
    """
    objects = with_json_kinds(lines, "kinds", col("line_text"))
    # Append a null-key sentinel to every object to count the objects in the same pass.
    sentinel = struct(
        *(lit(None).cast("string").alias(name) for name in ("json_key", "json_kind"))
    )
    entries = objects.select("dataset", inline(array_append("kinds", sentinel)))
    counts = materialize(
        entries.groupBy("dataset", "json_key", "json_kind").agg(
            count("*").alias("n_lines")
        )
    )

    totals = counts.where(col("json_key").isNull()).select(
        "dataset", col("n_lines").alias("n_objects")
    )
    key_counts = counts.where(col("json_key").isNotNull()).join(totals, "dataset")
    return key_counts.withColumn("share", col("n_lines") / col("n_objects")).drop(
        "n_objects"
    )


def reconcile_manifest(
    lines: DataFrame, manifest: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count lines, records and upload batches for every archive in ``lines`` or ``manifest``.

    ``load_order`` is the order in which the manifest's archives are loaded into the index, newest first.
    """
    counts = line_counts(parse_ids(lines))
    is_listed = col("load_order").isNotNull()
    n_batches = when(is_listed, ceil(col("n_records") / batch_size))
    return counts.join(
        with_row_number(manifest, [desc("placement")], "load_order"),
        "file_name",
        "full",
    ).select(
        "file_name",
        is_listed.alias("listed"),
        col("load_order").cast("int"),
        zero_if_null("n_lines").alias("n_lines"),
        zero_if_null("n_records").alias("n_records"),
        zero_if_null(n_batches).alias("n_batches"),
    )
