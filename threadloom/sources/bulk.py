"""Bulk-upload batches for a search index: newline-delimited JSON with an action line before each record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    regexp_extract_all,
    struct,
    substring_index,
    to_json,
)

from threadloom.functions.names import safe_partition_value
from threadloom.operators.partitioning import join_skewed
from threadloom.sources import files

BATCH_SIZE = 5000
DOC_TYPE = "posts"


def format_bulk_entry(index_name: str, doc_type: str = DOC_TYPE) -> Column:
    """Concatenate the index action for ``id`` with ``line_text``, so a batch boundary cannot separate them."""
    metadata = struct(
        lit(index_name).alias("_index"),
        lit(doc_type).alias("_type"),
        col("id").alias("_id"),
    )
    return concat_ws("\n", to_json(struct(metadata.alias("index"))), "line_text")


def read_bulk_batches(
    spark: SparkSession, path: str, archives_df: DataFrame | None = None
) -> DataFrame:
    """Read the batches under ``path`` as one row per action/record pair. Each task loads one batch at a time.

    ``file_name`` is the batch's partition value. If ``archives_df`` is given, it is mapped back to the
    original archive name, which differs if it had to be sanitized for use in a path.
    """
    if any(name.startswith("file_name=") for name in files.list_directory(spark, path)):
        batches_df = spark.read.schema("value string, file_name string").text(
            path, wholetext=True
        )
    else:
        batches_df = spark.read.text(path).withColumn("file_name", lit(""))
    pairs_df = batches_df.select(
        "file_name",
        concat_ws("/", "file_name", "_metadata.file_name").alias("batch_name"),
        explode(regexp_extract_all("value", lit(r"([^\n]*+\n[^\n]*+)\n"))).alias(
            "pair"
        ),
    )
    if archives_df is not None:
        name_lookup_df = archives_df.select(
            safe_partition_value("file_name").alias("folder"), "file_name"
        )
        pairs_df = join_skewed(
            pairs_df.withColumnRenamed("file_name", "folder"),
            name_lookup_df,
            ["folder"],
        )
    action = from_json(
        substring_index("pair", "\n", 1),
        "index struct<_index: string, _type: string, _id: string>",
    )
    return pairs_df.withColumn("action", action).select(
        "file_name",
        "batch_name",
        col("action.index._index").alias("index_name"),
        col("action.index._type").alias("doc_type"),
        col("action.index._id").alias("doc_id"),
        substring_index("pair", "\n", -1).alias("source_line"),
    )
