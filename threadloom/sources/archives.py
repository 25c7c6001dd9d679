"""Readers and writers for raw JSON Lines archives and their manifests.

An archive is either a file, such as ``rc-2015-01.bz2``, or a partition directory of part files, such as
``file_name=rc-2015-01.bz2``. The compression codec is inferred from the file extension. bzip2 is splittable,
so multiple tasks can read a large archive in parallel.
"""

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    shiftleft,
    split,
    struct,
    url_decode,
)

from threadloom.functions.names import safe_partition_value
from threadloom.operators.partitioning import cluster_for_write
from threadloom.session import configured
from threadloom.sources import files
from threadloom.sources.scratch import write_snapshot

_FOLDER_PREFIX = "file_name="
_SPLIT_START = "split_start"

# Archive names are collected to the driver to build read paths; this limit bounds their memory use.
MAX_LISTED_ARCHIVES = 1_000_000

# By default Spark estimates the cost of opening a file at 4 MB, so it packs the largest few of many
# archives into one task. Compressed JSON costs far more per byte to process than that estimate assumes.
EVEN_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "16k"}


def write_archives(lines: DataFrame, folder: str, compression: str = "bzip2") -> None:
    """Write ``(file_name, line_id, line_text)`` rows as archives, ordered by ``line_id``.

    Archive names are sanitized with ``safe_partition_value``.
    """
    sanitized_df = lines.withColumn("file_name", safe_partition_value("file_name"))
    sorted_df = cluster_for_write(sanitized_df, "file_name", "line_id").select(
        "file_name", "line_text"
    )
    sorted_df.write.partitionBy("file_name").text(folder, compression=compression)


def read_archives(
    spark: SparkSession, folder: str, names: Collection[str] | None = None
) -> DataFrame:
    """Read ``(file_name, line_id, line_text)`` rows from all archives in a directory, or only those in ``names``.

    Other archives are not opened, and names with no matching archive are ignored. ``line_id`` is a
    ``(part, offset, row)`` struct that increases monotonically within an archive.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    requested_names = None if names is None else set(names)
    file_paths, partition_dirs = [], []
    for entry in files.list_directory(spark, folder):
        is_partition_dir = entry.startswith(_FOLDER_PREFIX)
        name = (
            unquote(entry.removeprefix(_FOLDER_PREFIX)) if is_partition_dir else entry
        )
        if not entry.startswith(("_", ".")) and (
            requested_names is None or name in requested_names
        ):
            (partition_dirs if is_partition_dir else file_paths).append(
                f"{folder}/{_escape_glob(entry)}"
            )

    scans = []
    if partition_dirs:
        reader = spark.read.schema("value string, file_name string").option(
            "basePath", folder
        )
        scans.append(
            _select_line_columns(
                reader.text(partition_dirs, lineSep="\n"),
                coalesce("file_name", lit("")),
            )
        )
    if file_paths or not partition_dirs:
        scans.append(
            _select_line_columns(
                spark.read.text(file_paths, lineSep="\n"), _decoded_file_name()
            )
        )
    return scans[0] if len(scans) == 1 else scans[0].union(scans[1])


@contextmanager
def read_once(parsed: DataFrame) -> Iterator[DataFrame]:
    """Materialize parsed archive lines using balanced splits, so multiple passes decompress and parse only once.

    The snapshot is a table in shared storage, so each pass benefits from column pruning and executor loss
    causes no recomputation. It is discarded on exit.
    """
    with configured(parsed.sparkSession, EVEN_SPLIT_SETTINGS):
        snapshot = write_snapshot(parsed)
    try:
        yield snapshot.rows
    finally:
        snapshot.discard()


def stream_archives(
    spark: SparkSession, folder: str, archives_per_batch: int = 12
) -> DataFrame:
    """Stream lines from archive files as they arrive in a directory. Use ``with_line_ids`` to add ids per batch."""
    text_df = spark.readStream.option("maxFilesPerTrigger", archives_per_batch).text(
        folder, lineSep="\n"
    )
    split_start = col("_metadata.file_block_start").alias(_SPLIT_START)
    return text_df.select(
        split_start,
        _decoded_file_name().alias("file_name"),
        col("value").alias("line_text"),
    )


def with_line_ids(batch_df: DataFrame) -> DataFrame:
    """Add a ``line_id`` that increases within each file to a micro-batch from ``stream_archives``.

    Batches from other sources are returned unchanged.
    """
    if _SPLIT_START not in batch_df.columns:
        return batch_df
    # Split offsets are at least 8 KB apart, so the shift leaves room for the 33-bit per-partition row counter.
    line_id = shiftleft(_SPLIT_START, 20) + monotonically_increasing_id().bitwiseAND(
        2**33 - 1
    )
    return batch_df.select(line_id.alias("line_id"), "file_name", "line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain or compressed text file, or a directory of them, into a ``line_text`` column."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).toDF(
        "line_text"
    )


def write_lines(lines: DataFrame, folder: str, compression: str | None = None) -> None:
    """Export the ``line_text`` column as text files."""
    lines.select("line_text").write.text(folder, compression=compression)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(entry_no, file_name)`` rows from a text file that lists one archive per line."""
    entries = posexplode(split("value", r"\r?\n")).alias("position", "file_name")
    entries_df = spark.read.text(path, wholetext=True).select(entries)
    return entries_df.select(
        (col("position") + 1).cast("bigint").alias("entry_no"), "file_name"
    )


def listed_archives(manifest: DataFrame) -> DataFrame:
    """Deduplicate non-empty manifest entries by archive name, keeping the last entry number as ``placement``."""
    non_empty_df = manifest.where(col("file_name") != "")
    return non_empty_df.groupBy("file_name").agg(F.max("entry_no").alias("placement"))


def collect_archive_names(archives_df: DataFrame) -> list[str]:
    """Collect the archive names from a ``listed_archives`` result, in manifest order."""
    rows = archives_df.limit(MAX_LISTED_ARCHIVES + 1).collect()
    if len(rows) > MAX_LISTED_ARCHIVES:
        raise ValueError(
            f"a manifest may list {MAX_LISTED_ARCHIVES} archives at most; split it"
        )
    return [row.file_name for row in sorted(rows, key=lambda row: row.placement)]


def _select_line_columns(text_df: DataFrame, file_name: Column) -> DataFrame:
    position = struct(
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("row"),
    )
    return text_df.select(
        file_name.alias("file_name"),
        position.alias("line_id"),
        col("value").alias("line_text"),
    )


def _decoded_file_name() -> Column:
    """Decode the source file name. Spark URL-encodes file names but leaves plus signs unescaped."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def _escape_glob(name: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", name)
