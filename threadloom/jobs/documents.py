"""Export raw archive records for search, either as bulk-upload batches or into a document store."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when
from pyspark.sql.types import LongType

from threadloom.functions.names import safe_partition_value
from threadloom.jobs.quarantine import write_with_quarantine
from threadloom.operators import records
from threadloom.operators.partitioning import join_skewed
from threadloom.operators.ranking import first_per_key
from threadloom.schema import string_schema
from threadloom.sources import bulk
from threadloom.sources.archives import (
    collect_archive_names,
    listed_archives,
    read_once,
)
from threadloom.sources.batches import BATCH_COLUMN, BatchTable
from threadloom.sources.keyed import KeyedTable
from threadloom.sources.scratch import write_snapshot
from threadloom.sources.tables import prepare_output_paths

log = logging.getLogger(__name__)

# Returns the ``(file_name, line_id, line_text)`` rows of the named archives, like ``read_archives``.
ArchiveReader = Callable[[Sequence[str]], DataFrame]

# Bounds the work lost in a crash. Each step has a fixed overhead of a few jobs, which matters only for tiny archives.
ARCHIVES_PER_STEP = 8

_DOCUMENT_SCHEMA = string_schema("doc_id", "file_name", "source_line").add(
    "placement", LongType()
)
_PROGRESS_SCHEMA = (
    string_schema("file_name").add("n_lines", LongType()).add("n_records", LongType())
)


def make_table_archive_reader(lines: DataFrame) -> ArchiveReader:
    """Return an ``ArchiveReader`` backed by a DataFrame of archive lines."""
    return lambda names: lines.where(col("file_name").isin(list(names)))


def export_bulk(
    manifest: DataFrame,
    archive_reader: ArchiveReader,
    output_dir: str,
    quarantine_path: str,
    index_name: str,
    batch_size: int = bulk.BATCH_SIZE,
    replace: bool = False,
) -> None:
    """Write the records of the listed archives as bulk-upload batches for ``index_name``, partitioned by archive.

    There is no shuffle, so the last batch of each task may be smaller than ``batch_size``.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    parsed = records.parse_ids(
        archive_reader(collect_archive_names(listed_archives(manifest)))
    )
    prepare_output_paths(
        manifest.sparkSession, output_dir, quarantine_path, replace=replace
    )
    partition_value = when(
        col("reason").isNull(), safe_partition_value("file_name")
    ).otherwise(col("file_name"))
    write_with_quarantine(
        parsed.withColumns(
            {"pair": bulk.format_bulk_entry(index_name), "file_name": partition_value}
        ),
        output_dir,
        quarantine_path,
        columns=["pair"],
        partition_by="file_name",
        file_format="text",
        maxRecordsPerFile=str(batch_size),
    )


def read_stored_documents(spark: SparkSession, store_path: str) -> DataFrame:
    """Return ``(doc_id, file_name, source_line)`` for every loaded comment."""
    return _store(spark, store_path).read().drop("placement")


def read_load_progress(spark: SparkSession, store_path: str) -> DataFrame:
    """Return ``(file_name, n_lines, n_records)`` for each fully loaded archive."""
    return (
        _open_progress_table(spark, store_path)
        .read(_PROGRESS_SCHEMA)
        .drop(BATCH_COLUMN)
    )


def load_documents(
    manifest: DataFrame,
    archive_reader: ArchiveReader,
    store_path: str,
    archives_per_step: int = ARCHIVES_PER_STEP,
    max_steps: int | None = None,
) -> int:
    """Load archives in reverse manifest order and return the number of records loaded by this run.

    For duplicate ids, the record from the earliest-listed archive is kept, regardless of load order.
    Each step upserts the documents of a few archives before checkpointing them, so a run that is interrupted
    at any point, or reaches ``max_steps``, can safely be restarted. An empty archive stays pending.
    """
    spark = manifest.sparkSession
    store = _store(spark, store_path)
    progress = _open_progress_table(spark, store_path)
    archives = listed_archives(manifest)
    pending = collect_archive_names(
        archives.join(read_load_progress(spark, store_path), "file_name", "left_anti")
    )[::-1]
    loaded_counts = []
    for start in range(0, len(pending), archives_per_step):
        if len(loaded_counts) == max_steps:
            break
        names = pending[start : start + archives_per_step]
        batch_id = store.next_batch()
        with read_once(records.parse_ids(archive_reader(names))) as parsed:
            counts = write_snapshot(
                records.line_counts(parsed), n_records=F.sum("n_records")
            )
            if counts.totals["n_records"] is None:
                continue
            valid_records = join_skewed(
                records.get_valid_records(parsed), archives, ["file_name"]
            )
            documents = valid_records.withColumnsRenamed(
                {"id": "doc_id", "line_text": "source_line"}
            )
            store.upsert(documents, batch_id, precedence=["placement", desc("line_id")])
        progress.write(batch_id, counts.rows)
        loaded_counts.append(counts.totals["n_records"])
        log.info(
            "loaded %d records from archives %s to %s",
            loaded_counts[-1],
            names[0],
            names[-1],
        )
    return sum(loaded_counts)


def _store(spark: SparkSession, store_path: str) -> KeyedTable:
    def deduplicate_by_manifest_order(
        df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        return first_per_key(df, key_cols, ["placement", desc(BATCH_COLUMN)])

    return KeyedTable(
        spark,
        f"{store_path}/documents",
        _DOCUMENT_SCHEMA,
        ["doc_id"],
        deduplicate_by_manifest_order,
    )


def _open_progress_table(spark: SparkSession, store_path: str) -> BatchTable:
    return BatchTable(spark, f"{store_path}/progress")
