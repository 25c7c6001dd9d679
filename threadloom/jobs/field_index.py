"""An inverted index over every top-level field of raw archive records.

Each run of ``index_archives`` writes a full generation: ``quarantine/batch=N`` and then ``postings/batch=N``,
bucketed by term hash and sorted by term and field. Readers see only the latest committed generation, so
each run is atomic. An index supports one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from threadloom.jobs.documents import ArchiveReader
from threadloom.operators import field_postings, postings, records
from threadloom.sources.archives import (
    collect_archive_names,
    listed_archives,
    read_once,
)
from threadloom.sources.batches import BATCH_COLUMN, BatchTable
from threadloom.sources.buckets import (
    BUCKET_COLUMN,
    estimate_bucket_count,
    repartition_by_bucket,
    prune_buckets,
)


class FieldIndex:
    """A field-level inverted index stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._blocks = BatchTable(spark, f"{path}/postings")
        self._quarantine = BatchTable(spark, f"{path}/quarantine")

    def index_archives(
        self,
        manifest: DataFrame,
        archive_reader: ArchiveReader,
        buckets: int | None = None,
    ) -> None:
        """Rebuild the index from the listed archives, deduplicating records by id. Other archives are not read.

        For duplicate ids, the last line of the earliest-listed archive is kept. Rerunning with the
        same input produces the same postings.
        """
        archives = listed_archives(manifest)
        generation = max(self._blocks.finished(), default=-1) + 1
        with read_once(
            records.parse_ids(archive_reader(collect_archive_names(archives)))
        ) as parsed:
            self._quarantine.write(generation, records.get_rejected_lines(parsed))
            precedence = ["placement", desc("line_id")]
            deduplicated = records.deduplicate_by_precedence(
                records.get_valid_records(parsed),
                archives,
                ["id"],
                precedence,
                ["id", "line_text"],
            )
            blocks = field_postings.build_field_posting_blocks(deduplicated)
            bucketed = repartition_by_bucket(
                blocks, ["term", "field"], estimate_bucket_count(parsed, buckets)
            )
            self._blocks.write(generation, bucketed, [BUCKET_COLUMN])

    def postings(self) -> DataFrame:
        """Return the ``(field, term, doc_id, tf)`` postings of every indexed record."""
        return _unpack_postings(self._stored_blocks())

    def quarantined(self) -> DataFrame:
        """Return the rejected lines of the indexed archives, with the rejection reason."""
        return self._quarantine.read(numbers=[self._generation()]).drop(BATCH_COLUMN)

    def find(self, criteria: Sequence[tuple[str, str]]) -> DataFrame:
        """Return the ``doc_id`` of each record that contains all terms of every ``(field, text)`` pair.

        Only the buckets for those terms are read. A query with no terms returns no rows.
        """
        terms = field_postings.extract_query_terms(
            self.spark.createDataFrame(list(criteria), "field string, text string")
        )
        field_terms = terms.collect()
        predicate = lit(False)
        for field, term in field_terms:
            predicate |= (col("term") == term) & (col("field") == field)
        hits = _unpack_postings(
            prune_buckets(self._stored_blocks(), terms.select("term")).where(predicate)
        )
        return (
            hits.groupBy("doc_id")
            .count()
            .where(col("count") == len(field_terms))
            .select("doc_id")
        )

    def _stored_blocks(self) -> DataFrame:
        schema = StructType(
            [*field_postings.BLOCK_SCHEMA, StructField(BUCKET_COLUMN, IntegerType())]
        )
        return self._blocks.read(schema, [self._generation()])

    def _generation(self) -> int:
        committed = self._blocks.finished()
        if not committed:
            raise FileNotFoundError(f"there is no field index at {self.path}")
        return committed[-1]


def _unpack_postings(blocks: DataFrame) -> DataFrame:
    return postings.explode_postings(blocks).select("field", "term", "doc_id", "tf")
