"""A persistent inverted index that answers queries without rescanning comment bodies.

Each batch of comments is written as a numbered segment with three parts:

- ``documents/batch=N``: the ``ATTRIBUTES`` of the indexed comment versions, and which of them replace an
  earlier version, bucketed by id;
- ``postings/batch=N``: their posting blocks, bucketed by term hash and sorted by term;
- ``commits/N.json``: index-wide totals. This file is written last and commits the segment.

Appending a segment never reads or rewrites existing postings. Postings of replaced versions are filtered
out at read time and dropped from the files at the next compaction. An index supports one writer at a time.
"""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, count, lit, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from threadloom.functions.numbers import zero_if_null
from threadloom.operators import facets, postings
from threadloom.operators.comments import deduplicate_comments
from threadloom.operators.partitioning import narrowed
from threadloom.operators.search import (
    TOP_HITS,
    CorpusSize,
    match_documents,
    rank_by_popularity,
    rank_by_relevance,
)
from threadloom.operators.terms import (
    SMALL_VOCABULARY,
    build_search_vocabulary,
    with_terms,
)
from threadloom.operators.trends import term_trend_from_documents
from threadloom.schema import COMMENT_SCHEMA
from threadloom.sources import files
from threadloom.sources.batches import BATCH_COLUMN, BatchTable
from threadloom.sources.buckets import (
    BUCKET_COLUMN,
    estimate_bucket_count,
    id_prefix,
    repartition_by_bucket,
    prune_buckets,
)
from threadloom.sources.scratch import write_snapshot
from threadloom.sources.tables import prepare_output_paths

# The index is compacted when the ratio of replaced to current comment versions exceeds this threshold.
MAX_REPLACED_SHARE = 0.25

# Comment columns stored for filtering searches, ranking by popularity and charting trends.
ATTRIBUTES = [
    "id",
    "retrieved_on",
    "subreddit",
    "author",
    "created_utc",
    "ups",
    "gilded",
]

_STORED_BLOCK = StructType(
    [*postings.BLOCK_SCHEMA, StructField(BUCKET_COLUMN, IntegerType())]
)
_LENGTHS = ["doc_length", "replaced_length"]
_DOCUMENT = StructType(
    [
        *(COMMENT_SCHEMA[name] for name in ATTRIBUTES),
        *(StructField(name, IntegerType()) for name in (*_LENGTHS, BUCKET_COLUMN)),
    ]
)


@dataclass(frozen=True)
class _IndexCommit:
    """Index metadata and totals as of ``last_segment``."""

    field: str
    first_segment: int = 0
    last_segment: int = -1
    last_batch: int = -1
    n_comments: int = 0
    n_tokens: int = 0
    n_replaced: int = 0

    @property
    def segments(self) -> range:
        return range(self.first_segment, self.last_segment + 1)


class SearchIndex:
    """An inverted index of the latest version of each comment, stored under ``path``.

    ``field`` is the text column to index; an existing index keeps the field it was created with. Each
    segment's bucket count scales with its size, with ``buckets`` as the minimum.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        field: str = "body",
    ):
        self.spark = spark
        self.path = path
        self._buckets = buckets
        self._empty = _IndexCommit(field)
        self._documents = BatchTable(spark, f"{path}/documents")
        self._blocks = BatchTable(spark, f"{path}/postings")

    def add(self, comments: DataFrame, batch: int | None = None) -> None:
        """Index new comments and newer versions of indexed ones. Replaying a ``batch`` number is a no-op."""
        last_commit = self._last_commit()
        if batch is not None and batch <= last_commit.last_batch:
            return
        incoming = comments.select(*ATTRIBUTES, col(last_commit.field).alias("body"))
        # Read and tokenise each text once; the segment's documents and postings both come from this snapshot.
        snapshot = write_snapshot(
            with_terms(self._newer_fetches(incoming, last_commit)),
            n_added=count("*"),
            n_replaced=count("replaced_length"),
            token_change=zero_if_null(
                F.sum(col("doc_length") - zero_if_null("replaced_length"))
            ),
        )
        segment = last_commit.last_segment + 1
        self._write(
            segment, snapshot.rows, postings.build_posting_blocks(snapshot.rows)
        )
        snapshot.discard()

        n_added, n_replaced, token_change = (
            snapshot.totals[name] for name in ("n_added", "n_replaced", "token_change")
        )
        new_commit = replace(
            last_commit,
            last_segment=segment,
            last_batch=last_commit.last_batch if batch is None else batch,
            n_comments=last_commit.n_comments + n_added - n_replaced,
            n_tokens=last_commit.n_tokens + token_change,
            n_replaced=last_commit.n_replaced + n_replaced,
        )
        self._commit(new_commit)
        if new_commit.n_replaced > MAX_REPLACED_SHARE * new_commit.n_comments:
            self.compact()

    def compact(self) -> None:
        """Merge the current postings into one segment, so that reads can skip the earlier segments."""
        last_commit = self._last_commit()
        if len(last_commit.segments) <= 1:
            return
        segment = last_commit.last_segment + 1
        documents = self._current_documents(last_commit).withColumn(
            "replaced_length", lit(None).cast("int")
        )
        self._write(
            segment,
            documents,
            postings.pack_postings(self.postings(), last_commit.n_comments),
        )
        self._commit(
            replace(
                last_commit, first_segment=segment, last_segment=segment, n_replaced=0
            )
        )

    def postings(self) -> DataFrame:
        """Return the ``(term, id, tf, doc_length)`` postings of every indexed comment."""
        commit = self._last_commit()
        return self._current(self._blocks.read(_STORED_BLOCK, commit.segments), commit)

    def search(
        self, queries: DataFrame, k: int = TOP_HITS, where: Column | None = None
    ) -> DataFrame:
        """Return the ``k`` most relevant comments per query, among those whose ``ATTRIBUTES`` satisfy ``where``."""
        commit = self._existing_commit()
        candidate_ids = (
            None
            if where is None
            else self._current_documents(commit).where(where).select("id")
        )
        corpus_size = CorpusSize(commit.n_comments, commit.n_tokens)
        return rank_by_relevance(
            self._hits(build_search_vocabulary(queries), commit),
            corpus_size,
            queries,
            k,
            candidate_ids,
        )

    def search_popular(self, queries: DataFrame, k: int = TOP_HITS) -> DataFrame:
        """Compute ``operators.search.search_popular`` from the index, without reading comment text."""
        return rank_by_popularity(
            self._with_terms(build_search_vocabulary(queries), "inner"), queries, k
        )

    def matches(self, queries: DataFrame, where: Column | None = None) -> DataFrame:
        """Return all matches for each query with their ``ATTRIBUTES``.

        ``where`` is an optional filter, such as one from ``facets.build_facet_filter``.
        """
        documents = self._with_terms(build_search_vocabulary(queries), "inner").drop(
            *_LENGTHS
        )
        return match_documents(
            documents if where is None else documents.where(where), queries
        )

    def dashboard(
        self, queries: DataFrame, period: str = "month", where: Column | None = None
    ) -> DataFrame:
        """Compute ``facets.dashboard`` for the comments that satisfy ``where``, without reading comment text."""
        documents = self._current_documents(self._existing_commit())
        filtered = documents if where is None else documents.where(where)
        return facets.dashboard(self.matches(queries, where), filtered, period)

    def trend(self, vocabulary: DataFrame, period: str = "month") -> DataFrame:
        """Compute ``operators.trends.term_trend`` from the index, without reading comment text."""
        return term_trend_from_documents(
            self._with_terms(vocabulary, "left"), vocabulary, period
        )

    def _hits(self, vocabulary: DataFrame, commit: _IndexCommit) -> DataFrame:
        """Return the current postings for the terms in ``vocabulary``, reading only their buckets."""
        blocks = prune_buckets(
            self._blocks.read(_STORED_BLOCK, commit.segments), vocabulary.select("term")
        )
        query_terms = [
            row.term
            for row in vocabulary.select("term").limit(SMALL_VOCABULARY + 1).collect()
        ]
        if len(query_terms) <= SMALL_VOCABULARY:
            return self._current(blocks.where(col("term").isin(query_terms)), commit)
        return self._current(blocks.join(vocabulary, "term", "left_semi"), commit)

    def _with_terms(self, vocabulary: DataFrame, join_type: str) -> DataFrame:
        """Return the current documents with a ``terms`` array of the vocabulary terms that each contains."""
        commit = self._existing_commit()
        terms_by_id = (
            self._hits(vocabulary, commit)
            .groupBy("id")
            .agg(collect_list("term").alias("terms"))
        )
        return (
            self._current_documents(commit)
            .join(terms_by_id, "id", join_type)
            .withColumn("terms", coalesce("terms", array()))
        )

    def _current_documents(self, commit: _IndexCommit) -> DataFrame:
        return self._without_replaced(
            self._documents.read(_DOCUMENT, commit.segments), commit
        )

    def _newer_fetches(self, incoming: DataFrame, commit: _IndexCommit) -> DataFrame:
        """Return the latest incoming version of each comment, unless the same or a newer one is already indexed."""
        latest = deduplicate_comments(incoming)
        if not commit.segments:
            return latest.withColumn("replaced_length", lit(None).cast("int"))
        candidates = prune_buckets(
            self._documents.read(_DOCUMENT, commit.segments),
            incoming.select(id_prefix("id")),
        )
        existing = narrowed(candidates, ["id"], incoming.select("id"))
        indexed = deduplicate_comments(existing).select(
            "id",
            col("retrieved_on").alias("indexed_on"),
            col("doc_length").alias("replaced_length"),
        )
        is_newer = col("replaced_length").isNull() | (
            struct("retrieved_on") > struct("indexed_on")
        )
        return latest.join(indexed, "id", "left").where(is_newer).drop("indexed_on")

    def _current(self, blocks: DataFrame, commit: _IndexCommit) -> DataFrame:
        """Explode ``blocks`` into postings, excluding those of replaced versions."""
        return self._without_replaced(postings.explode_postings(blocks), commit)

    def _without_replaced(self, df: DataFrame, commit: _IndexCommit) -> DataFrame:
        """Drop the rows of versions that a later segment replaced. Predicate pushdown still applies to the result."""
        if commit.n_replaced:
            updates = self._documents.read(_DOCUMENT, commit.segments[1:]).dropna(
                subset="replaced_length"
            )
            replaced_ids = updates.select(
                col("id").alias("replaced_id"), col(BATCH_COLUMN).alias("replaced_in")
            )
            is_stale = (col("id") == col("replaced_id")) & (
                col(BATCH_COLUMN) < col("replaced_in")
            )
            df = df.join(replaced_ids, is_stale, "left_anti")
        return df.drop(BATCH_COLUMN, BUCKET_COLUMN)

    def _write(self, segment: int, documents: DataFrame, blocks: DataFrame) -> None:
        buckets = estimate_bucket_count(blocks, self._buckets)
        keyed_documents = documents.select(
            id_prefix("id").alias("stem"), *ATTRIBUTES, *_LENGTHS
        )
        self._documents.write(
            segment,
            repartition_by_bucket(keyed_documents, ["stem", "id"], buckets).drop(
                "stem"
            ),
            [BUCKET_COLUMN],
        )
        self._blocks.write(
            segment, repartition_by_bucket(blocks, ["term"], buckets), [BUCKET_COLUMN]
        )

    def _existing_commit(self) -> _IndexCommit:
        commit = self._last_commit()
        if not commit.segments:
            raise FileNotFoundError(f"there is no search index at {self.path}")
        return commit

    def _commit(self, commit: _IndexCommit) -> None:
        files.write_json(
            self.spark,
            f"{self.path}/commits/{commit.last_segment:010}.json",
            asdict(commit),
        )

    def _last_commit(self) -> _IndexCommit:
        commit_files = [
            name
            for name in files.list_directory(self.spark, f"{self.path}/commits")
            if name.endswith(".json")
        ]
        return (
            _IndexCommit(
                **files.read_json(self.spark, f"{self.path}/commits/{commit_files[-1]}")
            )
            if commit_files
            else self._empty
        )


def build_index(
    comments: DataFrame,
    index_path: str,
    buckets: int | None = None,
    replace: bool = False,
    field: str = "body",
) -> SearchIndex:
    """Build and save a new index on one text ``field`` of a comment table."""
    prepare_output_paths(comments.sparkSession, index_path, replace=replace)
    index = SearchIndex(comments.sparkSession, index_path, buckets, field)
    index.add(comments)
    return index
