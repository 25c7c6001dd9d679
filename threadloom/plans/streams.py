"""Backfills of the streaming jobs from a dataset, with out-of-order input and restarts between batches."""

from pyspark.sql import DataFrame, SparkSession

from threadloom.jobs.recommend import train_model
from threadloom.jobs.search_index import ATTRIBUTES
from threadloom.operators.interactions import interaction_counts
from threadloom.operators.partitioning import repartition_if_small
from threadloom.operators.postings import term_statistics
from threadloom.plans import dataset
from threadloom.plans import shared_sql as sql
from threadloom.schema import COMMENT_SCHEMA, KEYED_COMMENT_SCHEMA
from threadloom.sources.scratch import materialize, allocate_scratch_path
from threadloom.sources.tables import read_table
from threadloom.streaming.counts import InteractionCounts, TermTrend
from threadloom.streaming.inbox import backfill
from threadloom.streaming.ingest import ArchiveIngest, KeyedUpsert
from threadloom.streaming.recommendations import Recommendations
from threadloom.streaming.replies import ReplyPairs
from threadloom.streaming.search_index import IndexUpdate

_FETCH = ["id", "retrieved_on"]


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming archive lines to the typed comment table with exactly-once semantics.

    Returns each valid line as a typed comment, with its ``line_id`` and archive name. Invalid lines are
    quarantined.
    """
    job = ArchiveIngest(spark, allocate_scratch_path(spark, "archive-ingest"))
    return backfill(job, dataset.archive_lines(spark, data_dir), ["line_id"])


STREAM_ARCHIVE_INGEST_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT line_id, file_name, {sql.typed_fields(COMMENT_SCHEMA)} FROM records WHERE {sql.fields_match_schema(COMMENT_SCHEMA)}"""


def stream_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming comments into the keyed table without overwriting newer records with stale ones.

    Keeps the record with the latest fetch time for each community id and comment id, regardless of arrival
    order. Ties are broken by the highest ``line_id``.
    """
    job = KeyedUpsert(spark, allocate_scratch_path(spark, "keyed-upsert"))
    return backfill(job, dataset.archive_lines(spark, data_dir), ["line_id"])


STREAM_KEYED_UPSERT_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT {sql.typed_fields(KEYED_COMMENT_SCHEMA)} FROM records WHERE subreddit_id IS NOT NULL AND {sql.fields_match_schema(KEYED_COMMENT_SCHEMA)}
QUALIFY row_number() OVER (PARTITION BY subreddit_id, id ORDER BY retrieved_on DESC NULLS LAST, line_id DESC) = 1"""


def stream_reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the reply-pair table, including replies that arrive before their parents.

    The final table has the same pairs as ``reply_pairs``, with the ids and authors of both comments and the
    reply's score.
    """
    comments = _read_fetches(
        spark, data_dir, "name", "parent_id", "subreddit", "author", "score"
    )
    return backfill(
        ReplyPairs(spark, allocate_scratch_path(spark, "reply-pairs")), comments, _FETCH
    )


STREAM_REPLY_PAIRS_SQL = """
SELECT p.subreddit, p.name AS orig_id, r.name AS resp_id, p.author AS orig_author, r.author AS resp_author,
       r.score AS resp_score
FROM forum_comments p JOIN forum_comments r ON p.name = r.parent_id"""


def stream_interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update comment counts per author and community, deduplicating refetched comments.

    Returns one row per non-deleted author and community, with the latest fetch time. Small communities are
    kept because they may become popular later.
    """
    job = InteractionCounts(spark, allocate_scratch_path(spark, "interaction-counts"))
    return backfill(job, _read_fetches(spark, data_dir, "author", "subreddit"), _FETCH)


STREAM_INTERACTION_COUNTS_SQL = """
SELECT author, subreddit, count(DISTINCT id) AS n_comments, max(retrieved_on) AS last_retrieved_on
FROM forum_comments WHERE author <> '[deleted]' AND subreddit <> '[deleted]' GROUP BY 1, 2"""


def stream_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily mention counts for the tracked terms, including late-arriving comments.

    Returns one row per term and UTC day with at least one mention. Refetched comments are counted once, and
    edits do not retract earlier mentions.
    """
    job = TermTrend(
        spark,
        allocate_scratch_path(spark, "term-trend"),
        materialize(dataset.vocabulary(spark, data_dir)),
    )
    return backfill(
        job,
        repartition_if_small(_read_fetches(spark, data_dir, "created_utc", "body")),
        _FETCH,
    )


STREAM_TERM_TREND_SQL = f"""
WITH {sql.SEARCH_TERMS_CTE}
SELECT term, utc_date, count(DISTINCT id) AS n_comments
FROM (SELECT id, {sql.utc_date('created_utc')} AS utc_date, unnest({sql.tokens('body')}) AS term FROM forum_comments)
JOIN terms USING (term) WHERE utc_date IS NOT NULL GROUP BY 1, 2"""


def stream_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the search index, applying edits and deletions, and return its term statistics.

    Only the latest body of each comment is indexed. The result has the comment count and occurrence count
    for each indexed term.
    """
    job = IndexUpdate(spark, allocate_scratch_path(spark, "index-update"))
    comments = dataset.read_comment_texts(spark, data_dir).select(*ATTRIBUTES, "body")
    return term_statistics(backfill(job, comments, _FETCH))


STREAM_INDEX_UPDATE_SQL = f"""
WITH {sql.LATEST_COMMENTS_CTE}
SELECT term, count(DISTINCT id) AS n_comments, count(*) AS n_occurrences
FROM (SELECT id, unnest({sql.tokens('body')}) AS term FROM latest) GROUP BY 1"""


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of recommendation requests from a model that is trained and saved once.

    User factors are computed by fold-in against the fixed community factors, so no retraining is needed. Each
    request with a known favourite gets the top 30 communities, excluding its favourites.
    """
    model = train_model(
        interaction_counts(dataset.comments(spark, data_dir)),
        allocate_scratch_path(spark, "factors"),
    )
    job = Recommendations(spark, allocate_scratch_path(spark, "recommendations"), model)
    return backfill(
        job, read_table(spark, data_dir, "recommend_requests"), ["request_id"]
    )


def _read_fetches(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return dataset.comments(spark, data_dir).select(*_FETCH, *columns)
