"""CLI commands, defined as functions that take paths and plain values."""

import inspect
import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from threadloom.graph.components import connected_components
from threadloom.graph.pagerank import ITERATIONS, RESET_PROBABILITY, converged_pagerank
from threadloom.graph.strong_components import strongly_connected_components
from threadloom.jobs import documents, influence, ingest, keyed_comments, search_index
from threadloom.jobs import recommend as recommend_jobs
from threadloom.jobs.field_index import FieldIndex
from threadloom.models import recommender, sentiment_classifier
from threadloom.models.factors import FactorModel
from threadloom.models.least_squares import AlsSettings
from threadloom.operators import facets
from threadloom.operators.influence import TOP_AUTHORS, standings
from threadloom.operators.search import TOP_HITS
from threadloom.operators.terms import build_search_vocabulary
from threadloom.plans.catalog import Query, all_queries
from threadloom.schema import COMMENT_SCHEMA, REQUEST_SCHEMA, TABLE_SCHEMAS
from threadloom.sources.archives import read_archives, read_manifest, stream_archives
from threadloom.sources.bulk import BATCH_SIZE
from threadloom.sources.scratch import materialize
from threadloom.sources.tables import prepare_output_paths
from threadloom.sources.tuple_text import read_interactions
from threadloom.streaming.counts import InteractionCounts, TermTrend
from threadloom.streaming.inbox import stream_inbox
from threadloom.streaming.ingest import ArchiveIngest, KeyedUpsert
from threadloom.streaming.job import StreamingJob
from threadloom.streaming.recommendations import Recommendations
from threadloom.streaming.replies import ReplyPairs
from threadloom.streaming.search_index import IndexUpdate

log = logging.getLogger(__name__)

COMMANDS: list[Callable] = []


def command(run: Callable) -> Callable:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(run)
    return run


@command
def describe(name: str | None = None) -> None:
    """List the built-in queries, or describe one by name."""
    if name is not None:
        print(inspect.getdoc(_get_query(name)))
    else:
        print(_format_query_list())


@command
def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query on a dataset directory."""
    return _get_query(name)(spark, data_dir)


@command
def convert_archives(
    spark: SparkSession,
    archive_dir: str,
    table: str,
    quarantine: str,
    replace: bool = False,
) -> None:
    """Convert JSON Lines archives into a typed comment table, partitioned by month."""
    ingest.convert_archives(spark, archive_dir, table, quarantine, replace)


@command
def convert_submissions(
    spark: SparkSession, source: str, table: str, replace: bool = False
) -> None:
    """Convert JSON Lines submissions into a table with an inferred schema."""
    ingest.convert_submissions(spark, source, table, replace)


@command
def load_edges(
    spark: SparkSession, source: str, quarantine: str, replace: bool = False
) -> DataFrame:
    """Load an edge list from text files with one 'src dst' pair per line."""
    return ingest.load_edge_list(spark, source, quarantine, replace).edges


@command
def rank_vertices(
    spark: SparkSession, edges: str, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank for every vertex in a (src, dst) edge table, to within a relative tolerance."""
    return converged_pagerank(spark.read.parquet(edges), tolerance=tolerance)


@command
def find_components(spark: SparkSession, edges: str, strong: bool = False) -> DataFrame:
    """Label every vertex in a (src, dst) edge table with its weakly or strongly connected component."""
    algorithm = strongly_connected_components if strong else connected_components
    return algorithm(spark.read.parquet(edges))


@command
def load_keyed(
    spark: SparkSession, manifest: str, archive_dir: str, table: str, quarantine: str
) -> None:
    """Upsert the archives listed in a manifest into the keyed comment table."""
    keyed_comments.load_archives(
        read_manifest(spark, manifest), archive_dir, table, quarantine
    )


@command
def compact_keyed(spark: SparkSession, table: str) -> None:
    """Compact a keyed comment table's incremental loads into one to speed up full scans."""
    keyed_comments.open_comments(spark, table).compact()


@command
def lookup(
    spark: SparkSession, table: str, subreddit_id: str, comment_id: str | None = None
) -> DataFrame:
    """Look up a community's comments, or a single comment, in the keyed comment table."""
    return keyed_comments.lookup_by_key(
        keyed_comments.open_comments(spark, table), subreddit_id, comment_id
    )


@command
def find(
    spark: SparkSession,
    table: str,
    author: str | None = None,
    link_id: str | None = None,
) -> DataFrame:
    """Look up comments by author, thread or both in the keyed comment table."""
    filters = {
        name: value
        for name, value in {"author": author, "link_id": link_id}.items()
        if value is not None
    }
    return keyed_comments.lookup_by_attribute(
        keyed_comments.open_comments(spark, table), **filters
    )


@command
def export_bulk(
    spark: SparkSession,
    index_name: str,
    manifest: str,
    archive_dir: str,
    output_dir: str,
    quarantine: str,
    batch_size: int = BATCH_SIZE,
    replace: bool = False,
) -> None:
    """Export the archives listed in a manifest as bulk-upload batches for a search index."""
    manifest_entries = read_manifest(spark, manifest)
    archive_reader = partial(read_archives, spark, archive_dir)
    documents.export_bulk(
        manifest_entries,
        archive_reader,
        output_dir,
        quarantine,
        index_name,
        batch_size,
        replace,
    )


@command
def load_documents(
    spark: SparkSession,
    manifest: str,
    archive_dir: str,
    store: str,
    archives_per_step: int = documents.ARCHIVES_PER_STEP,
) -> DataFrame:
    """Load a manifest's archives into a document store, resuming any earlier run, and report per-archive progress."""
    archive_reader = partial(read_archives, spark, archive_dir)
    loaded_count = documents.load_documents(
        read_manifest(spark, manifest), archive_reader, store, archives_per_step
    )
    log.info("loaded %d records", loaded_count)
    return documents.read_load_progress(spark, store).orderBy("file_name")


@command
def rank_communities(
    spark: SparkSession,
    comments: str,
    pairs: str,
    output_dir: str,
    threshold: int | None = None,
    iterations: int = ITERATIONS,
    reset_probability: float = RESET_PROBABILITY,
    replace: bool = False,
) -> DataFrame:
    """Rank the authors of every community whose reply pair count exceeds a threshold.

    Rankings are written to OUTPUT_DIR as text. Use --save-as to also write them as Parquet.
    """
    settings = (threshold, iterations, reset_probability, replace)
    return influence.rank_communities(spark, comments, pairs, output_dir, *settings)


@command
def rank_community(
    spark: SparkSession,
    comments: str,
    community: str,
    output_dir: str,
    iterations: int = ITERATIONS,
    reset_probability: float = RESET_PROBABILITY,
    replace: bool = False,
) -> DataFrame:
    """Rank the authors of one community.

    The ranking is written to OUTPUT_DIR as text. Use --save-as to also write it as Parquet.
    """
    comments_df = spark.read.parquet(comments)
    return influence.rank_community(
        comments_df, community, output_dir, iterations, reset_probability, replace
    )


@command
def save_rankings(
    spark: SparkSession,
    comments: str,
    rankings: str,
    threshold: int | None = None,
    top: int = TOP_AUTHORS,
    replace: bool = False,
) -> DataFrame:
    """Save every active community's full ranking as Parquet and summarise each author's ranks across communities."""
    rankings_df = influence.save_rankings(
        spark.read.parquet(comments), rankings, threshold, replace=replace
    )
    return standings(rankings_df, top).orderBy(desc("n_top"), "best_place", "author")


@command
def show_ranking(spark: SparkSession, rankings: str, community: str) -> DataFrame:
    """Read one community's ranking from the output of save-rankings."""
    return influence.read_rankings(spark, rankings, community).orderBy("place")


@command
def influencers(
    spark: SparkSession, archive_dir: str, work_dir: str, top: int = TOP_AUTHORS
) -> DataFrame:
    """Compute each community's top authors from raw archives, reusing completed stages in WORK_DIR."""
    top_authors = influence.rank_influencers_from_archives(
        read_archives(spark, archive_dir), work_dir, top
    )
    return top_authors.orderBy("subreddit", "place")


@command
def publish_communities(
    spark: SparkSession,
    comments: str,
    output_dir: str,
    threshold: int | None = None,
    replace: bool = False,
) -> None:
    """Write the list of communities that the recommender accepts as favourites."""
    recommend_jobs.publish_communities(
        spark.read.parquet(comments), output_dir, threshold, replace
    )


@command
def count_interactions(
    spark: SparkSession,
    comments: str,
    interactions: str,
    threshold: int | None = None,
    replace: bool = False,
) -> None:
    """Count each author's comments in each popular community."""
    recommend_jobs.count_interactions(spark, comments, interactions, threshold, replace)


@command
def train_recommender(
    spark: SparkSession,
    interactions: str,
    model: str,
    rank: int = AlsSettings.rank,
    iterations: int = AlsSettings.iterations,
    alpha: float = AlsSettings.alpha,
    regularisation: float = AlsSettings.regularisation,
    replace: bool = False,
) -> None:
    """Train an ALS model on stored interaction counts and save it."""
    settings = AlsSettings(rank, iterations, alpha, regularisation)
    recommend_jobs.train_model(
        read_interactions(spark, interactions), model, settings, replace
    )


@command
def recommend(
    spark: SparkSession,
    model: str,
    favourites: list[str],
    top: int = recommender.TOP_COMMUNITIES,
) -> DataFrame:
    """Recommend communities for a list of favourites using a saved model."""
    recommendations = recommender.recommend_for_requests(
        FactorModel.load(spark, model),
        recommender.create_single_request(spark, favourites),
        top,
    )
    return recommendations.drop("request_id").orderBy("place")


@command
def answer_requests(
    spark: SparkSession,
    model: str,
    requests: str,
    top: int = recommender.TOP_COMMUNITIES,
) -> DataFrame:
    """Recommend communities for a table of (request_id, favourites) rows using a saved model."""
    return recommender.recommend_for_requests(
        FactorModel.load(spark, model), spark.read.parquet(requests), top
    )


@command
def train_and_recommend(
    spark: SparkSession,
    interactions: str,
    favourites: list[str],
    top: int = recommender.TOP_COMMUNITIES,
) -> DataFrame:
    """Train a model on the interactions plus the given favourites, then recommend communities."""
    return recommend_jobs.recommend(
        read_interactions(spark, interactions), favourites, top
    ).orderBy("place")


@command
def build_index(
    spark: SparkSession,
    comments: str,
    index: str,
    field: str = "body",
    buckets: int | None = None,
    replace: bool = False,
) -> None:
    """Build an inverted index on one text column of a comment table."""
    search_index.build_index(
        spark.read.parquet(comments), index, buckets, replace, field
    )


@command
def update_index(spark: SparkSession, comments: str, index: str) -> None:
    """Add a table of new and refetched comments to an index."""
    search_index.SearchIndex(spark, index).add(spark.read.parquet(comments))


@command
def compact_index(spark: SparkSession, index: str) -> None:
    """Merge an index's segments into one, dropping postings for superseded comment bodies."""
    search_index.SearchIndex(spark, index).compact()


@command
def search(
    spark: SparkSession,
    index: str,
    text: str,
    match_all: bool = False,
    top: int = TOP_HITS,
    where: str | None = None,
) -> DataFrame:
    """Search an index for the comments most relevant to a query.

    --where takes a SQL predicate on subreddit, author, created_utc, ups or gilded.
    """
    condition = expr(where) if where else None
    hits = search_index.SearchIndex(spark, index).search(
        _make_search_df(spark, text, match_all), top, condition
    )
    return hits.drop("search_id").orderBy("place")


@command
def search_popular(
    spark: SparkSession,
    index: str,
    text: str,
    match_all: bool = False,
    min_ups: int | None = None,
    min_gilded: int | None = None,
    top: int = TOP_HITS,
) -> DataFrame:
    """Search an index for the most upvoted comments that match a query."""
    searches = _make_search_df(spark, text, match_all, min_ups, min_gilded)
    return (
        search_index.SearchIndex(spark, index)
        .search_popular(searches, top)
        .drop("search_id")
        .orderBy("place")
    )


@command
def matches(
    spark: SparkSession,
    index: str,
    text: str,
    match_all: bool = False,
    community: str | None = None,
    author: str | None = None,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """List all matches for a query in an index, optionally filtered by community, author and date range.

    --since and --until take inclusive UTC dates, such as 2015-01-31.
    """
    condition = _build_facet_filter(community, author, since, until)
    hits = search_index.SearchIndex(spark, index).matches(
        _make_search_df(spark, text, match_all), condition
    )
    return hits.select(*search_index.ATTRIBUTES)


@command
def dashboard(
    spark: SparkSession,
    index: str,
    searches: str,
    period: str = "month",
    community: str | None = None,
    author: str | None = None,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Run a table of saved searches against an index and report matches, popular matches and the top hit per period."""
    condition = _build_facet_filter(community, author, since, until)
    dashboard_df = search_index.SearchIndex(spark, index).dashboard(
        spark.read.parquet(searches), period, condition
    )
    return dashboard_df.orderBy("search_id", "period_start")


@command
def index_archives(
    spark: SparkSession, manifest: str, archive_dir: str, index: str
) -> DataFrame:
    """Index every field of the records in a manifest's archives and count quarantined lines by reason."""
    field_index = FieldIndex(spark, index)
    field_index.index_archives(
        read_manifest(spark, manifest), partial(read_archives, spark, archive_dir)
    )
    return field_index.quarantined().groupBy("reason").count()


@command
def search_fields(spark: SparkSession, index: str, conditions: list[str]) -> DataFrame:
    """Find records that match every FIELD=WORDS condition in an index built by index-archives."""
    if not all("=" in condition for condition in conditions):
        raise SystemExit("write each condition as FIELD=WORDS")
    return FieldIndex(spark, index).find(
        [tuple(condition.split("=", 1)) for condition in conditions]
    )


@command
def trend(
    spark: SparkSession, index: str, text: str, period: str = "month"
) -> DataFrame:
    """Count the indexed comments that mention each query term, per period."""
    vocabulary = build_search_vocabulary(_make_search_df(spark, text, False))
    return (
        search_index.SearchIndex(spark, index)
        .trend(vocabulary, period)
        .orderBy("term", "period_start")
    )


@command
def train_sentiment(
    spark: SparkSession, comments: str, calls: str, model: str, replace: bool = False
) -> None:
    """Train a sentiment classifier on logged responses from an external service."""
    prepare_output_paths(spark, model, replace=replace)
    labels = sentiment_classifier.get_service_labels(spark.read.parquet(calls))
    sentiment_classifier.train(spark.read.parquet(comments), labels).save(model)


@command
def label_sentiment(spark: SparkSession, model: str, comments: str) -> DataFrame:
    """Label comments using a saved sentiment classifier."""
    return sentiment_classifier.predict(
        PipelineModel.load(model), spark.read.parquet(comments)
    )


@command
def stream_ingest(
    spark: SparkSession, archive_dir: str, job_dir: str, every: str | None = None
) -> DataFrame:
    """Append new archives to a typed comment table."""
    return _run_streaming_job(
        ArchiveIngest(spark, job_dir), stream_archives(spark, archive_dir), every
    )


@command
def stream_keyed(
    spark: SparkSession, archive_dir: str, job_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert new archives into a table holding the most recently fetched version of each comment."""
    return _run_streaming_job(
        KeyedUpsert(spark, job_dir), stream_archives(spark, archive_dir), every
    )


@command
def stream_pairs(
    spark: SparkSession, inbox: str, job_dir: str, every: str | None = None
) -> DataFrame:
    """Add reply pairs from new Parquet comment files."""
    return _run_streaming_job(
        ReplyPairs(spark, job_dir), stream_inbox(spark, inbox, COMMENT_SCHEMA), every
    )


@command
def stream_interactions(
    spark: SparkSession, inbox: str, job_dir: str, every: str | None = None
) -> DataFrame:
    """Update author-community interaction counts from new Parquet comment files."""
    return _run_streaming_job(
        InteractionCounts(spark, job_dir),
        stream_inbox(spark, inbox, COMMENT_SCHEMA),
        every,
    )


@command
def stream_trend(
    spark: SparkSession,
    inbox: str,
    searches: str,
    job_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update daily mention counts for the search terms from new Parquet comment files."""
    job = TermTrend(
        spark,
        job_dir,
        materialize(build_search_vocabulary(spark.read.parquet(searches))),
    )
    return _run_streaming_job(job, stream_inbox(spark, inbox, COMMENT_SCHEMA), every)


@command
def stream_index(
    spark: SparkSession, inbox: str, job_dir: str, every: str | None = None
) -> DataFrame:
    """Update the index postings from new Parquet comment files."""
    return _run_streaming_job(
        IndexUpdate(spark, job_dir), stream_inbox(spark, inbox, COMMENT_SCHEMA), every
    )


@command
def stream_answers(
    spark: SparkSession, inbox: str, model: str, job_dir: str, every: str | None = None
) -> DataFrame:
    """Generate recommendations for new Parquet request files using a saved model."""
    job = Recommendations(spark, job_dir, FactorModel.load(spark, model))
    return _run_streaming_job(job, stream_inbox(spark, inbox, REQUEST_SCHEMA), every)


def _get_query(name: str) -> Query:
    if name not in all_queries():
        raise SystemExit(
            f"there is no query {name!r}; choose from\n{_format_query_list()}"
        )
    return all_queries()[name]


def _format_query_list() -> str:
    return "\n".join(
        f"{name}: {inspect.getdoc(run).splitlines()[0]}"
        for name, run in sorted(all_queries().items())
    )


def _make_search_df(
    spark: SparkSession,
    text: str,
    match_all: bool,
    min_ups: int | None = None,
    min_gilded: int | None = None,
) -> DataFrame:
    return spark.createDataFrame(
        [(0, text, match_all, min_ups, min_gilded)], TABLE_SCHEMAS["saved_searches"]
    )


def _build_facet_filter(
    community: str | None, author: str | None, since: str | None, until: str | None
) -> Column:
    return facets.build_facet_filter(
        community,
        author,
        *(date.fromisoformat(day) if day else None for day in (since, until)),
    )


def _run_streaming_job(
    job: StreamingJob, stream: DataFrame, every: str | None
) -> DataFrame:
    job.start(stream, every).awaitTermination()
    return job.result()
