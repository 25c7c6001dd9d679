"""Query plans for exact and approximate profiling of the corpus."""

from pyspark.sql import DataFrame, SparkSession

from threadloom.operators import comments, profile, sketches, submissions
from threadloom.operators.partitioning import repartition_if_small
from threadloom.plans import dataset
from threadloom.plans import shared_sql as sql
from threadloom.sources.tables import read_table, run_sql


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and communities in the comment table and its reply pairs.

    Use this as a sanity check after a load, or to size the reply pair table before building it.
    Counts are exact and include duplicate rows.
    """
    return profile.corpus_profile(spark.read.parquet(dataset.comments_path(data_dir)))


CORPUS_PROFILE_SQL = f"""
WITH {sql.REPLY_PAIRS_CTE}
SELECT 'comments' AS table_name, count(*) AS n_rows,
       (SELECT count(*)::INT FROM (DESCRIBE forum_comments)) AS n_columns,
       count(DISTINCT [subreddit_id]) AS n_communities
FROM forum_comments
UNION ALL SELECT 'reply_pairs', count(*), 17, count(DISTINCT [subreddit]) FROM pairs"""


def community_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all communities by comment count.

    Every stored row is counted, including those in null and deleted communities, so the counts sum to the
    table's row count. Ties are broken by name.
    """
    return profile.community_leaderboard(dataset.comments(spark, data_dir))


COMMUNITY_LEADERBOARD_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, subreddit NULLS LAST) AS place, subreddit, count(*) AS n_comments
FROM forum_comments GROUP BY subreddit"""

_HIGH_SCORE_REPORT = """
SELECT subreddit_id, count(*) AS n_rows, count_if(score >= :min_score) AS n_high,
       count(DISTINCT subreddit) AS n_names, count(DISTINCT link_id) AS n_threads, avg(score) AS mean_score
FROM comments WHERE subreddit_id IS NOT NULL GROUP BY subreddit_id HAVING n_high > 0"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterised SQL query for communities with a comment scoring at least 10.

    This demonstrates ad-hoc SQL: the table is registered as the ``comments`` view, and the threshold is bound
    as a parameter. For each community id, the result has counts of rows, high-scoring rows, distinct names and
    distinct threads, plus the mean score.
    """
    return run_sql(
        spark,
        _HIGH_SCORE_REPORT,
        {"comments": dataset.comments(spark, data_dir)},
        {"min_score": 10},
    )


SQL_OVER_VIEWS_SQL = """
SELECT subreddit_id, count(*) AS n_rows, count(*) FILTER (score >= 10) AS n_high,
       count(DISTINCT subreddit) AS n_names, count(DISTINCT link_id) AS n_threads, avg(score) AS mean_score
FROM forum_comments WHERE subreddit_id IS NOT NULL GROUP BY 1 HAVING max(score) >= 10"""


def preview_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the comment table.

    The result has all columns of the first 50 rows, ordered by id and fetch time.
    """
    return comments.first_page(dataset.comments(spark, data_dir))


PREVIEW_COMMENTS_SQL = "SELECT * FROM forum_comments ORDER BY id, retrieved_on LIMIT 50"


def classify_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each identifier column by type prefix.

    An identifier such as ``t1_abc`` encodes its entity type as a digit. The result has one row per column and
    ``type_code``, with 0 for values without a prefix. An unexpected type in a column indicates a broken export.
    """
    return profile.id_types(dataset.comments(spark, data_dir))


CLASSIFY_IDS_SQL = """
WITH ids AS (
    SELECT unnest(['name', 'parent_id', 'link_id', 'subreddit_id']) AS id_column,
           unnest([name, parent_id, link_id, subreddit_id]) AS value
    FROM forum_comments
)
SELECT id_column, CASE WHEN regexp_matches(value, '^t[0-9]_') THEN value[2]::INT ELSE 0 END AS type_code,
       CASE type_code WHEN 1 THEN 'Comment' WHEN 2 THEN 'Account' WHEN 3 THEN 'Link' WHEN 4 THEN 'Message'
            WHEN 5 THEN 'Subreddit' WHEN 6 THEN 'Award' WHEN 8 THEN 'PromoCampaign' ELSE 'Unknown' END AS type_name,
       count(*) AS n_rows
FROM ids GROUP BY 1, 2"""


def hashed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash author and community names to nine-digit ids and flag collisions.

    The result has one row per ``kind`` and non-deleted name. Ids depend only on the name, so they are consistent
    across jobs without a lookup table. ``collides`` flags names that share an id, which a model could not
    distinguish; ``author_ids`` is collision-free.
    """
    return profile.hashed_names(dataset.comments(spark, data_dir))


def comment_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's raw epoch strings into UTC timestamps.

    The result has the creation and last-edit timestamps, the UTC creation date, and the lag in seconds between
    creation and fetch. Values that are not one to ten plain digits parse to null.
    """
    return comments.parse_utc_timestamps(dataset.comments(spark, data_dir))


COMMENT_TIMESTAMPS_SQL = f"""
SELECT id, retrieved_on, make_timestamp({sql.epoch_seconds('created_utc')} * 1000000) AS created_at,
       {sql.utc_date('created_utc')} AS created_date,
       retrieved_on - {sql.epoch_seconds('created_utc')} AS fetch_lag_seconds,
       make_timestamp({sql.epoch_seconds('edited')} * 1000000) AS edited_at
FROM forum_comments"""


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments, active authors and new authors per community and UTC month.

    This tracks community growth using the latest version of each comment. An author is new in their first
    active month in a community. Comments from deleted accounts are included in ``n_comments`` and
    ``n_deleted``, but not in the author counts.
    """
    return profile.monthly_activity(dataset.comments(spark, data_dir))


MONTHLY_ACTIVITY_SQL = f"""
WITH {sql.LATEST_COMMENTS_CTE},
dated AS (
    SELECT subreddit, nullif(author, '[deleted]') AS author, score,
           date_trunc('month', {sql.utc_date('created_utc')})::DATE AS month_start
    FROM latest WHERE subreddit IS NOT NULL AND month_start IS NOT NULL
)
SELECT subreddit, month_start, count(*) AS n_comments, count(*) - count(author) AS n_deleted,
       count(DISTINCT author) AS n_authors,
       count(DISTINCT author) FILTER (month_start = first_month) AS n_new_authors,
       sum(coalesce(score, 0))::BIGINT AS total_score
FROM (SELECT *, min(month_start) OVER (PARTITION BY subreddit, author) AS first_month FROM dated) GROUP BY 1, 2"""


def thread_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement metrics for each post.

    Posts are deduplicated by keeping the last input line. Each row has counts of comments, top-level comments
    and distinct non-deleted authors, plus the highest comment score. Posts without comments have zero counts,
    and comments without a matching post are dropped.
    """
    posts = submissions.latest_posts(
        repartition_if_small(read_table(spark, data_dir, "submission_lines"))
    )
    return submissions.thread_engagement(posts, dataset.comments(spark, data_dir))


THREAD_ENGAGEMENT_SQL = f"""
WITH {sql.LATEST_COMMENTS_CTE},
objects AS MATERIALIZED (SELECT line_id, {sql.json_object('line_text')} AS doc FROM submission_lines),
posts AS (
    SELECT doc ->> 'name' AS link_id, doc ->> 'title' AS title FROM objects WHERE json_type(doc, 'name') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY line_id DESC) = 1
)
SELECT link_id, title, count(id) AS n_comments, count(*) FILTER (parent_id = link_id) AS n_top_level,
       count(DISTINCT nullif(author, '[deleted]')) AS n_authors, max(score) AS best_score
FROM posts LEFT JOIN latest USING (link_id) GROUP BY 1, 2"""


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors and threads in each community.

    Sketches avoid the two large shuffles that exact counts would require. Their standard error is under 1%,
    and ``n_rows`` is exact.
    """
    return sketches.estimate_distinct_authors(dataset.comments(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate comment score quantiles for each community.

    ``p50``, ``p90`` and ``p99`` help set popularity thresholds for saved searches. Each is an observed score
    from the latest comment versions, with a rank error of at most 0.05% within the community.
    """
    return sketches.estimate_score_quantiles(dataset.comments(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's most frequent terms as candidates for trend tracking.

    Every term with at least 0.1% of a UTC year's tokens is returned; terms just below that may also appear.
    ``approx_count`` is estimated from a sketch, while the yearly total ``n_tokens`` is exact.
    """
    return sketches.estimate_frequent_terms(dataset.comments(spark, data_dir))
