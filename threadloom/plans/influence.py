"""Query plans that rank authors by PageRank on reply graphs."""

from pyspark.sql import DataFrame, SparkSession

from threadloom.jobs import influence as jobs
from threadloom.operators import influence
from threadloom.operators.comments import most_common_value
from threadloom.operators.replies import count_pairs_per_community, aggregate_replies
from threadloom.plans import dataset
from threadloom.plans import shared_sql as sql
from threadloom.sources.scratch import allocate_scratch_path

_ACTIVE_RANKS_SQL = sql.pagerank("""
    SELECT subreddit, src, dst, 1 FROM live_pairs WHERE subreddit IN (
        SELECT subreddit FROM pairs GROUP BY 1 HAVING count(*) > least(1000, (SELECT count(*) FROM pairs) / 1000)
    )""")
_SITE_RANKS_SQL = sql.pagerank("SELECT 0, src, dst, 1 FROM live_pairs")
_DECILES_SQL = f"""{_SITE_RANKS_SQL},
deciles AS MATERIALIZED (
    SELECT *, (10 * (row_number() OVER (ORDER BY {sql.sort_score('pagerank')} DESC, author) - 1)
               // count(*) OVER () + 1)::INT AS decile
    FROM ranks
)"""
_TOP_20_SQL = f"""
row_number() OVER (PARTITION BY graph ORDER BY {sql.sort_score('pagerank')} DESC, author)::INT AS place,
author, pagerank FROM ranks QUALIFY place <= 20"""


def active_reply_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities with enough reply pairs to be ranked individually.

    The pair count must exceed 1,000 or 0.1% of all pairs, whichever is lower. Pairs involving deleted
    accounts are included.
    """
    return influence.active_communities(
        count_pairs_per_community(dataset.comments(spark, data_dir))
    )


ACTIVE_REPLY_COMMUNITIES_SQL = f"""
WITH {sql.REPLY_PAIRS_CTE}
SELECT subreddit, count(*) AS n_pairs FROM pairs WHERE subreddit IS NOT NULL
GROUP BY 1 HAVING n_pairs > least(1000, (SELECT count(*) FROM pairs) / 1000)"""


def community_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save author PageRank for each active community.

    Each reply is an edge from its author to the parent's author, so replies from authors who receive replies
    themselves carry more weight. Each community in ``active_reply_communities`` is a separate graph, excluding
    deleted accounts. The result has each author's ``pagerank`` after ten iterations. The intermediate reply
    pairs are also saved, and the rankings are written as one directory of bzip2 text per community.
    """
    work_dir = allocate_scratch_path(spark, "community-ranks")
    return jobs.rank_communities(
        spark,
        dataset.comments_path(data_dir),
        f"{work_dir}/pairs",
        f"{work_dir}/rankings",
    )


COMMUNITY_PAGERANK_SQL = f"""
WITH {sql.REPLY_PAIRS_CTE}, {_ACTIVE_RANKS_SQL} SELECT graph AS subreddit, author, pagerank FROM ranks"""


def top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by PageRank in each active community.

    Scores match ``community_pagerank`` but are computed directly from the comments. Scores equal to six
    decimal places are ordered by author name.
    """
    ranks = influence.rank_communities(
        aggregate_replies(dataset.comments(spark, data_dir))
    )
    return influence.top_authors(ranks, "subreddit")


TOP_INFLUENCERS_SQL = f"WITH {sql.REPLY_PAIRS_CTE}, {_ACTIVE_RANKS_SQL} SELECT graph AS subreddit, {_TOP_20_SQL}"


def author_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each active community's ranking as Parquet and summarise the saved rankings per author.

    The rankings match ``community_pagerank``. Each row has the number of communities that rank the author and,
    as ``n_top``, the number that rank them in the top 20, which distinguishes local from site-wide influence.
    It also has the author's best position, with the corresponding community and PageRank.
    """
    return influence.standings(
        jobs.save_rankings(
            dataset.comments(spark, data_dir), allocate_scratch_path(spark, "rankings")
        )
    )


AUTHOR_STANDINGS_SQL = f"""
WITH {sql.REPLY_PAIRS_CTE}, {_ACTIVE_RANKS_SQL},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY graph ORDER BY {sql.sort_score('pagerank')} DESC, author) AS place
    FROM ranks
)
SELECT author, count(*) AS n_communities, count(*) FILTER (place <= 20) AS n_top, min(place) AS best_place,
       first(graph ORDER BY place, graph) AS best_subreddit, first(pagerank ORDER BY place, graph) AS best_pagerank
FROM placed GROUP BY 1"""


def single_community_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the authors of the community with the most reply pairs, and save the sorted ranking.

    The underlying job accepts any community name and joins only that community's parent comments.
    ``sort_order`` numbers the authors by ascending PageRank, matching the saved file.
    """
    comments = dataset.comments(spark, data_dir)
    top_community = most_common_value(
        count_pairs_per_community(comments), "subreddit", weight="n_pairs"
    )
    return jobs.rank_community(
        comments, top_community, allocate_scratch_path(spark, "ranking")
    )


_BUSIEST_RANKS_SQL = sql.pagerank("""
    SELECT subreddit, src, dst, 1 FROM live_pairs WHERE subreddit = (
        SELECT subreddit FROM pairs WHERE subreddit IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )""")
SINGLE_COMMUNITY_PAGERANK_SQL = f"""
WITH {sql.REPLY_PAIRS_CTE}, {_BUSIEST_RANKS_SQL}
SELECT graph AS subreddit, author, pagerank,
       row_number() OVER (ORDER BY {sql.sort_score('pagerank')}, author) AS sort_order
FROM ranks"""


def global_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author PageRank on a single site-wide reply graph.

    Unlike in ``community_pagerank``, rank propagates across communities. The result has one row per
    non-deleted author with a reply to or from a non-deleted author.
    """
    return influence.rank_authors(
        aggregate_replies(dataset.comments(spark, data_dir), by=[])
    )


GLOBAL_PAGERANK_SQL = (
    f"WITH {sql.REPLY_PAIRS_CTE}, {_SITE_RANKS_SQL} SELECT author, pagerank FROM ranks"
)


def score_weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-wide author PageRank with edges weighted by reply score.

    Like ``global_pagerank``, but each author's rank is distributed across their replies by score instead of
    evenly. A reply with a null or non-positive score has weight 1.
    """
    return influence.rank_authors(
        aggregate_replies(dataset.comments(spark, data_dir), by=[]),
        weight="score_weight",
    )


SCORE_WEIGHTED_PAGERANK_SQL = f"""
WITH {sql.REPLY_PAIRS_CTE}, {sql.pagerank('SELECT 0, src, dst, greatest(coalesce(score, 1), 1) FROM live_pairs')}
SELECT author, pagerank FROM ranks"""


def influence_vs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare comment scores across author PageRank deciles.

    Authors are bucketed into deciles by ``global_pagerank``, highest first. Each decile has its mean PageRank,
    plus the comment count, mean score and gilded count over all of its authors' stored comments.
    """
    return influence.reception_by_decile(
        global_pagerank(spark, data_dir), dataset.comments(spark, data_dir)
    )


INFLUENCE_VS_SCORE_SQL = f"""
WITH {sql.REPLY_PAIRS_CTE}, {_DECILES_SQL}
SELECT * FROM (SELECT decile, count(*) AS n_authors, avg(pagerank) AS mean_pagerank FROM deciles GROUP BY 1)
JOIN (
    SELECT decile, count(*) AS n_comments, avg(score) AS mean_score, count(*) FILTER (gilded > 0) AS n_gilded
    FROM deciles JOIN forum_comments USING (author) GROUP BY 1
) USING (decile)"""


def reply_follow_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether a comment gets more repliers when its first replier has a high PageRank.

    Deciles match ``influence_vs_score``. Each decile has the number of comments its authors replied to first,
    how many of those had additional repliers, and the mean number of additional repliers. Deleted accounts
    and self-replies are excluded, and deciles with no first replies are omitted.
    """
    return influence.follow_on_by_decile(
        global_pagerank(spark, data_dir), dataset.comments(spark, data_dir)
    )


REPLY_FOLLOW_ON_SQL = f"""
WITH {sql.REPLY_PAIRS_CTE}, {_DECILES_SQL},
opened AS (
    SELECT first(r.author ORDER BY {sql.epoch_seconds('r.created_utc')} NULLS LAST, r.author) AS author,
           count(DISTINCT r.author) - 1 AS followers
    FROM forum_comments p JOIN forum_comments r ON p.name = r.parent_id
    WHERE p.author <> '[deleted]' AND r.author <> '[deleted]' AND p.author <> r.author GROUP BY p.name
)
SELECT decile, count(*) AS n_opened, count(*) FILTER (followers > 0) AS n_followed, avg(followers) AS mean_followers
FROM opened JOIN deciles USING (author) GROUP BY 1"""


def topic_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by PageRank for each tracked term.

    Each term has a graph of the replies to comments that mention it, across all communities. All graphs
    are ranked in a single job.
    """
    ranks = influence.rank_topics(
        dataset.read_comment_texts(spark, data_dir), dataset.vocabulary(spark, data_dir)
    )
    return influence.top_authors(ranks, "term")


_TOPIC_RANKS_SQL = sql.pagerank(f"""
    SELECT term, src, dst, 1
    FROM (SELECT src, dst, unnest(list_distinct({sql.tokens('parent_body')})) AS term FROM live_pairs)
    JOIN terms USING (term)""")
TOPIC_INFLUENCERS_SQL = f"WITH {sql.REPLY_PAIRS_CTE}, {sql.SEARCH_TERMS_CTE}, {_TOPIC_RANKS_SQL} SELECT graph AS term, {_TOP_20_SQL}"


def archive_to_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's top 20 authors from raw archives in a resumable pipeline.

    The parsed comments, reply pairs and rankings are each saved, so a rerun in the same directory resumes
    after the last completed stage. All communities are ranked, regardless of size.
    """
    return jobs.rank_influencers_from_archives(
        dataset.archive_lines(spark, data_dir),
        allocate_scratch_path(spark, "influencers"),
    )


_ARCHIVE_RANKS_SQL = sql.pagerank(
    """
    SELECT p.subreddit, r.author, p.author, 1 FROM parsed p JOIN parsed r ON p.name = r.parent_id
    WHERE p.subreddit IS NOT NULL AND p.author <> '[deleted]' AND r.author <> '[deleted]'"""
)
ARCHIVE_TO_INFLUENCERS_SQL = f"""
WITH {sql.RECORDS_CTE},
parsed AS MATERIALIZED (
    SELECT doc ->> 'name' AS name, doc ->> 'parent_id' AS parent_id,
           doc ->> 'subreddit' AS subreddit, doc ->> 'author' AS author
    FROM records
), {_ARCHIVE_RANKS_SQL}
SELECT graph AS subreddit, {_TOP_20_SQL}"""
