"""Queries for reply pairs, author graphs and comment trees."""

from pyspark.sql import DataFrame, SparkSession

from threadloom.operators import cohesion, replies, threads
from threadloom.plans import dataset
from threadloom.plans import shared_sql as sql
from threadloom.sources.scratch import allocate_scratch_path
from threadloom.sources.tables import write_table


def reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reply to its parent and write the result as a narrow table for downstream graph jobs.

    ``orig_`` columns describe the parent and ``resp_`` columns the reply; the community comes from the parent.
    Bodies are excluded, so the table is a fraction of the corpus size. Rows are not filtered or deduplicated,
    so a comment fetched twice produces duplicate pairs.
    """
    return write_table(
        replies.reply_pairs(dataset.comments(spark, data_dir)),
        allocate_scratch_path(spark, "pairs"),
    )


REPLY_PAIRS_SQL = """
SELECT p.subreddit, p.name AS orig_id, r.name AS resp_id, p.author AS orig_author, r.author AS resp_author,
       p.score AS orig_score, r.score AS resp_score, p.likes AS orig_likes, r.likes AS resp_likes,
       p.num_reports AS orig_reports, r.num_reports AS resp_reports, p.ups AS orig_ups, r.ups AS resp_ups,
       p.downs AS orig_downs, r.downs AS resp_downs,
       p.controversiality AS orig_controversiality, r.controversiality AS resp_controversiality
FROM forum_comments p JOIN forum_comments r ON p.name = r.parent_id"""


def author_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic integer vertex id to each author in a reply pair.

    Non-deleted authors are numbered from 1 in name order, so the ids do not depend on the table's physical layout.
    """
    return replies.build_author_id_mapping(dataset.comments(spark, data_dir))


AUTHOR_IDS_SQL = f"""
WITH {sql.REPLY_PAIRS_CTE}
SELECT author, row_number() OVER (ORDER BY author) AS author_id
FROM (SELECT DISTINCT unnest([src, dst]) AS author FROM pairs) WHERE author <> '[deleted]'"""


def author_reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate replies into directed author-to-author edges per community.

    Returns one row per community, reply author and parent author, with the reply count and total reply
    score. Deleted accounts are excluded; self-replies are kept.
    """
    edges = _load_community_edges(spark, data_dir).select(
        "subreddit", "src", "dst", "n_replies", "total_score"
    )
    return edges.withColumnsRenamed({"src": "src_author", "dst": "dst_author"})


AUTHOR_REPLY_EDGES_SQL = f"""
WITH {sql.REPLY_PAIRS_CTE}
SELECT subreddit, src AS src_author, dst AS dst_author, count(*) AS n_replies,
       sum(coalesce(score, 0))::BIGINT AS total_score
FROM live_pairs WHERE subreddit IS NOT NULL GROUP BY 1, 2, 3"""


def author_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply graph's edges using the ids from ``author_ids``, for tools that need integer vertices.

    Returns one row per community and directed pair of non-deleted authors, with the reply count.
    """
    edges = replies.build_author_graph(dataset.comments(spark, data_dir)).edges
    return dataset.with_dataset_column_names(
        edges.select("subreddit", "src", "dst", "n_replies")
    )


AUTHOR_GRAPH_EDGES_SQL = f"""
WITH {sql.REPLY_PAIRS_CTE}, ids AS MATERIALIZED ({AUTHOR_IDS_SQL})
SELECT subreddit, s.author_id AS src_id, t.author_id AS tgt_id, count(*) AS n_replies
FROM pairs JOIN ids s ON s.author = src JOIN ids t ON t.author = dst GROUP BY 1, 2, 3"""


def author_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of each community's reply graph.

    Authors share a ``component`` if a path of replies in that community connects them, ignoring direction.
    Each component is labelled with its smallest author name. Many small components indicate a fragmented
    community.
    """
    return cohesion.find_author_components(_load_community_edges(spark, data_dir))


def community_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reciprocity and transitivity of each community's reply graph.

    Two distinct authors are linked if either replied to the other, and the link is mutual if both did.
    ``transitivity`` is the probability that two neighbours of an author are also linked.
    """
    return cohesion.community_cohesion(_load_community_edges(spark, data_dir))


COMMUNITY_COHESION_SQL = f"""
WITH {sql.REPLY_PAIRS_CTE},
links AS MATERIALIZED (
    SELECT subreddit, least(src, dst) AS a, greatest(src, dst) AS b, count(DISTINCT src) = 2 AS mutual
    FROM live_pairs WHERE subreddit IS NOT NULL AND src <> dst GROUP BY 1, 2, 3
),
degrees AS (
    SELECT subreddit, count(*) AS d FROM (SELECT subreddit, unnest([a, b]) AS author FROM links)
    GROUP BY subreddit, author
),
triangles AS (
    SELECT x.subreddit, count(*) AS found FROM links x
    JOIN links y ON y.subreddit = x.subreddit AND y.a = x.b
    JOIN links z ON z.subreddit = x.subreddit AND z.a = x.a AND z.b = y.b GROUP BY 1
)
SELECT subreddit, n_authors, n_links, n_mutual, coalesce(found, 0) AS n_triangles,
       3 * n_triangles / nullif(n_paths, 0) AS transitivity
FROM (SELECT subreddit, count(*) AS n_authors, sum(d * (d - 1) / 2) AS n_paths FROM degrees GROUP BY 1)
JOIN (SELECT subreddit, count(*) AS n_links, count(*) FILTER (mutual) AS n_mutual FROM links GROUP BY 1)
    USING (subreddit)
LEFT JOIN triangles USING (subreddit)"""


def comment_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed edges from each comment to its parent.

    Returns one edge of weight 1 per deduplicated comment. ``dst_kind`` indicates whether the parent is a
    ``comment``, the ``thread`` itself, or ``missing`` from the archive.
    """
    return threads.parent_edges(dataset.comments(spark, data_dir))


COMMENT_GRAPH_SQL = f"""
WITH {sql.LATEST_COMMENTS_CTE}
SELECT id, name AS src, parent_id AS dst, 1::DOUBLE AS weight,
       CASE WHEN parent_id IN (SELECT name FROM latest) THEN 'comment'
            WHEN starts_with(parent_id, 't3_') THEN 'thread' ELSE 'missing' END AS dst_kind
FROM latest WHERE name IS NOT NULL AND parent_id IS NOT NULL"""

_DEPTHS_SQL = f"""
{sql.LATEST_COMMENTS_CTE},
forest AS MATERIALIZED (
    SELECT c.id, c.parent_id, p.id AS parent FROM latest c LEFT JOIN latest p ON c.parent_id = 't1_' || p.id
),
depths AS (
    SELECT id, id AS root_id, 0 AS depth, coalesce(NOT starts_with(parent_id, 't3_'), true) AS orphaned
    FROM forest WHERE parent IS NULL
    UNION ALL SELECT f.id, root_id, depth + 1, orphaned FROM depths d JOIN forest f ON f.parent = d.id
)"""


def reply_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's depth and root in its reply tree.

    A root has no parent comment in the table and has depth 0. ``orphaned`` flags trees whose root is not a
    direct reply to a thread, meaning the true root is missing. Comments with a cycle in their parent chain
    get nulls.
    """
    return threads.reply_depth(dataset.comments(spark, data_dir))


REPLY_DEPTH_SQL = f"""
WITH RECURSIVE {_DEPTHS_SQL}
SELECT id, root_id, depth, orphaned FROM forest LEFT JOIN depths USING (id)"""


def reply_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and height of each comment's reply subtree.

    ``n_replies`` counts direct replies, ``n_descendants`` counts all descendants, and ``height`` is the length
    of the longest path to a leaf. Comments with a cycle in their parent chain are excluded.
    """
    return threads.subtree_sizes(dataset.comments(spark, data_dir))


REPLY_SUBTREE_SIZES_SQL = f"""
WITH RECURSIVE {_DEPTHS_SQL},
below AS (
    SELECT id, id AS descendant, 0 AS steps FROM depths
    UNION ALL SELECT b.id, f.id, steps + 1 FROM below b JOIN forest f ON f.parent = b.descendant
)
SELECT id, count(*) FILTER (steps = 1) AS n_replies, count(*) - 1 AS n_descendants, max(steps) AS height
FROM below GROUP BY 1"""


def _load_community_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.community_edges(
        replies.aggregate_replies(dataset.comments(spark, data_dir))
    )
