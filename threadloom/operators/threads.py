"""Operators on comment reply trees.

Depths and subtree sizes use pointer doubling: iteration ``k`` looks ``2 ** k`` levels up from each comment.
A chain of 200 replies takes eight iterations, and each one processes only the comments at least that deep.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    substr,
    when,
)

from threadloom.functions.names import COMMENT_PREFIX, THREAD_PREFIX
from threadloom.functions.numbers import zero_if_null
from threadloom.graph.iteration import iterations
from threadloom.operators.comments import deduplicate_comments
from threadloom.operators.partitioning import join_skewed
from threadloom.sources.scratch import materialize, write_snapshot

_MAX_POINTER_JUMPS = 31


def parent_edges(comments: DataFrame) -> DataFrame:
    """Build edges from comment names to their parents, labelled ``comment``, ``thread`` or ``missing``."""
    named_comments = deduplicate_comments(comments).where(col("name").isNotNull())
    edges = materialize(
        named_comments.select(
            "id", col("name").alias("src"), col("parent_id").alias("dst")
        )
    )
    comment_names = (
        edges.select(col("src").alias("dst"))
        .distinct()
        .withColumn("is_comment", lit(True))
    )
    dst_kind = when(col("is_comment"), "comment").when(
        col("dst").startswith(THREAD_PREFIX), "thread"
    )
    return join_skewed(
        edges.where(col("dst").isNotNull()), comment_names, ["dst"], "left"
    ).select(
        "id",
        "src",
        "dst",
        lit(1.0).alias("weight"),
        dst_kind.otherwise("missing").alias("dst_kind"),
    )


def reply_depth(comments: DataFrame) -> DataFrame:
    """Compute each comment's ``root_id``, its ``depth``, and whether the root's parent is missing.

    All three are null for a comment whose ancestor chain contains a cycle.
    """
    is_resolved = col("orphaned").isNotNull()
    forest = _build_parent_pointers(comments).select(
        "id",
        coalesce("parent", "id").alias("root_id"),
        col("parent").isNotNull().cast("int").alias("depth"),
        when(col("parent").isNull(), col("outside_thread")).alias("orphaned"),
    )
    # Until a comment is resolved, ``root_id`` holds its farthest known ancestor.
    snapshot = write_snapshot(
        forest, done=count_if(is_resolved), open=count_if(~is_resolved)
    )
    ancestors = snapshot.rows
    resolved_dfs = [snapshot.rows.where(is_resolved)]
    for _ in iterations(_MAX_POINTER_JUMPS, "reply depth"):
        # Each iteration resolves the shallowest unresolved comments, unless only cycles remain.
        if not (snapshot.totals["open"] and snapshot.totals["done"]):
            break
        snapshot = write_snapshot(
            _jump_ancestor_pointers(snapshot.rows.where(~is_resolved), ancestors),
            done=count_if(is_resolved),
            open=count_if(~is_resolved),
        )
        updated = snapshot.rows.select(*forest.columns)
        resolved_dfs.append(updated.where(is_resolved))
        # The next jump can only target comments that were updated or targeted in this iteration.
        jump_targets = (
            snapshot.rows.where(is_resolved)
            .select("via", "root_id", "via_depth", "orphaned")
            .distinct()
        )
        ancestors = updated.union(jump_targets)
    unresolved_ids = snapshot.rows.where(~is_resolved).select("id")
    return reduce(DataFrame.union, resolved_dfs).unionByName(
        unresolved_ids, allowMissingColumns=True
    )


def subtree_sizes(comments: DataFrame) -> DataFrame:
    """Compute ``n_replies``, ``n_descendants`` and ``height`` for each comment not in or below a cycle.

    In iteration ``k``, each comment sends the size and height of its subtree, limited to depths less than
    ``2 ** k``, to its ancestor ``2 ** k`` levels up. This avoids enumerating ancestor-descendant pairs.
    """
    forest = write_snapshot(
        _build_parent_pointers(comments).select("id", "parent"), n=count("parent")
    )
    active = forest.rows.where(col("parent").isNotNull()).select(
        "id",
        col("parent").alias("ancestor"),
        lit(1).cast("bigint").alias("size"),
        lit(0).alias("height"),
    )
    n_active, prev_n_active = forest.totals["n"], None
    message_dfs = [
        forest.rows.select(
            "id", *(lit(0).alias(name) for name in ("gain", "reach", "direct"))
        )
    ]
    for iteration in iterations(_MAX_POINTER_JUMPS, "subtree sizes"):
        # Each iteration removes the shallowest comments from the active set, unless only cycles remain.
        if n_active in (0, prev_n_active):
            break
        messages = active.select(
            col("ancestor").alias("id"),
            col("size").alias("gain"),
            (col("height") + 2**iteration).alias("reach"),
            lit(int(iteration == 0)).alias("direct"),
        )
        message_dfs.append(messages)
        aggregated = messages.groupBy("id").agg(
            F.sum("gain").alias("gain"), F.max("reach").alias("reach")
        )
        next_ancestors = active.select(
            col("id").alias("ancestor"), col("ancestor").alias("next_ancestor")
        )
        updated = (
            active.join(next_ancestors, "ancestor")
            .join(aggregated, "id", "left")
            .select(
                "id",
                col("next_ancestor").alias("ancestor"),
                (col("size") + zero_if_null("gain")).alias("size"),
                greatest("height", "reach").alias("height"),
            )
        )
        snapshot = write_snapshot(updated, n=count("*"))
        active, n_active, prev_n_active = snapshot.rows, snapshot.totals["n"], n_active

    totals = (
        reduce(DataFrame.union, message_dfs)
        .groupBy("id")
        .agg(
            F.sum("direct").alias("n_replies"),
            F.sum("gain").alias("n_descendants"),
            F.max("reach").alias("height"),
        )
    )
    return totals.join(active, "id", "left_anti") if n_active else totals


def _jump_ancestor_pointers(unresolved: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Advance each pointer from its current ancestor, ``via``, to that ancestor's target, summing depths."""
    pointers = unresolved.select("id", col("root_id").alias("via"), "depth")
    joined = pointers.join(
        ancestors.toDF("via", "root_id", "via_depth", "orphaned"), "via"
    )
    return joined.withColumn("depth", col("depth") + col("via_depth"))


def _build_parent_pointers(comments: DataFrame) -> DataFrame:
    """Map each ``id`` to the id of its ``parent`` comment, or null if the parent is not in the table."""
    parent_id = col("parent_id")
    parent_comment_id = when(
        parent_id.startswith(COMMENT_PREFIX),
        substr(parent_id, lit(len(COMMENT_PREFIX) + 1)),
    )
    outside_thread = coalesce(~parent_id.startswith(THREAD_PREFIX), lit(True))
    parent_refs = materialize(
        deduplicate_comments(comments).select(
            "id",
            parent_comment_id.alias("claimed"),
            outside_thread.alias("outside_thread"),
        )
    )
    # Exclude top-level comments from the join to avoid skew on the null join key.
    is_reply = col("claimed").isNotNull()
    parent_lookup = parent_refs.select(
        col("id").alias("claimed"), col("id").alias("parent")
    )
    replies = parent_refs.where(is_reply).join(parent_lookup, "claimed", "left")
    return replies.unionByName(
        parent_refs.where(~is_reply), allowMissingColumns=True
    ).drop("claimed")
