"""Exact top-k recommendations without materialising the user-item cross join.

Users and items are partitioned into blocks of bounded size. Each task multiplies one user block by one item
block and keeps only each user's top k, so neither side is broadcast or held fully in memory.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from threadloom.models.least_squares import as_matrix
from threadloom.models.ratings import USER_KEY
from threadloom.operators.ranking import top_per_group

USERS_PER_BLOCK = 20_000
ITEMS_PER_BLOCK = 50_000

# User blocks may shrink to this size to keep all cores busy.
_FEWEST_USERS_PER_BLOCK = 1000

# Number of scores a task holds in memory at a time.
_SCORES_AT_ONCE = 4_000_000
_RESULT = (
    "user_kind string, user_name string, place int, subreddit string, score double"
)


def recommend_top_k_items(
    users: DataFrame, items: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen communities by ``score``, breaking ties by name.

    ``users`` and ``items`` are stored factor tables; ``seen`` holds the user and ``subreddit`` pairs to exclude.
    """
    n_users = users.count()
    parallelism = users.sparkSession.sparkContext.defaultParallelism
    n_user_blocks = max(
        1,
        min(parallelism, n_users // _FEWEST_USERS_PER_BLOCK),
        math.ceil(n_users / USERS_PER_BLOCK),
    )
    n_item_blocks = max(1, math.ceil(items.count() / ITEMS_PER_BLOCK))
    item_block = _block_id(["subreddit"], n_item_blocks)

    seen_lists = seen.groupBy(*USER_KEY, item_block.alias("item_block")).agg(
        collect_list("subreddit").alias("seen")
    )
    user_tiles = (
        users.withColumn("item_block", _explode_block_ids(n_item_blocks))
        .join(seen_lists, [*USER_KEY, "item_block"], "left")
        .withColumn("user_block", _block_id(USER_KEY, n_user_blocks))
    )
    item_tiles = (
        items.repartition(n_user_blocks, "subreddit")
        .withColumn("user_block", _explode_block_ids(n_user_blocks))
        .withColumn("item_block", item_block)
    )
    # Tiles are small but compute-intensive, so each gets its own partition.
    tile_id = col("user_block") * n_item_blocks + col("item_block")
    grouped_users, grouped_items = (
        tiles.withColumn("tile", tile_id)
        .repartitionById(n_user_blocks * n_item_blocks, "tile")
        .groupBy("tile")
        for tiles in (user_tiles, item_tiles)
    )
    top_k_per_tile = grouped_users.cogroup(grouped_items).applyInArrow(
        lambda tile_users, tile_items: _top_k_in_tile(tile_users, tile_items, k),
        _RESULT,
    )
    return (
        top_k_per_tile
        if n_item_blocks == 1
        else top_per_group(top_k_per_tile, USER_KEY, [desc("score"), "subreddit"], k)
    )


def _block_id(key: list[str], n_blocks: int) -> Column:
    return pmod(xxhash64(*key), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _top_k_in_tile(users: pa.Table, items: pa.Table, k: int) -> pa.Table:
    items = items.sort_by("subreddit")
    user_indices, ranks, item_indices, scores = (
        np.empty(0, int),
        np.empty(0, int),
        np.empty(0, int),
        np.empty(0),
    )
    if users.num_rows and items.num_rows:
        seen = users["seen"].combine_chunks()
        seen_item_indices = pc.index_in(
            pc.list_flatten(seen), items["subreddit"].combine_chunks()
        )
        seen_user_indices = pc.list_parent_indices(seen).filter(
            seen_item_indices.is_valid()
        )
        user_indices, ranks, item_indices, scores = _top_k_unseen_items(
            as_matrix(users["factors"]),
            as_matrix(items["factors"]),
            seen_user_indices.to_numpy(),
            seen_item_indices.drop_null().to_numpy(),
            k,
        )
    return pa.table(
        {
            **{name: users[name].take(user_indices) for name in USER_KEY},
            "place": ranks.astype(np.int32),
            "subreddit": items["subreddit"].take(item_indices),
            "score": scores,
        }
    )


def _top_k_unseen_items(
    user_factors: np.ndarray,
    item_factors: np.ndarray,
    seen_user_indices: np.ndarray,
    seen_item_indices: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return user indices, ranks, item indices and scores for each user's top ``k`` unseen items.

    Ties go to the lower item index.
    """
    k = min(k, len(item_factors))
    batch_size = max(1, _SCORES_AT_ONCE // len(item_factors))
    batch_results = []
    for start in range(0, len(user_factors), batch_size):
        scores = user_factors[start : start + batch_size] @ item_factors.T
        seen_slice = slice(
            *np.searchsorted(seen_user_indices, [start, start + batch_size])
        )
        scores[seen_user_indices[seen_slice] - start, seen_item_indices[seen_slice]] = (
            -np.inf
        )

        cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
        user_indices, item_indices = np.nonzero(
            (scores >= cutoff) & np.isfinite(scores)
        )
        order = np.lexsort(
            (item_indices, -scores[user_indices, item_indices], user_indices)
        )
        user_indices = user_indices[order]
        item_indices = item_indices[order]
        ranks = np.arange(1, len(user_indices) + 1) - np.searchsorted(
            user_indices, user_indices
        )
        in_top_k = ranks <= k
        batch_results.append(
            (
                user_indices[in_top_k] + start,
                ranks[in_top_k],
                item_indices[in_top_k],
                scores[user_indices, item_indices][in_top_k],
            )
        )
    return tuple(np.concatenate(column) for column in zip(*batch_results))
