"""Community similarity based on audiences, the sets of authors who comment in each community."""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_position,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sequence,
    sort_array,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
)

from threadloom.functions.evaluation import evaluate_once
from threadloom.functions.names import is_valid_name
from threadloom.functions.numbers import zero_if_null, score_sort_key
from threadloom.operators.cooccurrence import count_shared
from threadloom.operators.partitioning import join_skewed
from threadloom.operators.ranking import top_per_group
from threadloom.sources.scratch import materialize, write_snapshot

# Authors in more communities than this, such as bots, are treated as high-degree authors ("roamers").
ROAMER_COMMUNITIES = 256

# Cosine similarities are compared to six decimals, so scores within this tolerance may still tie.
_TIE_MARGIN = 2e-6

# Number of logarithmic buckets per doubling of the sample size.
_TIERS_PER_DOUBLING = 2


def similar_communities(interactions: DataFrame, k: int = 10) -> DataFrame:
    """Return each community's top ``k`` neighbors by audience cosine similarity.

    The result is exact. Low-degree authors belong to a bounded number of communities, so counting their
    co-occurrences is linear in the input. High-degree authors would pair every community with every other,
    so they are counted in a second pass, only for pairs that could still reach the top ``k``.
    """
    interactions = materialize(interactions)
    degree_flags = interactions.groupBy("author").agg(
        (count("*") > ROAMER_COMMUNITIES).alias("roams")
    )
    members = materialize(
        join_skewed(interactions, degree_flags, ["author"]).select(
            "author", "subreddit", "roams"
        )
    )
    stats = write_snapshot(compute_audience_stats(members), roamers=F.sum("roamers"))
    low_degree_counts = count_shared(
        members.where(~col("roams")), ["author"], "subreddit"
    )
    pair_counts = low_degree_counts.select(
        stack(lit(2), "a", "b", "b", "a").alias("a", "b"), "n_shared"
    )
    if stats.totals["roamers"]:
        pair_counts = _add_high_degree_counts(
            materialize(pair_counts),
            members.where("roams").drop("roams"),
            stats.rows,
            k,
        )
    top_k = _top_k_by_cosine(pair_counts, stats.rows, k).select(
        "a", "place", "b", "n_shared", "cosine"
    )
    return top_k.withColumnsRenamed({"a": "subreddit", "b": "similar_subreddit"})


def compute_audience_stats(members: DataFrame) -> DataFrame:
    """Compute audience statistics for each community.

    ``size`` is the number of authors, ``roamers`` is the number of high-degree authors, and ``crowd`` is a
    128-bit digest of the set of high-degree authors.
    """
    digest_parts = (
        bit_xor(when(col("roams"), xxhash64(lit(salt), "author"))) for salt in range(2)
    )
    counts = [count("*").alias("size"), count_if("roams").alias("roamers")]
    return members.groupBy("subreddit").agg(
        *counts, struct(*digest_parts).alias("crowd")
    )


def find_overlapping_communities(
    comments: DataFrame,
    min_overlap: float = 0.15,
    margin: float = 0.05,
    confidence: float = 0.995,
) -> DataFrame:
    """Find community pairs whose audience Jaccard similarity is approximately ``min_overlap`` or higher.

    Each audience is reduced to a bottom-k sketch: the authors with the lowest hashes, which gives a
    coordinated sample across communities. Sketches are sized so that an estimate is within ``margin`` of
    the true value with probability ``confidence``. Estimates as low as ``min_overlap - margin`` are
    reported, so a true pair is found with probability at least ``confidence``. When both audiences are
    smaller than the sketch size, the similarity is exact and the threshold is ``min_overlap``.
    """
    if not (0 < margin < min_overlap <= 1 and 0 < confidence < 1):
        raise ValueError("need 0 < margin < min_overlap <= 1 and 0 < confidence < 1")
    sketch_size = required_sample_size(margin, confidence)
    valid_comments = comments.where(
        is_valid_name("author") & col("subreddit").isNotNull()
    )
    members = valid_comments.select(
        "subreddit", xxhash64("author").alias("author")
    ).distinct()
    sample = materialize(
        top_per_group(members, ["subreddit"], ["author"], sketch_size).drop("place")
    )
    sketches = materialize(
        sample.groupBy("subreddit").agg(collect_list("author").alias("sketch"))
    )
    pairs = _join_pair_attributes(
        find_overlap_candidates(sample, sketch_size, min_overlap, margin), sketches
    )

    is_exact = greatest(F.size("sketch_a"), F.size("sketch_b")) < sketch_size
    cutoff = when(is_exact, min_overlap).otherwise(min_overlap - margin)
    estimates = pairs.select(
        "a",
        "b",
        cutoff,
        evaluate_once(_jaccard(col("sketch_a"), col("sketch_b"), sketch_size)),
    )
    estimates = estimates.toDF("subreddit_a", "subreddit_b", "cutoff", "approx_overlap")
    return estimates.where(col("approx_overlap") >= col("cutoff")).drop("cutoff")


def required_sample_size(margin: float, confidence: float) -> int:
    """Return the sample size needed to estimate any proportion within ``margin`` at the given ``confidence``."""
    return math.ceil((NormalDist().inv_cdf((1 + confidence) / 2) / (2 * margin)) ** 2)


def find_overlap_candidates(
    sample: DataFrame, sketch_size: int, min_overlap: float, margin: float
) -> DataFrame:
    """Return all pairs ``(a, b)`` whose samples of up to ``sketch_size`` authors could meet the overlap threshold.

    Shared low-degree authors are counted directly. Pairs that share only high-degree authors are found by
    prefix filtering: with authors sorted by ascending degree, a pair can share at most the authors from its
    first shared author onward. A high-degree author therefore pairs a community only with communities small
    enough for its ``remaining`` authors to meet the threshold.
    """

    def min_shared_authors(size_a: Column, size_b: Column) -> Column:
        exact = min_overlap / (1 + min_overlap) * (size_a + size_b)
        sampled = least(exact, lit((min_overlap - margin) * sketch_size))
        return (
            when(greatest(size_a, size_b) < sketch_size, exact).otherwise(sampled)
            - 1e-9
        )

    def size_bucket(size: Column) -> Column:
        return when(
            size < sketch_size, floor(_TIERS_PER_DOUBLING * log2(size))
        ).otherwise(-1)

    with_degree = join_skewed(
        sample, sample.groupBy("author").agg(count("*").alias("reach")), ["author"]
    )
    is_high_degree = col("reach") > ROAMER_COMMUNITIES
    members = materialize(with_degree)
    stats = write_snapshot(
        members.groupBy("subreddit").agg(
            count("*").alias("size"), count_if(is_high_degree).alias("roamers")
        ),
        roamers=F.sum("roamers"),
    )
    pair_counts = count_shared(members.where(~is_high_degree), ["author"], "subreddit")
    if stats.totals["roamers"]:
        degree_desc_window = Window.partitionBy("subreddit").orderBy(
            desc("reach"), desc("author")
        )
        postings = members.where(is_high_degree).withColumn(
            "remaining", row_number().over(degree_desc_window)
        )
        postings = postings.join(stats.rows, "subreddit").withColumn(
            "own", size_bucket(col("size"))
        )
        postings = postings.withColumn(
            "other", explode(sequence(lit(-1), size_bucket(lit(sketch_size - 1))))
        )
        min_other_size = when(col("other") < 0, sketch_size).otherwise(
            F.pow(2, col("other") / _TIERS_PER_DOUBLING)
        )
        postings = materialize(
            postings.where(
                col("remaining") >= min_shared_authors(col("size"), min_other_size)
            )
        )
        swapped = postings.withColumns({"own": col("other"), "other": col("own")})
        high_degree_pairs = count_shared(
            postings, ["author", "own", "other"], "subreddit", others=swapped
        )
        pair_counts = pair_counts.union(
            high_degree_pairs.where(col("a") < col("b")).withColumn("n_shared", lit(0))
        )
    max_shared = col("n_shared") + least("roamers_a", "roamers_b")
    candidates = _join_pair_attributes(pair_counts, stats.rows).where(
        max_shared >= min_shared_authors(col("size_a"), col("size_b"))
    )
    return candidates.select("a", "b").distinct()


def _join_pair_attributes(pairs: DataFrame, communities: DataFrame) -> DataFrame:
    """Join the attributes of communities ``a`` and ``b`` to each pair, suffixed with ``_a`` and ``_b``."""
    for side in "ab":
        names = [
            side if name == "subreddit" else f"{name}_{side}"
            for name in communities.columns
        ]
        pairs = pairs.join(communities.toDF(*names), side)
    return pairs


def _cosine(n_shared: Column) -> Column:
    return n_shared / sqrt(col("size_a").cast("double") * col("size_b"))


def _top_k_by_cosine(pair_counts: DataFrame, stats: DataFrame, k: int) -> DataFrame:
    scored = _join_pair_attributes(pair_counts, stats).withColumn(
        "cosine", _cosine(col("n_shared"))
    )
    return top_per_group(scored, ["a"], [score_sort_key("cosine").desc(), "b"], k)


def _add_high_degree_counts(
    pair_counts: DataFrame, roamers: DataFrame, stats: DataFrame, k: int
) -> DataFrame:
    """Return the total ``n_shared`` for every pair ``(a, b)`` that could rank in the top ``k`` for ``a``.

    ``pair_counts`` covers low-degree authors only. High-degree authors can only increase a similarity, so
    the ``k``-th highest similarity of ``a`` without them is a lower bound (``bar``). Pairs whose upper bound
    falls below it are pruned.
    """
    kth_neighbors = _top_k_by_cosine(pair_counts, stats, k).where(col("place") == k)
    thresholds = kth_neighbors.select(
        col("a").alias("subreddit"), (col("cosine") - _TIE_MARGIN).alias("bar")
    )
    stats = materialize(
        stats.join(thresholds, "subreddit", "left").withColumn(
            "bar", greatest("bar", lit(0.0))
        )
    )

    max_cosine = _cosine(col("n_shared") + least("roamers_a", "roamers_b"))
    candidates = _join_pair_attributes(pair_counts, stats).where(
        max_cosine >= col("bar_a")
    )
    candidates = materialize(
        candidates.select("a", "b", "n_shared", "crowd_a", "crowd_b")
    )

    # A pair may appear on both sides of the union with the same count; the max below deduplicates it.
    high_degree_counts = _count_shared_high_degree_authors(
        candidates, roamers, stats
    ).union(find_high_degree_candidates(roamers, stats, k))
    high_degree_counts = high_degree_counts.toDF("a", "b", "n_roamers")
    return (
        candidates.unionByName(high_degree_counts, allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(
            (zero_if_null(F.max("n_shared")) + zero_if_null(F.max("n_roamers"))).alias(
                "n_shared"
            )
        )
    )


def _count_shared_high_degree_authors(
    pairs: DataFrame, roamers: DataFrame, stats: DataFrame
) -> DataFrame:
    """Count shared high-degree authors for ``pairs``, once per distinct pair of ``crowd`` digests."""
    digest_authors = materialize(
        roamers.join(stats, "subreddit").select("author", "crowd").distinct()
    )
    join_keys = ["crowd_a", "crowd_b"]
    authors_a = (
        pairs.select(*join_keys)
        .distinct()
        .join(digest_authors.toDF("author", "crowd_a"), "crowd_a")
    )
    counts = (
        authors_a.join(digest_authors.toDF("author", "crowd_b"), ["author", "crowd_b"])
        .groupBy(*join_keys)
        .count()
    )
    return join_skewed(pairs, counts, join_keys).select("a", "b", "count")


def find_high_degree_candidates(
    roamers: DataFrame, stats: DataFrame, k: int
) -> DataFrame:
    """Count shared high-degree authors for pairs where those alone could meet the threshold (``bar``) of ``a``.

    The cosine similarity of such a pair is at most the geometric mean of the two audiences' fractions of
    high-degree authors. Communities are therefore bucketed by that fraction, which halves with each bucket,
    and each community probes only the buckets that could meet its threshold.

    Candidates with the same ``crowd`` digest have identical high-degree authors, so only the smallest can
    rank in the top ``k``. The ``k + 1`` smallest are kept (one extra to allow for a self-match), along with
    any close enough in size to tie after the similarity is rounded.
    """
    high_degree_fraction = col("roamers") / col("size")
    bucket = floor(-log2(high_degree_fraction))
    max_bucket, max_size = stats.agg(F.max(bucket), F.max("size")).first()
    max_probe_bucket = least(
        floor(-log2(F.pow("bar", 2) / high_degree_fraction)), lit(max_bucket)
    )
    postings = roamers.join(stats, "subreddit")
    probes = postings.where(max_probe_bucket >= 0).withColumn(
        "tier", explode(sequence(lit(0), max_probe_bucket))
    )

    top_by_name = materialize(
        top_per_group(stats, ["crowd", "size"], ["subreddit"], k + 1).drop("place")
    )
    size_cutoffs = (
        top_per_group(top_by_name, ["crowd"], ["size"], k + 1)
        .groupBy("crowd")
        .agg(F.max("size").alias("limit"))
    )
    is_candidate = F.pow("size", -0.5) >= F.pow(
        "limit", -0.5
    ) - _TIE_MARGIN * math.sqrt(max_size)
    candidates = roamers.join(
        join_skewed(top_by_name, size_cutoffs, ["crowd"]).where(is_candidate),
        "subreddit",
    )
    return count_shared(
        probes,
        ["author", "tier"],
        "subreddit",
        others=candidates.withColumn("tier", bucket),
    )


def _jaccard(a: Column, b: Column, sketch_size: int) -> Column:
    """Compute the Jaccard similarity of two sketches over the hash range that both fully cover."""
    hash_cutoff = least(
        *(when(F.size(sketch) >= sketch_size, array_max(sketch)) for sketch in (a, b))
    )
    union = array_union(a, b)
    union_size = coalesce(array_position(sort_array(union), hash_cutoff), F.size(union))
    return F.size(array_intersect(a, b)) / union_size
