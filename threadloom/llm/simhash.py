"""Near-duplicate detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

Fingerprints are deduplicated first, so any number of copies costs the same as one document. They are then
bucketed by bit masks, at least one of which excludes every bit in which two similar fingerprints differ.
Oversized buckets are split recursively on the bits their mask excluded. No edge is missed, no task receives a
bucket above a fixed size, and each task emits only a spanning forest of its edges.
"""

import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from threadloom.graph.components import connected_components, min_connected_ids
from threadloom.llm.arrays import collection_literal, let
from threadloom.llm.batches import flatten_lists, iter_slices
from threadloom.llm.columns import sanitize_text, unique_column_name, with_udf_result
from threadloom.operators.partitioning import join_skewed
from threadloom.operators.ranking import top_per_group
from threadloom.sources.scratch import materialize, write_snapshot

# Buckets with more fingerprints than this are split. This affects the query plan, never the result.
BUCKET_SIZE = 512

_WORD = r"[^\x20\x09-\x0D]+"
_VALUES_PER_SLICE = 2**16


def with_simhash(
    documents: DataFrame, *, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a 64-bit ``fingerprint``: each bit is 1 if it is set in over half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lower-cased. A shingle is ``shingle_words`` words joined by spaces,
    weighted by frequency. Shorter texts form a single shingle, and texts with no words get fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ",
                    *(get(words, start + offset) for offset in range(shingle_words)),
                )
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle))

    @arrow_udf("bigint")
    def majority_bits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for hashes in iter_slices(batch, _VALUES_PER_SLICE):
                yield pa.array(_majority_bits(*flatten_lists(hashes)))

    clean_text = sanitize_text(text)
    lower_text = translate(clean_text, string.ascii_uppercase, string.ascii_lowercase)
    lower_text = when(
        octet_length(clean_text) == length(clean_text), lower(clean_text)
    ).otherwise(lower_text)
    hashes = let(regexp_extract_all(lower_text, lit(_WORD), 0), hash_shingles)
    return with_udf_result(documents, "fingerprint", majority_bits, hashes)


def near_duplicate_groups(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Group near-duplicate documents, returning only ``(key, fingerprint, component_id)`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest key in
    the document's connected component. Null and blank texts have fingerprint 0 and are linked like any other.
    ``component_id`` is null only if every key in the group is null. Texts are never truncated, duplicate rows
    are preserved, and empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(documents, col(key), text, shingle_words)
    groups = fingerprints.join(
        _cluster_fingerprints(fingerprints, max_distance).drop("key"), "fingerprint"
    )
    return groups.select(
        col("key").alias(key), "fingerprint", col("lowest").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, with its columns unchanged.

    The row with the smallest key is kept, with nulls sorted last. Ties are broken by row content.
    """
    row_id = struct(
        col(key).isNull().alias("last"),
        col(key).alias("key"),
        xxhash64(text).alias("text"),
    )
    groups = _cluster_fingerprints(
        _compute_fingerprints(documents, row_id, text, shingle_words), max_distance
    )
    row_id_col = unique_column_name(documents, "_row")
    rank_col = unique_column_name(documents, "_place")
    # As JSON, the join key has the same type on both sides, so the join reuses the deduplication shuffle.
    ids_to_keep = groups.where(col("key") == col("lowest")).select(
        to_json("key").alias(row_id_col)
    )
    tiebreaker = to_json(
        struct(
            *(
                f"`{name.replace('`', '``')}`"
                for name in documents.columns
                if name != text
            )
        )
    )
    deduplicated = top_per_group(
        documents.withColumn(row_id_col, to_json(row_id)),
        [row_id_col],
        [tiebreaker],
        1,
        rank_col,
    )
    return deduplicated.join(ids_to_keep, row_id_col).drop(row_id_col, rank_col)


def covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Build masks that extend ``base_mask`` so that any ``max_distance`` free bits are all excluded by some mask.

    Each free bit gets a non-zero label of ``max_distance + 1`` bits, and each non-zero selector of that length
    picks the bits whose label has an odd overlap with it. Any ``max_distance`` labels are too few to span the space,
    so some selector is orthogonal to all of them. Masks are signed 64-bit integers to match Spark's bigint.
    """
    labels = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [
        value
        for value in (*(1 << bit for bit in range(63)), -(1 << 63))
        if not base_mask & value
    ]
    return [
        base_mask
        + sum(
            value
            for i, value in enumerate(free_bits)
            if (labels[i % len(labels)] & selector).bit_count() % 2
        )
        for selector in labels
    ]


def spanning_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(src, dst)`` edges between distinct fingerprints with the same connectivity as all similar pairs."""
    # With this few free bits, a bucket either cannot exceed BUCKET_SIZE or cannot be split further.
    leaf_free_bits = max(BUCKET_SIZE.bit_length() - 1, max_distance)
    bucket_keys = ["mask", "masked"]
    members, masks, levels = (
        fingerprints.select("fingerprint", lit(0).alias("mask")),
        [0],
        [],
    )
    while masks:
        child_masks = collection_literal(
            {mask: covering_masks(max_distance, mask) for mask in masks},
            "map<string, array<bigint>>",
        )
        entries = members.select(
            "fingerprint",
            explode(child_masks[col("mask").cast("string")]).alias("mask"),
        )
        entries = entries.withColumn(
            "masked", col("fingerprint").bitwiseAND(col("mask"))
        )
        sizes = (
            entries.where(64 - bit_count("mask") > leaf_free_bits)
            .groupBy(*bucket_keys)
            .count()
        )
        oversized = write_snapshot(
            sizes.where(col("count") > BUCKET_SIZE).select(*bucket_keys),
            masks=collect_set("mask"),
        )
        if masks := sorted(oversized.totals["masks"]):
            members = materialize(
                entries.join(oversized.rows, bucket_keys, "left_semi")
            )
            entries = entries.join(oversized.rows, bucket_keys, "left_anti")
        # Nearly all buckets have one member, so partial aggregation before the shuffle would not help.
        grouped = (
            entries.repartition(*bucket_keys)
            .groupBy(*bucket_keys)
            .agg(collect_list("fingerprint").alias("members"))
        )
        levels.append(grouped.where(size("members") > 1).select("members"))
    buckets = reduce(DataFrame.union, levels)
    return buckets.mapInArrow(
        partial(_build_spanning_forests, max_distance=max_distance),
        "src bigint, dst bigint",
    )


def _compute_fingerprints(
    documents: DataFrame, key: Column, text: str, shingle_words: int
) -> DataFrame:
    texts = documents.select(key.alias("key"), col(text).alias("text"))
    return materialize(with_simhash(texts, shingle_words=shingle_words).drop("text"))


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``key`` and its component's minimum key (``lowest``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(
        materialize(spanning_links(distinct, max_distance).distinct())
    )
    components = components.select(col("id").alias("fingerprint"), "component")
    labelled = materialize(distinct.join(components, "fingerprint", "left"))
    linked = labelled.where(col("component").isNotNull())
    singletons = labelled.where(col("component").isNull())
    linked = join_skewed(
        linked,
        linked.groupBy("component").agg(F.min("key").alias("lowest")),
        ["component"],
    )
    return materialize(
        linked.unionByName(singletons.withColumn("lowest", col("key"))).drop(
            "component"
        )
    )


def _majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each list in the flattened ``hashes``, return the bits that are set in over half of its values."""
    non_empty = lengths > 0
    starts = (np.cumsum(lengths) - lengths)[non_empty]
    majorities = np.zeros((len(lengths), 64), bool)
    for bit in range(64 if len(hashes) else 0):
        majorities[non_empty, bit] = (
            2 * np.add.reduceat((hashes >> bit) & 1, starts) > lengths[non_empty]
        )
    return np.packbits(majorities, axis=1, bitorder="little").view("<i8").ravel()


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the smallest one in its connected component within a slice of buckets."""
    for batch in batches:
        for buckets in iter_slices(batch["members"], _VALUES_PER_SLICE):
            members, sizes = flatten_lists(buckets)
            distinct, vertex_ids = np.unique(members, return_inverse=True)
            roots = np.arange(len(distinct))
            positions = np.arange(len(members))
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            for offset in range(1, sizes.max()):
                positions = positions[positions + offset < bucket_ends[positions]]
                diff_bits = (members[positions] ^ members[positions + offset]).view(
                    np.uint64
                )
                matches = positions[np.bitwise_count(diff_bits) <= max_distance]
                src = roots[vertex_ids[matches]]
                dst = roots[vertex_ids[matches + offset]]
                if (src != dst).any():
                    roots = min_connected_ids(src, dst, len(distinct))[roots]
            non_root = distinct[roots] != distinct
            yield pa.record_batch(
                {"src": distinct[non_root], "dst": distinct[roots[non_root]]}
            )
