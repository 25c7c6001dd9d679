"""Inverted index postings and the blocks used to shuffle and store them.

A posting is ``(term, id, tf, doc_length)``. A block holds a ``term`` and an array of its ``postings`` for
a bounded set of comments, so a frequent term produces many blocks rather than one large block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType

from threadloom.schema import string_schema

_POSTING_SCHEMA = (
    string_schema("id").add("tf", IntegerType()).add("doc_length", IntegerType())
)
BLOCK_SCHEMA = string_schema("term").add("postings", ArrayType(_POSTING_SCHEMA))

# Matches the default Arrow batch size.
_COMMENTS_PER_BLOCK = 10_000


def build_posting_blocks(documents: DataFrame) -> DataFrame:
    """Build posting blocks from the output of ``terms.with_terms``, which must be unique on ``id``.

    Each task inverts its own documents one batch at a time. A later shuffle by term then moves and
    sorts one row per term and batch instead of one per posting.
    """
    return documents.select("id", "terms", "doc_length").mapInArrow(
        _invert_batches, BLOCK_SCHEMA
    )


def explode_postings(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per posting, keeping the other block columns."""
    return blocks.select("*", inline("postings")).drop("postings")


def pack_postings(postings: DataFrame, n_comments: int) -> DataFrame:
    """Group the postings of about ``n_comments`` comments into full-sized blocks."""
    shard = pmod(
        xxhash64("id"), lit(max(1, math.ceil(n_comments / _COMMENTS_PER_BLOCK)))
    )
    blocks = postings.groupBy("term", shard).agg(
        collect_list(struct(*_POSTING_SCHEMA.names)).alias("postings")
    )
    return blocks.select(*BLOCK_SCHEMA.names)


def term_statistics(postings: DataFrame) -> DataFrame:
    """Compute the document frequency and total occurrence count of each term."""
    return postings.groupBy("term").agg(
        count("*").alias("n_comments"), F.sum("tf").alias("n_occurrences")
    )


def _invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = pc.list_flatten(batch["terms"]).dictionary_encode()
        # Encode each token as a single integer that sorts by term, then by document.
        term_doc_keys = tokens.indices.to_numpy().astype(np.int64) * batch.num_rows
        term_doc_keys += pc.list_parent_indices(batch["terms"]).to_numpy()
        term_doc_keys, frequencies = np.unique(term_doc_keys, return_counts=True)
        term_indices, doc_indices = np.divmod(term_doc_keys, batch.num_rows)

        fields = [
            batch["id"].take(doc_indices),
            frequencies.astype(np.int32),
            batch["doc_length"].take(doc_indices),
        ]
        offsets = np.searchsorted(
            term_indices, np.arange(len(tokens.dictionary) + 1)
        ).astype(np.int32)
        postings = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, _POSTING_SCHEMA.names)
        )
        yield pa.record_batch({"term": tokens.dictionary, "postings": postings})
