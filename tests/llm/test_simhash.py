import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.helpers import get_final_plan, rows, make_df
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
)
from threadloom.llm import queries, simhash
from threadloom.session import configured
from threadloom.sources.tables import read_table


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_component_ids(vertices, edges):
    parent = {vertex: vertex for vertex in vertices}

    def find(vertex):
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {vertex: find(vertex) for vertex in vertices}


def brute_force_groups(fingerprints):
    similar_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    )
    return find_component_ids(fingerprints, similar_pairs)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_distance(distance):
    for fixed_mask in (0, simhash.covering_masks(3)[5]):
        masks = [mask % 2**64 for mask in simhash.covering_masks(distance, fixed_mask)]
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, distance)
        )


@pytest.mark.parametrize("bucket_size", [512, 16])
def test_spanning_links_match_brute_force_components(spark, monkeypatch, bucket_size):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", bucket_size)
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(100)}
    for centre, bits in ((rng.getrandbits(64), range(64)), (0, range(0, 64, 5))):
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
            for _ in range(500)
        }
    signed_values = [value - 2**63 for value in values]
    edges = simhash.spanning_links(
        make_df(spark, "fingerprint bigint", [(value,) for value in signed_values]), 3
    ).collect()
    assert find_component_ids(signed_values, edges) == brute_force_groups(
        {value: value for value in signed_values}
    )
    assert len(edges) < 15 * len(values)


def test_groups_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two  words",
        "àéî straße",
        generate_prose(100_000),
        generate_prose(100_000) + " more",
        generate_prose(100_000, 1),
    ]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in enumerate(texts)}
    actual = sorted(
        simhash.near_duplicate_groups(make_documents_df(spark, texts)).collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == list(fingerprints.values())
    assert [row.component_id for row in actual] == list(
        brute_force_groups(fingerprints).values()
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_prose(3000, seed) for seed in range(4))
    input_rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, a + " x"),
        (5, b),
        (None, c),
        (None, c),
        (None, d),
        (9, None),
        (8, ""),
    ]
    input_rows += [(doc_id, b) for doc_id in range(100, 400)]
    deduplicated_df = simhash.drop_near_duplicates(
        make_df(spark, DOCUMENT_SCHEMA, input_rows)
    )
    assert rows(deduplicated_df) == rows(
        make_df(spark, DOCUMENT_SCHEMA, [(5, a), (5, b), (None, c), (None, d), (8, "")])
    )


def test_deduplication_shuffles_texts_once(spark, corpus_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            simhash.drop_near_duplicates(read_table(spark, corpus_dir, "documents"))
        )
    # One shuffle for the texts and one for the IDs to keep.
    assert plan.count("Exchange hashpartitioning") == 2


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in corpus.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_groups(fingerprints).items()
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, corpus_dir).collect())
    ) == sorted(expected)
