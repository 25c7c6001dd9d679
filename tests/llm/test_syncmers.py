import pytest
import xxhash
from pyspark.sql.functions import col

from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_prose,
)
from threadloom.llm.syncmers import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    digest,
    fingerprint_texts,
    likeness,
    shared_passages,
)


def closed_syncmers(symbols, k, s):
    def hash_smer(smer):
        value = 42
        for symbol in smer:
            value = xxhash.xxh64_intdigest(symbol.encode(), value)
        return value ^ 2**63

    smer_hashes = [hash_smer(symbols[i : i + s]) for i in range(len(symbols) - s + 1)]
    windows = (smer_hashes[i : i + k - s + 1] for i in range(len(symbols) - k + 1))
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]


def compare_pairs(spark, pairs, compare_fn):
    pairs_df = make_df(
        spark,
        "doc_id bigint, a string, b string",
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
    )
    pairs_df = fingerprint_texts(
        fingerprint_texts(pairs_df, text="a", output="left"), text="b", output="right"
    )
    return collect_column(
        pairs_df.withColumn("result", compare_fn(col("left"), col("right"))), "result"
    )


@pytest.mark.parametrize(
    "symbol, split, k, s",
    [
        (WORD_PATTERN, str.split, 5, 2),
        (CHARACTER_PATTERN, list, 16, 4),
        (CHARACTER_PATTERN, list, 3, 2),
    ],
    ids=["words", "characters", "no inner substring"],
)
def test_anchors_match_reference_closed_syncmers(spark, symbol, split, k, s):
    texts = [generate_prose(n, n) for n in (0, 1, 5, 6, 7, 30, 20_000)] + [
        "la " * 50,
        "😀é " * 9 + generate_prose(9),
    ]
    anchors_per_text = collect_column(
        fingerprint_texts(make_documents_df(spark, texts), k=k, s=s, symbol=symbol),
        "anchors",
    )
    for text, anchors in zip(texts, anchors_per_text):
        positions = [anchor["position"] for anchor in anchors]
        assert positions == (closed_syncmers(split(text), k, s) or [0])
        assert all(
            next_pos - pos <= k - s for pos, next_pos in zip(positions, positions[1:])
        )


def test_passage_anchors_are_context_independent(spark):
    passage = generate_prose(90, 1)
    texts = [passage, f"{generate_prose(27, 2)} {passage} {generate_prose(9, 3)}"]
    standalone_anchors, embedded_anchors = collect_column(
        fingerprint_texts(make_documents_df(spark, texts)), "anchors"
    )
    passage_anchors = [
        (anchor["position"] - 27, anchor["hash"])
        for anchor in embedded_anchors
        if 27 <= anchor["position"] <= 27 + 85
    ]
    assert passage_anchors == [
        (anchor["position"], anchor["hash"]) for anchor in standalone_anchors
    ]


def test_similarity_reflects_text_overlap(spark):
    a, b, c = (generate_prose(900, seed) for seed in range(3))
    cjk_text = "".join(chr(0x4E00 + n * 7) for n in range(600))
    pairs = [
        (f"{a} {b}", f"{b} {a}"),
        (f"{a} {b}", f"{a} {c}"),
        (a, b),
        (a, None),
        (cjk_text[:400], cjk_text[200:]),
    ]
    pairs.append(("la " * 400, "la " * 200))
    assert compare_pairs(spark, pairs, likeness) == pytest.approx(
        [1, 1 / 3, 0, 0, 1 / 3, 1 / 2], abs=0.04
    )


def test_equal_texts_have_equal_fingerprints(spark):
    pairs = [(text, text or "") for text in EDGE_CASE_TEXTS]
    assert set(compare_pairs(spark, pairs, likeness)) == {1.0}
    digests_equal = compare_pairs(
        spark,
        [*pairs, ("one", "two")],
        lambda left, right: digest(left) == digest(right),
    )
    assert digests_equal == [True] * len(pairs) + [False]


def test_shared_passages_are_located_in_both_texts(spark):
    first = generate_prose(45, 1)
    second = generate_prose(63, 2)
    left = f"{generate_prose(18, 3)} {first} {generate_prose(9, 4)} {second}"
    right = f"{second} {generate_prose(27, 5)} {first}"
    passages, no_overlap_result = compare_pairs(
        spark, [(left, right), (first, second)], shared_passages
    )
    assert no_overlap_result == [] and [
        p["right_start"] - p["left_start"] for p in passages
    ] == [72, -72]
    for passage, n_words in zip(passages, (45, 63)):
        left_start, right_start, length = passage.values()
        assert (
            length >= n_words - 4
            and left.split()[left_start : left_start + length]
            == right.split()[right_start : right_start + length]
        )
