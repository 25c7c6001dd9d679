import base64
import struct
from hashlib import sha256
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
from pyspark.sql.functions import col, lit, unhex

from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_prose,
)
from threadloom.llm import byte_bpe, queries

MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"


def load_reference_encoding(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "expected",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return byte_bpe.load_vocabulary(f"{tokenizer_dir}/{MULTILINGUAL_VOCAB_FILE}")


def test_pieces_are_scored_by_negative_rank(vocabulary):
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
    assert [model.get_score(rank) for rank in (0, 256, 50_255)] == [0, -256, -50_255]
    assert model.normalize(" Ａ  ﬁ ") == " Ａ  ﬁ "


@pytest.mark.parametrize("name", [MULTILINGUAL_VOCAB_FILE, "byte_bpe_50k.tiktoken"])
def test_encoding_matches_tiktoken_for_all_tokens_and_characters(tokenizer_dir, name):
    codec = byte_bpe.Codec(byte_bpe.load_vocabulary(f"{tokenizer_dir}/{name}"))
    reference = load_reference_encoding(f"{tokenizer_dir}/{name}")
    texts = [token.decode(errors="ignore") for token in reference.token_byte_values()]
    texts += [
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    mismatches = [
        text
        for text, ids in zip(texts, codec.encode(texts))
        if ids != pack_token_ids(reference.encode_ordinary(text))
    ]
    assert mismatches == []


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, tokenizer_dir):
    texts = [*EDGE_CASE_TEXTS, generate_prose(100_000), "a" * 100_001, " " * 5001]
    reference = load_reference_encoding(f"{tokenizer_dir}/{MULTILINGUAL_VOCAB_FILE}")
    encoded_df = byte_bpe.encode_texts(
        make_documents_df(spark, texts).coalesce(1), vocabulary
    )
    assert collect_column(encoded_df, "token_ids") == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert collect_column(byte_bpe.decode_ids(encoded_df, vocabulary), "decoded") == [
        (text or "").encode() for text in texts
    ]


def test_lists_with_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [0, 1], [0, None], [-1], [50_256]]
    tokens_df = make_df(
        spark, "doc_id bigint, token_ids array<int>", list(enumerate(token_id_lists))
    ).coalesce(1)
    assert collect_column(byte_bpe.decode_ids(tokens_df, vocabulary), "decoded") == [
        None,
        b"",
        b'!"',
        None,
        None,
        None,
    ]


def test_invalid_utf8_becomes_the_replacement_character(spark, vocabulary):
    # Synthetic input: 0xFF is not valid in UTF-8.
    invalid_utf8_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert collect_column(
        byte_bpe.encode_and_decode(invalid_utf8_df, vocabulary), "decoded"
    ) == ["a\ufffdb".encode()]


def test_query_digests_match_tiktoken(spark, corpus_dir, corpus, tokenizer_dir):
    encode = load_reference_encoding(
        f"{tokenizer_dir}/{MULTILINGUAL_VOCAB_FILE}"
    ).encode_ordinary
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in corpus.items()
    ]
    assert sorted(
        map(tuple, queries.byte_bpe_digests(spark, corpus_dir).collect())
    ) == sorted(expected)
