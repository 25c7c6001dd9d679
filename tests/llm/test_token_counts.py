import random

import pytest
import sentencepiece
import tokenizers

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_prose,
)
from threadloom.llm import queries
from threadloom.llm.token_counts import (
    count_tokens,
    encode_in_chunks,
    make_tokenizer_loader,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def load_reference_encoder(path):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def load(path):
    return make_tokenizer_loader(path)()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_encoding_matches_full_text_encoding(tokenizer_dir, name):
    tokenizer = load(f"{tokenizer_dir}/{name}")
    encode = load_reference_encoder(f"{tokenizer_dir}/{name}")
    rng = random.Random(1)
    fragments = [
        *filter(None, EDGE_CASE_TEXTS),
        "a" * 150,
        " " * 90,
        "'",
        "'r",
        "e",
        "12" * 40,
        "<|endof",
        "text|>",
        generate_prose(12),
    ]
    for _ in range(150):
        text = "".join(rng.choices(fragments, k=40))
        encoded_chunks = encode_in_chunks(
            text, tokenizer, rng.randint(64, 200), rng.randint(1, 64)
        )
        assert [token for chunk in encoded_chunks for token in chunk] == encode(text)
        assert tokenizer.count(text) == len(encode(text))


def test_token_counts_match_reference_for_short_unicode_texts(tokenizer_dir):
    tokenizer = load(f"{tokenizer_dir}/{TOKENIZER_FILES[0]}")
    encode = load_reference_encoder(f"{tokenizer_dir}/{TOKENIZER_FILES[0]}")
    printable_chars = [chr(code) for code in range(0x33000) if chr(code).isprintable()]
    texts = [
        "'s".join(printable_chars[start : start + 50]) + "'s"
        for start in range(0, len(printable_chars), 50)
    ]
    texts += [f"a {chr(code)}{chr(code)}'s  \n{chr(code)} " for code in range(256)]
    assert [tokenizer.count(text) for text in texts] == [
        len(encode(text)) for text in texts
    ]


def test_chunk_overlap_grows_only_around_long_pretoken(tokenizer_dir, monkeypatch):
    tokenizer = load(f"{tokenizer_dir}/{TOKENIZER_FILES[0]}")
    chunk_sizes, encode_chunk = [], tokenizer.chunk

    def chunk_spy(text, start, end):
        chunk_sizes.append(end - start)
        return encode_chunk(text, start, end)

    monkeypatch.setattr(tokenizer, "chunk", chunk_spy)
    list(encode_in_chunks(generate_prose(2000), tokenizer, 500, 100))
    assert max(chunk_sizes) == 600
    list(
        encode_in_chunks(
            generate_prose(500) + "x" * 2000 + generate_prose(2000), tokenizer, 500, 100
        )
    )
    assert 2000 < max(chunk_sizes) < 5000 and chunk_sizes[-1] == 600


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_in_edge_case_and_very_long_texts(spark, tokenizer_dir, name):
    texts = [*EDGE_CASE_TEXTS, generate_prose(60_000), "ab" * 20_000]
    encode = load_reference_encoder(f"{tokenizer_dir}/{name}")
    counts_df = count_tokens(
        make_documents_df(spark, texts).coalesce(1), f"{tokenizer_dir}/{name}"
    )
    assert collect_column(counts_df, "n_tokens") == [
        len(encode(text or "")) for text in texts
    ]
    assert collect_column(counts_df, "n_bytes") == [
        len((text or "").encode()) for text in texts
    ]


def test_query_matches_reference_tokenizer(spark, corpus_dir, corpus, tokenizer_dir):
    encode = load_reference_encoder(f"{tokenizer_dir}/{TOKENIZER_FILES[0]}")
    expected = [
        (doc_id, len(text.encode()), n := len(encode(text)), n > 512)
        for doc_id, text in corpus.items()
    ]
    assert sorted(
        map(tuple, queries.token_counts(spark, corpus_dir).collect())
    ) == sorted(expected)
