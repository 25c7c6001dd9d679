"""Exact token counts for texts of any length, using overlap resynchronisation.

Tokenizing takes about 100 times a text's size in memory, so long texts are encoded in overlapping chunks.
Tokens near a chunk's edges are unreliable, so adjacent chunks are spliced only where both are correct.

Tokenizers split a text into *units* that no token can cross and encode each independently. A unit's start
depends on the text from the start of the previous unit to at most ``reach`` characters ahead. A unit boundary
at least ``reach`` characters from the end of the left chunk is therefore also a boundary in the full text.
If the right chunk starts a unit at the same offset, it matches the full-text encoding from that point on.
"""

import json
import os
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from threadloom.llm.batches import iter_slices
from threadloom.llm.byte_bpe import SPLIT_PATTERN
from threadloom.llm.columns import sanitize_text

# Split patterns and normalisers look at most this many characters past the end of a unit.
_LOOKAHEAD = 4

_SLICE_BYTES = 2**17


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    text: str = "text",
    chunk_chars: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Add the UTF-8 byte count ``n_bytes`` and the exact token count ``n_tokens`` of each text.

    ``tokenizer_path`` is a ``tokenizers`` .json or a sentencepiece .model file, which is shipped in the task
    closure. No special tokens, truncation or padding are applied. Null and empty texts have zero tokens.
    Texts longer than ``chunk_chars`` are encoded in chunks that overlap by at least ``overlap`` characters.
    Duplicate rows are preserved, existing output columns are overwritten, and an empty DataFrame stays empty.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("overlap must be between 1 and chunk_chars")
    load_tokenizer = make_tokenizer_loader(tokenizer_path)

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer()
        for batch in batches:
            for batch_slice in iter_slices(batch, _SLICE_BYTES):
                yield pa.array(
                    [
                        _count_text_tokens(value, tokenizer, chunk_chars, overlap)
                        for value in batch_slice.to_pylist()
                    ],
                    pa.int64(),
                )

    clean_text = sanitize_text(text)
    return documents.withColumns(
        {
            "n_bytes": octet_length(clean_text).cast("bigint"),
            "n_tokens": count_tokens_udf(clean_text),
        }
    )


@dataclass(frozen=True)
class Chunk:
    """The encoding of ``text[start:end]``: token ids, chunk-relative offsets and each token's unit index."""

    start: int
    end: int
    ids: list[int]
    offsets: list[tuple[int, int]]
    units: list[int]

    def boundaries(self, low: int, high: int) -> dict[tuple[int, int, int], int]:
        """Map ``(text offset, previous id, id)`` to the token index for each unit boundary in ``[low, high)``."""
        first, last = (
            bisect_left(self.offsets, (offset - self.start,)) for offset in (low, high)
        )
        return {
            (
                self.start + self.offsets[index][0],
                self.ids[index - 1],
                self.ids[index],
            ): index
            for index in range(max(first, 1), last)
            if self.units[index] != self.units[index - 1]
        }


class JsonTokenizer:
    """Wrapper for a ``tokenizers`` tokenizer. Its units are the pre-tokens and the added tokens."""

    def __init__(self, definition: bytes, ranks: dict[bytes, int] | None):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ranked = ranks and tiktoken.Encoding(
            "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.reach = _LOOKAHEAD + max(map(len, self._added), default=0)

    def count(self, text: str) -> int:
        """Count the tokens in a text that fits in one chunk.

        Offsets are not needed, so tiktoken with equivalent ``ranks`` gives the same count several times faster. This
        fast path is skipped for added tokens and for recent Unicode characters the libraries might classify differently.
        """
        is_plain_text = text.isascii() or text.replace("\n", " ").isprintable()
        if (
            self._ranked
            and is_plain_text
            and not any(token in text for token in self._added)
        ):
            return len(self._ranked.encode_ordinary(text))
        return len(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        """Encode ``text[start:end]`` with token offsets."""
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        return Chunk(start, end, encoding.ids, encoding.offsets, encoding.word_ids)


class PieceTokenizer:
    """Wrapper for a sentencepiece model. Units split between characters that are not adjacent in any piece."""

    def __init__(self, definition: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(
            model_proto=definition
        )
        regular_ids = (
            piece_id
            for piece_id in range(len(model))
            if not (model.is_byte(piece_id) or model.is_unknown(piece_id))
        )
        self._pieces = {
            piece_id: model.id_to_piece(piece_id) for piece_id in regular_ids
        }
        self._joinable = {
            pair for piece in self._pieces.values() for pair in pairwise(piece)
        }
        self.reach = _LOOKAHEAD + max(map(len, self._pieces.values()))

    def count(self, text: str) -> int:
        """Count the tokens in a text that fits in one chunk."""
        return len(self._model.encode(text))

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        """Encode ``text[start:end]`` with token offsets."""
        encoding = self._model.encode(text[start:end], return_type="offset_mapping")
        pieces = map(self._pieces.get, encoding["ids"])
        boundary_flags = (
            bool(a and b and (a[-1], b[0]) not in self._joinable)
            for a, b in pairwise(pieces)
        )
        return Chunk(
            start,
            end,
            encoding["ids"],
            encoding["offsets"],
            list(accumulate(boundary_flags, initial=0)),
        )


Tokenizer = JsonTokenizer | PieceTokenizer


def make_tokenizer_loader(path: str) -> Callable[[], Tokenizer]:
    """Read a tokenizer file and return a factory that builds the tokenizer on the driver or an executor."""
    definition = Path(path).read_bytes()
    if path.endswith(".model"):
        return partial(PieceTokenizer, definition)
    return partial(JsonTokenizer, definition, _get_mergeable_ranks(definition))


def encode_in_chunks(
    text: str, tokenizer: Tokenizer, chunk_chars: int, overlap: int
) -> Iterator[list[int]]:
    """Yield the token ids of the full text in consecutive segments.

    If two chunks share no stable boundary, the overlap is doubled until they do or the left chunk reaches the
    end of the text. A chunk therefore exceeds its nominal size only around a comparably long unit.
    """
    left = tokenizer.chunk(text, 0, chunk_chars)
    start_index = 0
    current_overlap = overlap
    while left.end < len(text):
        right = tokenizer.chunk(
            text, left.end - current_overlap, left.end + chunk_chars
        )
        stable_range = (right.start + tokenizer.reach, left.end - tokenizer.reach)
        left_boundaries = left.boundaries(*stable_range)
        right_boundaries = right.boundaries(*stable_range)
        if shared_boundaries := left_boundaries.keys() & right_boundaries.keys():
            splice_point = max(shared_boundaries)
            yield left.ids[start_index : left_boundaries[splice_point]]
            left = right
            start_index = right_boundaries[splice_point]
            current_overlap = overlap
        else:
            left = tokenizer.chunk(text, left.start, left.end + current_overlap)
            current_overlap = 2 * current_overlap
    yield left.ids[start_index:]


def _count_text_tokens(
    text: str, tokenizer: Tokenizer, chunk_chars: int, overlap: int
) -> int:
    if len(text) <= chunk_chars:
        return tokenizer.count(text)
    return sum(map(len, encode_in_chunks(text, tokenizer, chunk_chars, overlap)))


def _get_mergeable_ranks(definition: bytes) -> dict[bytes, int] | None:
    """Return token ranks for a plain byte-level BPE, or None if merging by rank could differ from its merge list.

    The two are equivalent if every token encodes to itself, because a token's bytes can then only be
    formed from the pair in its listed merge.
    """
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
    )
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if not is_byte_level_bpe or any(
        [
            *unsupported_options,
            model.get("ignore_merges"),
            config["normalizer"],
            pre_tokenizer["add_prefix_space"],
        ]
    ):
        return None
    # Visible Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = sorted(set(range(256)).difference(visible_bytes))
    codepoint_to_byte = {byte: byte for byte in visible_bytes} | dict(
        enumerate(remapped_bytes, 0x100)
    )
    tokens = [
        *map(chr, codepoint_to_byte),
        *("".join(merge).replace(" ", "") for merge in model["merges"]),
    ]
    tokenize = tokenizers.Tokenizer.from_buffer(definition).model.tokenize
    if len(set(tokens)) < len(tokens) or any(
        [part.value for part in tokenize(token)] != [token] for token in tokens
    ):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }
