"""Byte-level BPE encoding and decoding with a SentencePiece model built from a rank file.

SentencePiece merges the adjacent pair that forms the highest-scoring piece, leftmost first. Mapping each byte to
one character and using the negated rank as the score makes this equivalent to byte-level BPE. No training is needed.
"""

import base64
import codecs
import re
import struct
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from threadloom.llm.batches import BatchCache, flatten_lists, iter_slices
from threadloom.llm.columns import sanitize_text, with_struct_fields

# Pre-tokenisation pattern of the 50k byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-to-character mapping. It avoids whitespace and characters that are special to SentencePiece.
_BYTE_CHARACTERS = "".join(
    chr(byte if 0x21 <= byte <= 0x7E else 0x100 + byte) for byte in range(256)
)
_SEPARATOR, _UNKNOWN = chr(0x200), chr(0x201)

# Enum values from the SentencePiece model format: two piece types and a model type.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 2**18
_PRE_TOKENS_PER_CALL = 64


@dataclass(frozen=True)
class Vocabulary:
    """A serialised SentencePiece ``model`` whose piece ids are the token ranks, plus its pre-tokenisation patterns."""

    model: bytes
    pattern: str
    unclassified: str


def load_vocabulary(rank_path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a vocabulary from a .tiktoken file, which has one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(rank_path).read_bytes().splitlines())
    tokens = {int(rank): base64.b64decode(token) for token, rank in filter(None, lines)}
    if (
        sorted(tokens) != list(range(len(tokens)))
        or sum(len(token) == 1 for token in tokens.values()) != 256
    ):
        raise ValueError(
            "the ranks must count from 0 without gaps and cover all 256 single bytes"
        )
    return Vocabulary(
        serialise_model([tokens[rank] for rank in range(len(tokens))]),
        pattern,
        _unclassified(),
    )


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` for each text, without truncation or special tokens. Null and empty texts get no ids."""

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for batch in batches:
            for texts in iter_slices(batch, _SLICE_BYTES):
                yield _unpack_token_ids(codec.encode(texts.to_pylist()))

    return documents.withColumn("token_ids", encode_udf(sanitize_text(text)))


def decode_ids(
    documents: DataFrame, vocabulary: Vocabulary, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` bytes of each id list, or null if the list is null or contains a null or unknown id."""

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for batch in batches:
            yield from map(codec.decode, iter_slices(batch, _SLICE_BYTES))

    return documents.withColumn("decoded", decode_udf(token_ids))


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``packed_ids`` and the round-tripped ``decoded`` bytes in a single Python UDF pass.

    Ids are packed as little-endian unsigned 32-bit integers, the format used by training shards.
    Null and empty texts produce no ids and decode to empty bytes. Texts are never truncated. Ties between merges
    are resolved leftmost first. Duplicate rows are preserved, existing columns with these three names are
    overwritten, and empty input produces empty output.
    """

    @arrow_udf("struct<n_tokens: bigint, packed_ids: binary, decoded: binary>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for batch in batches:
            for texts in iter_slices(batch, _SLICE_BYTES):
                packed = codec.encode(texts.to_pylist())
                ids = _unpack_token_ids(packed)
                fields = [
                    ids.value_lengths().cast(pa.int64()),
                    pa.array(packed, pa.binary()),
                    codec.decode(ids),
                ]
                yield pa.StructArray.from_arrays(
                    fields, ["n_tokens", "packed_ids", "decoded"]
                )

    return with_struct_fields(documents, round_trip_udf(sanitize_text(text)))


def serialise_model(tokens: list[bytes]) -> bytes:
    """Serialise a SentencePiece BPE model with ``tokens`` as its first pieces and normalisation disabled.

    Two pieces that no bytes map to are appended: a separator, which never merges, and the required unknown piece.
    """
    pieces = [(_bytes_to_characters(token), _NORMAL_PIECE) for token in tokens]
    pieces += [(_SEPARATOR, _NORMAL_PIECE), (_UNKNOWN, _UNKNOWN_PIECE)]
    # Piece fields: text, score and type.
    piece_messages = (
        _encode_protobuf_message({1: piece.encode(), 2: -float(rank), 3: piece_type})
        for rank, (piece, piece_type) in enumerate(pieces)
    )
    # TrainerSpec fields: model type, vocabulary size, unknown id, and the BOS and EOS ids (both disabled).
    trainer_spec = _encode_protobuf_message(
        {3: _BPE_MODEL, 4: len(pieces), 40: len(pieces) - 1, 41: -1, 42: -1}
    )
    # NormalizerSpec fields: name, then dummy prefix, whitespace removal and whitespace escaping (all disabled).
    normaliser_spec = _encode_protobuf_message({1: b"identity", 3: 0, 4: 0, 5: 0})
    return b"".join(
        _encode_protobuf_message({1: piece}) for piece in piece_messages
    ) + _encode_protobuf_message({2: trainer_spec, 3: normaliser_spec})


class Codec:
    """Encoder and decoder for a vocabulary, loaded once per task."""

    def __init__(self, vocabulary: Vocabulary):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
        self._separator = self._model.piece_to_id(_SEPARATOR)
        self._pattern = regex.compile(vocabulary.pattern)
        self._unclassified = re.compile(vocabulary.unclassified)
        self._encoded = BatchCache(self._encode_pre_tokens)
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(_BYTE_CHARACTERS)
        }
        pieces = self._model.id_to_piece(list(range(self._separator)))
        self._token_bytes = pa.array(
            [piece.translate(char_to_byte).encode("latin-1") for piece in pieces]
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed token ids."""
        return [
            b"".join(parts)
            for parts in self._encoded.map([self._pre_tokens(text) for text in texts])
        ]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, lengths = flatten_lists(id_lists)
        is_valid = (ids >= 0) & (ids < self._separator)
        tokens = self._token_bytes.take(
            pa.array(np.where(is_valid, ids, 0).astype(np.int32), mask=~is_valid)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                _lengths_to_offsets(lengths), tokens, mask=id_lists.is_null()
            ),
            b"",
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if text.isascii() or not self._unclassified.search(text):
            return self._pattern.findall(text)
        masked_text = self._unclassified.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> list[bytes]:
        """Encode each pre-token as packed ids. Model calls are batched, with separators between the pre-tokens."""
        mapped = [_bytes_to_characters(pre_token.encode()) for pre_token in pre_tokens]
        flat_ids: list[int] = []
        for start in range(0, len(mapped), _PRE_TOKENS_PER_CALL):
            flat_ids += self._model.encode(
                _SEPARATOR.join(mapped[start : start + _PRE_TOKENS_PER_CALL])
                + _SEPARATOR
            )
        ids = np.array(flat_ids, _TOKEN_ID_DTYPE)
        ends = (
            np.flatnonzero(ids == self._separator) * _TOKEN_ID_DTYPE.itemsize
        ).tolist()
        packed = ids.tobytes()
        return [
            packed[prev_end + _TOKEN_ID_DTYPE.itemsize : end]
            for prev_end, end in zip([-_TOKEN_ID_DTYPE.itemsize, *ends], ends)
        ]


def _bytes_to_characters(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_CHARACTERS)[0]


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    lengths = np.array([len(ids) // _TOKEN_ID_DTYPE.itemsize for ids in packed])
    return pa.ListArray.from_arrays(
        _lengths_to_offsets(lengths),
        np.frombuffer(b"".join(packed), _TOKEN_ID_DTYPE).astype(np.int32),
    )


def _lengths_to_offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())


def _encode_protobuf_message(fields: dict[int, bytes | float | int]) -> bytes:
    """Encode a mapping of field numbers to values in the protobuf wire format."""
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(field_number << 3) + _encode_varint(value % 2**64)
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


@cache
def _unclassified() -> str:
    """Build a regex matching the letters and digits that are too new for tiktoken's Unicode tables.

    tiktoken splits them as symbols, so they must be treated as symbols here too to produce the same ids.
    """
    alphanumeric = r"[\p{L}\p{N}]"
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumeric_chars = "".join(regex.findall(f"{alphanumeric}+", all_characters))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=alphanumeric, mergeable_ranks=byte_ranks, special_tokens={}
    )
    missing_chars = sorted(
        set(alphanumeric_chars).difference(
            probe.decode(probe.encode_ordinary(alphanumeric_chars))
        )
    )
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(missing_chars), lambda entry: ord(entry[1]) - entry[0]
        )
    ]
    ranges = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
    # Match one wide range first, because it rejects most characters faster than many narrow ranges.
    return (
        f"[{missing_chars[0]}-{missing_chars[-1]}](?<=[{ranges}])"
        if missing_chars
        else "(?!)"
    )
