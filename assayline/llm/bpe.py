"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank file.

SentencePiece merges characters in descending score order. Mapping each byte to a unique character
and scoring each token by its negative rank makes its merges identical to byte-level BPE. No training
is needed: the model is serialised directly from the vocabulary, with all normalisation disabled.

Encoding requires no shuffle. Only the fixed-size vocabulary is broadcast.
"""

from __future__ import annotations

import os
import struct
import sys
from array import array
from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from assayline.errors import AssaylineError
from assayline.llm.workers import map_texts, prepare_workers

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern of the public 50k vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to characters starting at U+0100, none of which SentencePiece treats specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}
_PRE_TOKEN_CACHE_SIZE = 1 << 17
_SYMBOL = "\ufffd"


class Vocabulary:
    """Rank-ordered BPE tokens, stored as a SentencePiece model that each worker loads."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        if not {bytes([byte]) for byte in range(256)} <= set(tokens):
            raise AssaylineError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.model = serialise_model(tokens)
        self.pattern = pattern
        self.too_new = _newer_unicode_char_class()

    @classmethod
    def from_rank_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with one base64 token and rank per line. Defaults to the 50k file in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise AssaylineError(
                f"name a rank file, or set TOKENIZER_DIR to the folder that holds {RANK_FILE}"
            )
        fields = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .split()
        )
        tokens = dict(
            zip(map(int, fields[1::2]), map(b64decode, fields[::2]), strict=True)
        )
        if set(tokens) != set(range(len(tokens))):
            raise AssaylineError(
                "the ranks of a vocabulary must count up from 0 without gaps"
            )
        return cls([tokens[rank] for rank in range(len(tokens))], pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = [
            b"".join(map(self._packed_ids, pre_tokens))
            for pre_tokens in self._pre_tokens(texts)
        ]
        return pa.array(
            [np.frombuffer(ids, np.int32) for ids in packed], pa.list_(pa.int32())
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._token_bytes))
        )
        tokens = self._token_bytes.take(pc.if_else(in_vocab, flat_ids, None))
        offsets = np.cumsum(
            [0, *ids.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def __getstate__(self) -> dict:
        return {"model": self.model, "pattern": self.pattern, "too_new": self.too_new}

    def _pre_tokens(self, texts: pa.Array) -> Iterator[list[str]]:
        """Split each text into pre-tokens, treating characters newer than tiktoken's Unicode version as symbols."""
        pattern = regex.compile(self.pattern)
        masked_texts = pc.replace_substring_regex(texts, self.too_new, _SYMBOL)
        for text, masked in zip(texts.to_pylist(), masked_texts.to_pylist()):
            if masked == text:
                yield pattern.findall(text)
            else:
                yield [text[slice(*match.span())] for match in pattern.finditer(masked)]

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _packed_ids(self) -> Callable[[str], bytes]:
        processor = self._processor
        unk_id = self._processor.unk_id()

        @lru_cache(_PRE_TOKEN_CACHE_SIZE)
        def encode_pre_token(pre_token: str) -> bytes:
            chars = _bytes_to_chars(pre_token.encode())
            piece_id = processor.piece_to_id(chars)
            return array(
                "i", processor.encode(chars) if piece_id == unk_id else [piece_id]
            ).tobytes()

        return encode_pre_token

    @cached_property
    def _token_bytes(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return pa.array(
            [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces],
            pa.binary(),
        )


class Tokenizer:
    """Tokenization column functions backed by a vocabulary that is broadcast once to each executor."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary | None = None):
        prepare_workers(spark)
        self._shared = spark.sparkContext.broadcast(
            vocabulary or Vocabulary.from_rank_file()
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without special tokens. Null or empty text yields no ids."""
        broadcast_vocab = self._shared
        return map_texts(
            text, lambda texts: broadcast_vocab.value.encode(texts), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, returning null if the array is null or contains a null or unknown id."""
        broadcast_vocab = self._shared

        @F.arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return broadcast_vocab.value.decode(id_lists)

        return decode_batch(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of token ``ids`` and ``decoded`` bytes."""
        broadcast_vocab = self._shared

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = broadcast_vocab.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(text, encode_and_decode, "ids array<int>, decoded binary")


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece ``ModelProto`` with token ranks as piece ids and the required unknown piece last."""
    # Field numbers and enum values come from sentencepiece_model.proto.
    pieces = [
        _encode_field(1, _bytes_to_chars(token).encode())
        + _encode_field(2, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    unknown_piece = _encode_field(1, b"<unk>") + _encode_field(3, 2)
    bpe_trainer = (
        _encode_field(3, 2)
        + _encode_field(4, len(tokens) + 1)
        + _encode_field(40, len(tokens))
    )
    identity_normaliser = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    encoded_pieces = b"".join(
        _encode_field(1, piece) for piece in (*pieces, unknown_piece)
    )
    return (
        encoded_pieces
        + _encode_field(2, bpe_trainer)
        + _encode_field(3, identity_normaliser)
    )


@cache
def _newer_unicode_char_class() -> str:
    """Build a character class of the letters and numbers known to ``regex`` but not yet to tiktoken.

    tiktoken splits these as symbols. Arrow uses the same Unicode 16 tables, so it can identify them.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    code_points = np.array(
        sorted(
            map(
                ord,
                [
                    _SYMBOL,
                    *alnum_chars.filter(
                        pc.invert(pc.utf8_is_alnum(alnum_chars))
                    ).to_pylist(),
                ],
            )
        )
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return f"[{''.join(f'{chr(run[0])}-{chr(run[-1])}' for run in runs)}]"


def _bytes_to_chars(content: bytes) -> str:
    return content.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
