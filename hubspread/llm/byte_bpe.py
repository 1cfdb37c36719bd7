"""Byte-level BPE encoding and decoding on top of SentencePiece.

A rank file lists byte strings in BPE merge order. SentencePiece merges characters by score, so each byte is mapped
to a unique character and each piece is scored with its negative rank. The model is built directly from the
vocabulary, without training, and uses an identity normaliser. Neither encoding nor decoding requires a shuffle.
"""

import base64
import os
import struct
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hubspread.llm.batches import (
    BatchCache,
    lengths_to_offsets,
    split_by_size,
    iter_text_chunks,
    to_utf8_bytes,
)
from hubspread.llm.columns import with_struct_fields
from hubspread.llm.pre_tokens import PreTokenizer

# Pre-tokens: English contractions, runs of letters, digits or symbols with an optional leading space, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Printable ASCII maps to itself. Other bytes are offset by 256 to avoid characters SentencePiece treats specially.
_BYTE_TO_CHARACTER = [byte if 0x20 < byte < 0x7F else byte + 256 for byte in range(256)]
_CHARACTER_TO_BYTE = {char: byte for byte, char in enumerate(_BYTE_TO_CHARACTER)}

# SentencePiece model format constants. The format requires an unknown piece; this one never occurs in mapped text.
_BPE_MODEL = 2
_UNKNOWN_TYPE = 2
_UNKNOWN_PIECE = "\N{REPLACEMENT CHARACTER}"
# Chunk size in bytes or token ids. Pre-tokens are Python objects, which use about 20x the memory of their text.
_SLICE_SIZE = 1 << 18


def read_ranks(path: str | os.PathLike) -> list[bytes]:
    """Read a rank file and return its tokens in rank order. Each line holds a base64-encoded token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
        raise ValueError(f"The ranks in {path} do not run from 0 without gaps")
    if sum(len(token) == 1 for token in set(tokens_by_rank.values())) != 256:
        raise ValueError(
            f"{path} lacks some single bytes, so it cannot encode every text"
        )
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Return a serialised SentencePiece BPE model whose piece ids are the ranks of `tokens`."""
    pieces = [
        _encode_protobuf_message({1: _bytes_to_piece(token), 2: float(-rank)})
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_protobuf_message({1: _UNKNOWN_PIECE, 3: _UNKNOWN_TYPE}))
    trainer = _encode_protobuf_message({3: _BPE_MODEL, 4: len(pieces)})
    # Disable fields 3 to 5, which would add a leading space, collapse whitespace and escape it.
    normaliser = _encode_protobuf_message({1: "identity", 3: False, 4: False, 5: False})
    return b"".join(
        _encode_protobuf_message({1: piece}) for piece in pieces
    ) + _encode_protobuf_message({2: trainer, 3: normaliser})


def encode(
    docs: DataFrame,
    tokens: Sequence[bytes],
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add a `token_ids` column with the BPE ranks for each full text, encoding each `pattern` match independently.

    No special tokens are used. Null or empty text produces an empty list. All rows are preserved, including
    duplicates, empty input gives empty output, and an existing `token_ids` column is overwritten. Equal-rank merges
    are applied left to right. Very long texts are encoded in chunks, using about 9x their size in memory; only an
    individual pre-token must be merged all at once.
    """
    model = serialise_model(tokens)
    pre_tokenizer = PreTokenizer(pattern)

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _Codec(model).encode(batches, pre_tokenizer)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each expression that uses the ids.
    return docs.withColumn(
        "token_ids", encode_texts.asNondeterministic()(to_utf8_bytes(text))
    )


def decode(
    docs: DataFrame, tokens: Sequence[bytes], ids: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the bytes for each list of token ids. The bytes may not be valid UTF-8.

    An empty list decodes to empty bytes. A null list, or one containing a null or unknown id, decodes to null. All
    rows are preserved, including duplicates, empty input gives empty output, and an existing `decoded` column is
    overwritten.
    """
    model = serialise_model(tokens)

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(model)
        for id_lists in batches:
            for row_slice in split_by_size(_list_lengths(id_lists), _SLICE_SIZE):
                yield codec.decode(id_lists[row_slice])

    return docs.withColumn("decoded", decode_ids(ids))


def round_trip(
    docs: DataFrame,
    tokens: Sequence[bytes],
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode and decode in a single UDF, avoiding a second Python worker per task and an extra transfer of the ids.

    Null or empty text produces empty `token_ids` and `decoded` values. All rows are preserved, including duplicates,
    empty input gives empty output, and existing columns with those names are overwritten.
    """
    model = serialise_model(tokens)
    pre_tokenizer = PreTokenizer(pattern)

    @arrow_udf("token_ids array<int>, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(model)
        for ids in codec.encode(batches, pre_tokenizer):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["token_ids", "decoded"]
            )

    return with_struct_fields(
        docs, encode_and_decode(to_utf8_bytes(text)), ["token_ids", "decoded"]
    )


class _Codec:
    """Per-task encoder and decoder backed by a serialised SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._whole = {piece: (rank,) for rank, piece in enumerate(pieces)}
        self._spellings = pa.array(map(_piece_to_bytes, pieces))

    def encode(
        self, batches: Iterator[pa.Array], pre_tokenizer: PreTokenizer
    ) -> Iterator[pa.ListArray]:
        cache = BatchCache(self._packed_ids)
        for texts in iter_text_chunks(batches, _SLICE_SIZE):
            if len(texts[0]) > _SLICE_SIZE:
                chunks = pre_tokenizer.split_in_steps(
                    texts[0].decode(errors="replace"), _SLICE_SIZE // 4
                )
                packed = [
                    b"".join(b"".join(*cache.look_up([chunk])) for chunk in chunks)
                ]
            else:
                pre_token_lists = [
                    pre_tokenizer.split(text.decode(errors="replace")) for text in texts
                ]
                packed = [b"".join(parts) for parts in cache.look_up(pre_token_lists)]
            ids = np.frombuffer(b"".join(packed), np.int32)
            yield pa.ListArray.from_arrays(
                lengths_to_offsets([len(part) // ids.itemsize for part in packed]), ids
            )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        if len(id_lists) == 1 and len(ids) > _SLICE_SIZE:
            chunks = np.split(ids, range(_SLICE_SIZE, len(ids), _SLICE_SIZE))
            parts = pa.concat_arrays(
                [self.decode(pa.array([chunk])) for chunk in chunks]
            )
            return pc.binary_join(pa.ListArray.from_arrays([0, len(parts)], parts), b"")
        parts = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(_list_lengths(id_lists)),
                parts,
                mask=id_lists.is_null(),
            ),
            b"",
        )

    def _packed_ids(self, pre_tokens: list[str]) -> Iterator[bytes]:
        pieces = [_bytes_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        encoded = self._processor.encode(pieces, num_threads=1)
        # A pre-token found in the vocabulary encodes to a single token, even if no merge sequence produces it.
        return (
            array("i", ids).tobytes() for ids in map(self._whole.get, pieces, encoded)
        )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _bytes_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _piece_to_bytes(piece: str) -> bytes:
    return piece.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def _encode_protobuf_message(fields: dict[int, int | float | str | bytes]) -> bytes:
    """Encode fields, keyed by field number, in the protobuf wire format."""
    message = b""
    for field_number, value in fields.items():
        if isinstance(value, int):
            message += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            message += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            message += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return message


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
