"""Parser for the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class SentencePieceModel:
    """Model settings and the text, score and type of each piece, indexed by token id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    dummy_prefix: bool
    unknown_surface: str


def parse_model(content: bytes) -> SentencePieceModel:
    """Parse a BPE model with byte fallback and no normalization; raise ValueError for others."""
    fields = list(_iter_protobuf_fields(content))
    entries = [
        dict(_iter_protobuf_fields(payload))
        for field_number, payload in fields
        if field_number == _PIECES
    ]
    trainer, normalizer, denormalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    payload
                    for field_number, payload in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    piece_types = [entry.get(_PIECE_KIND, NORMAL) for entry in entries]
    unsupported = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts spaces last": trainer.get(_SPACE_AS_SUFFIX),
        "maps characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "squeezes spaces": normalizer.get(_SQUEEZE_SPACES, 1),
        "does not escape spaces": not normalizer.get(_ESCAPE_SPACES, 1),
        "has user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(piece_types),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"the model {' and '.join(reasons)}")
    return SentencePieceModel(
        pieces=[entry[_PIECE_TEXT].decode() for entry in entries],
        scores=[
            struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ],
        kinds=piece_types,
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
