"""Parse the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values of the model's protobuf format.
_PIECES, _TRAINER = 1, 2
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _BPE = 3, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_VARINT, _SIZED, _FIXED_BYTES = 0, 2, {1: 8, 5: 4}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == _SIZED
                else (_FIXED_BYTES[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


@dataclass(frozen=True)
class Vocabulary:
    """The parts of a BPE model needed for encoding, some of which the SentencePiece API does not expose.

    Attributes:
        ids: The token id of every normal and user-defined piece.
        scores: The merge score of every normal piece; the highest score merges first.
        whole: The user-defined pieces, which are matched verbatim and never merged.
        byte_ids: The token id of each byte value. Empty if the model has no byte fallback.
        unknown_id: The token id for out-of-vocabulary characters when there is no byte fallback.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    whole: list[str]
    byte_ids: dict[int, int]
    unknown_id: int

    @classmethod
    def parse(cls, model: bytes) -> Vocabulary:
        pieces, trainer_spec = [], {}
        for field_number, value in _iter_protobuf_fields(model):
            if field_number == _PIECES:
                pieces.append(dict(_iter_protobuf_fields(value)))
            elif field_number == _TRAINER:
                trainer_spec.update(_iter_protobuf_fields(value))

        def get_piece_ids(piece_type: int) -> dict[str, int]:
            return {
                piece[_TEXT].decode(): i
                for i, piece in enumerate(pieces)
                if piece.get(_KIND, _NORMAL) == piece_type
            }

        if trainer_spec.get(_MODEL_TYPE) != _BPE or get_piece_ids(_UNUSED):
            raise ValueError(
                "only merge-type (BPE) models without disabled pieces are supported"
            )
        normal_ids = get_piece_ids(_NORMAL)
        user_defined_ids = get_piece_ids(_USER_DEFINED)
        return cls(
            ids=normal_ids | user_defined_ids,
            scores={
                text: struct.unpack("<f", pieces[i].get(_SCORE, bytes(4)))[0]
                for text, i in normal_ids.items()
            },
            whole=list(user_defined_ids),
            byte_ids={
                int(text.strip("<>"), 16): i for text, i in get_piece_ids(_BYTE).items()
            },
            unknown_id=min(get_piece_ids(_UNKNOWN).values()),
        )
