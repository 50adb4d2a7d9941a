"""Parse the vocabulary and normalizer settings from a SentencePiece ``.model`` file."""

from __future__ import annotations

import struct
from collections import defaultdict
from typing import NamedTuple

import sentencepiece

# Model type and piece type enum values from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Piece(NamedTuple):
    """A vocabulary entry, with ``SPACE_MARK`` replaced by a plain space in its text."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    kind: int
    pieces: list[Piece]
    unknown_text: str
    rewrites: dict[str, str]
    adds_prefix: bool
    squeezes_spaces: bool


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a serialized model. Raise ``ValueError`` for features that the transducer would encode incorrectly."""
    model = _fields(model_bytes)
    trainer, normalizer = (
        _parse_scalar_fields(b"".join(model[field_number])) for field_number in (2, 3)
    )
    pieces = [
        Piece(
            entry[1].decode().replace(SPACE_MARK, " "),
            entry.get(2, 0.0),
            entry.get(3, NORMAL),
        )
        for entry in map(_parse_scalar_fields, model[1])
    ]
    model_type = trainer.get(3, UNIGRAM)
    whitespace_as_suffix = trainer.get(24, False)
    escapes_whitespace = normalizer.get(5, True)
    has_denormalizer = bool(_parse_scalar_fields(b"".join(model[5])).get(2))
    if (
        model_type not in (UNIGRAM, BPE)
        or whitespace_as_suffix
        or not escapes_whitespace
        or has_denormalizer
    ):
        raise ValueError(
            "The model must be unigram or BPE, mark the spaces before words, and have no denormaliser"
        )
    if any(piece.kind == UNUSED for piece in pieces):
        raise ValueError("Models with unused pieces are not supported")
    has_charsmap = bool(normalizer.get(2))
    return PieceModel(
        kind=model_type,
        pieces=pieces,
        unknown_text=trainer.get(44, " \N{DOUBLE QUESTION MARK} ".encode()).decode(),
        rewrites=(
            dict(
                sentencepiece.SentencePieceNormalizer(
                    model_proto=model_bytes
                ).decompile()
            )
            if has_charsmap
            else {}
        ),
        adds_prefix=bool(normalizer.get(3, True)),
        squeezes_spaces=bool(normalizer.get(4, True)),
    )


def _parse_scalar_fields(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integers, floats and byte strings, keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type == 2:
            length, offset = _read_varint(message, offset)
            value = message[offset : offset + length]
            offset = offset + length
        elif wire_type == 5:
            value = struct.unpack_from("<f", message, offset)[0]
            offset = offset + 4
        else:
            raise ValueError("This is not a SentencePiece model")
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
