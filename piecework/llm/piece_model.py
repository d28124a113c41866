"""Parser for the vocabulary in a SentencePiece BPE model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@dataclass(frozen=True)
class SentencePieceModel:
    """The text (with spaces unescaped), score and type of each piece, indexed by token id."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    dummy_prefix: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, content: bytes) -> SentencePieceModel:
        """Parse a serialized model, raising ``ValueError`` for options the tokenizer does not support."""
        fields = list(_fields(content))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(fields).get(spec_field, b"")))
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        model = cls(
            texts=[piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=[piece.get(_KIND, NORMAL) for piece in pieces],
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )
        unsupported_checks = {
            "is not BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "squeezes spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "leaves spaces unmarked": not normalizer.get(_ESCAPE_SPACES, True),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
            "has pieces that span words": any(
                " " in text.lstrip(" ") for text in model.texts
            ),
            "has special pieces of its own": set(model.kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if errors := [
            reason
            for reason, is_unsupported in unsupported_checks.items()
            if is_unsupported
        ]:
            raise ValueError(f"unsupported SentencePiece model: it {', '.join(errors)}")
        return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, position = message[position], position + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, position
