"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARKER = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_WIRE_TYPE_WIDTHS = {1: 8, 5: 4}


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value, shift, has_more = 0, 0, True
        while has_more:
            value, has_more = (
                value | (message[offset] & 0x7F) << shift,
                message[offset] & 0x80,
            )
            offset, shift = offset + 1, shift + 7
        return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            width = _WIRE_TYPE_WIDTHS.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + width]
            offset += width


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE model with identity normalization and byte fallback.

    ``ids`` and ``scores`` cover the normal pieces used in BPE merges. ``surfaces`` holds the decoded
    bytes for each id, and ``opening_surfaces`` holds the variant used at the start of a text.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: list[bytes]
    opening_surfaces: list[bytes]
    prefix: str

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialized model. Raise ``ValueError`` if its encoding can't be matched exactly."""
        sections = dict(fields := list(_parse_protobuf_fields(content)))
        trainer, normalizer, denormalizer = (
            dict(_parse_protobuf_fields(sections.get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        piece_types = {piece.get(_KIND, _NORMAL) for piece in pieces}
        unsupported = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "puts spaces at the ends of pieces": trainer.get(_SPACE_AS_SUFFIX),
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "removes spaces": normalizer.get(_SQUEEZE_SPACES, 1),
            "does not mark spaces": not normalizer.get(_ESCAPE_SPACES, 1),
            "has user-defined or unused pieces": piece_types
            - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(
                f"unsupported SentencePiece model: it {', '.join(reasons)}"
            )

        model = cls(
            {}, {}, {}, [], [], SPACE_MARKER if normalizer.get(_DUMMY_PREFIX, 1) else ""
        )
        for piece_id, piece in enumerate(pieces):
            text = piece[_TEXT].decode()
            piece_type = piece.get(_KIND, _NORMAL)
            surface = opening_surface = b""
            if piece_type == _NORMAL:
                model.ids[text] = piece_id
                (model.scores[text],) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                surface = text.replace(SPACE_MARKER, " ").encode()
                opening_surface = (
                    text.removeprefix(model.prefix).replace(SPACE_MARKER, " ").encode()
                )
            elif piece_type == _BYTE:
                surface = opening_surface = bytes.fromhex(text[len("<0x") : -len(">")])
                model.byte_ids[surface[0]] = piece_id
            elif piece_type == _UNKNOWN:
                surface = opening_surface = trainer.get(
                    _UNKNOWN_SURFACE, " ⁇ ".encode()
                )
            model.surfaces.append(surface)
            model.opening_surfaces.append(opening_surface)
        return model
