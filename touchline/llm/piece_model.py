"""Load the vocabulary from a SentencePiece byte-pair encoding (BPE) model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Enum values from the SentencePiece protobuf schema for the piece types and the BPE model type.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class SentencePieceModel:
    """A vocabulary indexed by token id, with ``SPACE_MARK`` replaced by plain spaces, and its preprocessing settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    adds_space: bool
    begin_id: int
    end_id: int
    unknown_text: str
    serialized: bytes

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        """Load a model file, raising ``ValueError`` if BPE merges alone cannot reproduce its token ids."""
        serialized = Path(path).read_bytes()
        model_fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in model_fields
            if field_number == 1
        ]
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(model_fields).get(field_number, b"")))
            for field_number in (2, 3, 5)
        )
        pieces = [entry[1].decode().replace(SPACE_MARK, " ") for entry in entries]
        piece_types = [entry.get(3, NORMAL) for entry in entries]
        normal_pieces = {
            piece
            for piece, piece_type in zip(pieces, piece_types)
            if piece_type == NORMAL
        }
        error_conditions = {
            "is not of the merge type": trainer.get(3) != _BPE_MODEL_TYPE,
            "has no byte fallback": piece_types.count(BYTE) != 256,
            "has user-defined or unused pieces": not set(piece_types)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "merges characters that are no pieces": not set("".join(normal_pieces))
            <= normal_pieces,
            "rewrites characters": normalizer.get(2) or denormalizer.get(2),
            "drops or moves spaces": normalizer.get(4, 1)
            or not normalizer.get(5, 1)
            or trainer.get(24),
        }
        if errors := [
            message for message, failed in error_conditions.items() if failed
        ]:
            raise ValueError(f"the model {path} {' and '.join(errors)}")
        return cls(
            pieces,
            [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
            piece_types,
            adds_space=bool(normalizer.get(3, 1)),
            begin_id=trainer.get(41, 1),
            end_id=trainer.get(42, 2),
            unknown_text=trainer[44].decode() if 44 in trainer else " ⁇ ",
            serialized=serialized,
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size
