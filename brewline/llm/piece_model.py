"""Parse the vocabulary and settings from a SentencePiece model file (a serialized protocol buffer)."""

import struct
from collections import defaultdict
from dataclasses import dataclass

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# The character SentencePiece uses to represent a space within a piece.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    Holds each token's text (with spaces unescaped), merge score and type, plus the special token and dummy prefix
    settings.
    """

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    unknown_surface: str
    adds_space: bool


def read_piece_model(model_bytes: bytes) -> PieceModel:
    """Parse a serialized model. Raise ``ValueError`` unless it uses BPE with byte fallback and no normalization."""
    model = _fields(model_bytes)
    trainer, normalizer = (
        _last_values(b"".join(model[field_number]))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    pieces = [_last_values(piece) for piece in model[_PIECES]]
    kinds = [piece.get(_PIECE_KIND, NORMAL) for piece in pieces]
    requirements = {
        "be of the BPE type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "fall back to bytes": trainer.get(_BYTE_FALLBACK),
        "put spaces before words": not trainer.get(_SPACE_AS_SUFFIX)
        and normalizer.get(_ESCAPE_SPACES, True),
        "leave text as it is": not normalizer.get(_CHARACTER_MAP)
        and not normalizer.get(_COLLAPSE_SPACES, True),
        "have no user-defined or unused pieces": set(kinds)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The SentencePiece model must {' and '.join(unmet)}")
    return PieceModel(
        texts=[
            piece[_PIECE_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
        ],
        scores=[
            struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0]
            for piece in pieces
        ],
        kinds=kinds,
        begin_id=trainer.get(_BEGIN_ID, 1),
        end_id=trainer.get(_END_ID, 2),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        adds_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
    )


def _last_values(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into value lists keyed by field number. Varints become ints; the rest stay bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
