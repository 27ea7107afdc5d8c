"""Read the vocabulary of a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from roadrate.session import pickle_module_by_value

pickle_module_by_value(__name__)

SPACE_MARK = "▁"

# Field numbers and enum values of the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _ADD_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. Pieces use literal spaces instead of `SPACE_MARK`, and higher scores merge first.

    `surfaces` holds the decoded bytes for each id. Out-of-vocabulary characters fall back to `byte_ids`.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    adds_prefix: bool


def read_piece_model(path: str) -> PieceModel:
    """Load a local model file. Raises ValueError for models that aren't BPE or that normalize their input."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    specs = dict(fields)
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(specs.get(number, b"")))
        for number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    if (
        trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE
        or trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, True)
    ):
        raise ValueError(f"{path} is no BPE model that marks the starts of words.")
    if (
        normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP)
        or normalizer.get(_SQUEEZE_SPACES, True)
    ):
        raise ValueError(
            f"{path} normalizes text; only models that keep it as it is are supported."
        )

    ids = {}
    scores = {}
    surfaces = []
    byte_ids = {}
    unknown_id = 0
    for piece_id, piece in enumerate(
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == _PIECES
    ):
        text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
        kind = piece.get(_KIND, _NORMAL)
        if kind == _NORMAL:
            ids[text], (scores[text],) = piece_id, struct.unpack(
                "<f", piece.get(_SCORE, bytes(4))
            )
            surfaces.append(text.encode())
        elif kind == _BYTE:
            byte_ids[value := int(text.strip("<>"), 16)] = piece_id
            surfaces.append(bytes([value]))
        elif kind == _UNKNOWN:
            unknown_id = piece_id
            surfaces.append(trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()))
        elif kind == _CONTROL:
            surfaces.append(b"")
        else:
            raise ValueError(
                f"{path} has user-defined or unused pieces, which aren't supported."
            )
    if len(byte_ids) < 256:
        raise ValueError(
            f"{path} has no byte fallback, so it would lose the characters that it doesn't know."
        )
    return PieceModel(
        ids,
        scores,
        surfaces,
        byte_ids,
        unknown_id,
        bool(normalizer.get(_ADD_PREFIX, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) for each field of a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += length
            yield field_number, message[offset - length : offset]
