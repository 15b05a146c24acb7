"""Parse SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Protobuf enum values for the piece type and the model type.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf field numbers read from the model, each piece, and the trainer and normalizer specs.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
MODEL_KIND, DUMMY_PREFIX = 3, 3

# Represents a space within a piece.
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a unigram or BPE model, indexed by piece id."""

    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    is_bpe: bool
    adds_prefix: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse the contents of a ``.model`` file. Raises if any piece spans a word boundary."""
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(TRAINER, b"")))
        normalizer_spec = dict(_iter_protobuf_fields(dict(fields).get(NORMALIZER, b"")))
        model_type = trainer_spec.get(MODEL_KIND, UNIGRAM)
        model = cls(
            pieces=[piece[TEXT].decode() for piece in pieces],
            scores=np.array(
                [struct.unpack("<f", p.get(SCORE, bytes(4)))[0] for p in pieces]
            ),
            kinds=np.array([piece.get(KIND, NORMAL) for piece in pieces]),
            is_bpe=model_type == BPE,
            adds_prefix=bool(normalizer_spec.get(DUMMY_PREFIX, True)),
        )
        if (
            model_type not in (UNIGRAM, BPE)
            or np.isin(model.kinds, [USER_DEFINED, UNUSED]).any()
        ):
            raise ValueError(
                "only unigram and BPE models without reserved pieces are supported"
            )
        if any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) or " " in piece
            for piece in model.normal_ids()
        ):
            raise ValueError("the model has pieces that span words")
        return model

    def ids_of(self, piece_type: int) -> np.ndarray:
        """Return the ids of all pieces of the given type."""
        return np.flatnonzero(self.kinds == piece_type)

    def normal_ids(self) -> dict[str, int]:
        """Return a piece-to-id mapping of the normal pieces, which are used to segment text."""
        return {
            self.pieces[piece_id]: piece_id for piece_id in self.ids_of(NORMAL).tolist()
        }

    def byte_ids(self) -> np.ndarray:
        """Return the ids of bytes 0 to 255, or an empty array if the model has no byte fallback."""
        return np.array(
            sorted(self.ids_of(BYTE), key=self.pieces.__getitem__), np.int32
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message: ints for varints, else bytes."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + size]
            position += size
