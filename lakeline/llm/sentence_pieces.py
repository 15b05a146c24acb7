"""SentencePiece encoding and decoding of whole documents.

Texts are normalised using the model's rules and split into words; pieces never cross word
boundaries. Each distinct word is then segmented once by the batched search in ``viterbi``.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lakeline.llm.piece_model import BYTE, CONTROL, SPACE_MARKER, UNKNOWN, PieceModel
from lakeline.llm.tables import text_or_empty
from lakeline.llm.tokens import ID_LIST_TYPE, WordCache, broadcast_file
from lakeline.llm.viterbi import WordSegmenter
from lakeline.llm.workers import kept_between_tasks, map_values

# Decoded text for an unknown piece.
UNKNOWN_TEXT = " ⁇ "


class PieceCodec:
    """Encodes and decodes arrays of texts with a SentencePiece model."""

    def __init__(self, content: bytes):
        self._model = model = PieceModel.parse(content)
        self._normalize = SentencePieceProcessor(model_proto=content).normalize
        self._words = WordCache(WordSegmenter(model).segment)
        self._surfaces = pa.array(
            map(_piece_to_bytes, model.pieces, model.kinds), pa.binary()
        )
        # If newlines are always encoded through byte fallback, they are also word boundaries.
        self._splits_lines = BYTE in model.kinds and "\n" not in "".join(model.pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. ``texts`` must not contain nulls."""
        delimited = pa.array(
            [self._spaced(text) for text in texts.to_pylist()], pa.string()
        )
        return self._words.encode(pc.split_pattern(delimited, " "))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Nulls decode to the empty string."""
        ids = ids.cast(ID_LIST_TYPE).fill_null([])
        surfaces = self._surfaces.take(ids.flatten()).fill_null(b"")
        pieces = pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]), surfaces
        )
        prefix = SPACE_MARKER if self._model.adds_prefix else ""
        texts = (
            data.decode(errors="replace")
            for data in pc.binary_join(pieces, b"").to_pylist()
        )
        return pa.array(
            [t.removeprefix(prefix).replace(SPACE_MARKER, " ") for t in texts],
            pa.string(),
        )

    def _spaced(self, text: str) -> str:
        """Normalise ``text``, which leaves no literal spaces, then add a space before each word."""
        delimited = (
            self._normalize(text)
            .replace(SPACE_MARKER, f" {SPACE_MARKER}")
            .replace(f"{SPACE_MARKER} ", SPACE_MARKER)
        )
        return delimited.replace("\n", " \n ") if self._splits_lines else delimited


@kept_between_tasks
def piece_codec(content: bytes) -> PieceCodec:
    """Return the per-process codec, whose word cache is reused across tasks."""
    return PieceCodec(content)


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Encode ``text`` to SentencePiece ids in an ``ids`` column, replacing any existing one.

    With ``verify``, the ids are immediately decoded and ``round_trip`` records whether the result
    matches the text exactly. No BOS or EOS token is added. Null or empty text produces no ids.
    Texts and words are never truncated. Rows are encoded independently, including duplicates, and
    other columns are preserved. Empty input returns no rows.
    """
    model_broadcast = broadcast_file(docs.sparkSession, model_path)

    def encode(texts: pa.Array) -> pa.Array:
        codec = piece_codec(model_broadcast.value)
        fields = {"ids": codec.encode(texts)}
        if verify:
            fields["round_trip"] = pc.equal(codec.decode(fields["ids"]), texts)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    field_types = {"ids": "array<int>"} | ({"round_trip": "boolean"} if verify else {})
    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in field_types.items()
    )
    encoded = map_values(docs.sparkSession, encode, result_schema)(text_or_empty())
    return docs.withColumns({name: encoded[name] for name in field_types})


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one.

    The result is the original text after the model's normalisation. U+2581, the space marker used
    in pieces, decodes to a space. Null ids and control ids produce no text, invalid UTF-8 bytes
    become U+FFFD, and an id outside the model's vocabulary raises an error.
    """
    model_broadcast = broadcast_file(encoded.sparkSession, model_path)

    def decode(ids: pa.Array) -> pa.Array:
        return piece_codec(model_broadcast.value).decode(ids)

    return encoded.withColumn(
        "text", map_values(encoded.sparkSession, decode, "string")("ids")
    )


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
    return {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}.get(kind, piece).encode()
