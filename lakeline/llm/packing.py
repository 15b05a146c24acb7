"""Pack tokenised documents into training sequences with bounded-space online bin packing.

Each partition keeps a fixed number of windows (bins) open and assigns documents by best fit. If a
document fits in none of them, the fullest window is emitted to make room. Underfilled windows that
are still open at the end of a partition are merged in a second, much smaller stage.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.tables import select_id_and_text, store
from lakeline.llm.tokens import ID_TYPE, broadcast_file, text_encoder
from lakeline.llm.workers import Batches, map_batches, slice_batches

ID_BYTES = ID_TYPE.itemsize

# Number of partitions whose leftover windows are merged by one task. Bounds that task's memory.
MERGED_PARTITIONS = 4

# Width of the per-partition counter in a sequence id. The partition id is stored above these bits,
# and the counter's top bit flags sequences built from merged leftovers.
NUMBER_BITS = 32

SEQUENCES_PER_BATCH = 256

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
WINDOW_ARROW_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in PIECE_FIELDS})),
        "leftover": pa.bool_(),
    }
)
WINDOW_DDL = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in PIECE_FIELDS)}>>, "
    "leftover boolean"
)


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int | None = None) -> "Piece":
        """Return the slice of this piece from token ``start`` up to, but excluding, ``end``."""
        ids = self.ids[start * ID_BYTES : end and end * ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class Window:
    """A bin that accumulates the pieces of one training sequence."""

    free: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False

    def fill(self, piece: Piece) -> Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        n_added = min(self.free, piece.length)
        if n_added:
            self.pieces.append(piece.part(0, n_added))
            self.free -= n_added
        return piece.part(n_added)

    def remove_last(self) -> Piece:
        self.free += self.pieces[-1].length
        return self.pieces.pop()


class OpenWindows:
    """A pool of at most ``limit`` windows of ``length`` tokens, sorted by ascending free space."""

    def __init__(self, length: int, limit: int, max_padding: int):
        self._length = length
        self._limit = limit
        self._max_padding = max_padding
        self._windows: list[Window] = []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Pack ``piece`` by best fit and yield any windows that are closed as a result."""
        aligned_length = piece.length - piece.length % self._length
        for start in range(0, aligned_length, self._length):
            yield Window(0, [piece.part(start, start + self._length)])
        piece = piece.part(aligned_length)

        while piece.length:
            best_fit_index = bisect_left(
                self._windows, piece.length, key=attrgetter("free")
            )
            if best_fit_index < len(self._windows):
                window = self._windows.pop(best_fit_index)
            elif len(self._windows) < self._limit:
                window = Window(self._length)
            else:
                fullest = self._windows.pop(0)
                if fullest.free > self._max_padding:
                    piece = fullest.fill(piece)
                yield fullest
                continue
            piece = window.fill(piece)
            if window.free:
                insort(self._windows, window, key=attrgetter("free"))
            else:
                yield window

    def leftovers(self) -> Iterator[Window]:
        """Flush the open windows, flagging those that exceed ``max_padding`` as leftovers."""
        while self._windows:
            window = self._windows.pop(0)
            window.leftover = window.free > self._max_padding
            yield window

    def drain(self) -> Iterator[Window]:
        """Flush the windows, filling the fullest from the emptiest so only the last is short."""
        while self._windows:
            fullest = self._windows.pop(0)
            while fullest.free > self._max_padding and self._windows:
                emptiest = self._windows[-1]
                emptiest.fill(fullest.fill(emptiest.remove_last()))
                if not emptiest.pieces:
                    self._windows.pop()
            yield fullest


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    pad_id: int = 0,
    open_windows: int = 128,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenise ``docs``, append ``end_id`` to each and pack into sequences of ``length`` tokens.

    Returns one row per sequence with a unique ``sequence_id``, ``n_tokens``, ``ids`` (little-endian
    uint32) and ``pieces``. Each piece records that ``length`` tokens, taken from position ``start``
    of a document of ``doc_tokens`` tokens, are stored at ``offset`` in the sequence. ``ids`` is
    padded to ``length`` with ``pad_id``, unless ``n_tokens`` is a power of two.

    A document is split only if it is longer than a sequence, or to fill a sequence that would
    otherwise need more than ``max_padding`` padding tokens. At most one sequence per
    ``MERGED_PARTITIONS`` input partitions exceeds that limit.

    Null or empty text is encoded as just ``end_id``. All rows are packed, including duplicates and
    rows with a null id, and empty input yields no sequences. Ties between equally full windows go
    to the one that reached that fill level first. Other columns are ignored. The packed sequences
    are materialised before the function returns.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("length and open_windows must be positive")
    tokenizer_broadcast = broadcast_file(docs.sparkSession, tokenizer_path)

    def iter_packed_windows(batches: Batches) -> Iterator[Window]:
        encoder = text_encoder(tokenizer_broadcast.value)
        windows = OpenWindows(length, open_windows, max_padding)
        for batch in slice_batches(batches, "text"):
            encoded_docs = encoder.documents(batch["text"], end_id)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoded_docs, strict=True
            ):
                yield from windows.place(Piece(doc_id, 0, len(ids), ids.tobytes()))
        yield from windows.leftovers()

    def pack_partition(batches: Batches) -> Batches:
        first_id = TaskContext.get().partitionId() << NUMBER_BITS
        return _windows_to_batches(
            iter_packed_windows(batches), first_id, length, pad_id
        )

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        rows = leftovers.sort_by("sequence_id").to_pylist()
        pieces = [piece for row in rows for piece in _iter_pieces(row)]
        pieces.sort(key=attrgetter("length"), reverse=True)
        windows = OpenWindows(length, len(pieces), max_padding)
        full_windows = [window for piece in pieces for window in windows.place(piece)]
        partition_id = rows[0]["sequence_id"] >> NUMBER_BITS
        first_id = (2 * partition_id + 1) << (NUMBER_BITS - 1)
        batches = _windows_to_batches(
            [*full_windows, *windows.drain()], first_id, length, pad_id
        )
        return pa.Table.from_batches(batches, WINDOW_ARROW_SCHEMA)

    packed_df = store(
        map_batches(select_id_and_text(docs), pack_partition, WINDOW_DDL), "sequences"
    )
    merge_group = F.floor(F.shiftright("sequence_id", NUMBER_BITS) / MERGED_PARTITIONS)
    merged_df = (
        packed_df.filter("leftover")
        .withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .applyInArrow(merge_leftovers, WINDOW_DDL)
    )
    return packed_df.filter(~F.col("leftover")).unionByName(merged_df).drop("leftover")


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with its position and its ``ids``."""

    def with_ids(piece):
        byte_pos = piece["offset"] * ID_BYTES + 1
        n_bytes = piece["length"] * ID_BYTES
        return piece.withField(
            "ids", F.substr("ids", byte_pos.cast("int"), n_bytes.cast("int"))
        )

    return sequences.select("sequence_id", F.inline(F.transform("pieces", with_ids)))


def _windows_to_batches(
    windows: Iterable[Window], first_id: int, length: int, pad_id: int
) -> Batches:
    pad_bytes = np.array(pad_id, ID_TYPE).tobytes()

    def to_row(sequence_id: int, window: Window) -> dict:
        pieces, offset = [], 0
        for piece in window.pieces:
            pieces.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            )
            offset += piece.length
        ids = b"".join(piece.ids for piece in window.pieces)
        if offset.bit_count() != 1:
            ids += pad_bytes * (length - offset)
        values = (sequence_id, offset, ids, pieces, window.leftover)
        return dict(zip(WINDOW_ARROW_SCHEMA.names, values, strict=True))

    for rows in batched(map(to_row, count(first_id), windows), SEQUENCES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), WINDOW_ARROW_SCHEMA)


def _iter_pieces(row: dict) -> Iterator[Piece]:
    for piece in row["pieces"]:
        byte_offset = piece["offset"] * ID_BYTES
        ids = row["ids"][byte_offset : byte_offset + piece["length"] * ID_BYTES]
        yield Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], ids)
