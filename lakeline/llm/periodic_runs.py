"""Detect and collapse periodic runs (tandem repeats) of any period in text.

A run is a maximal span of words with smallest period q that is at least ``MIN_WORDS`` words and
``MIN_REPEATS`` periods long. Periods are searched in octaves, i.e. ranges [P, 2P). Each octave has
boundaries spaced closely enough that every run with a period in its range crosses one, and a tile
of words around each boundary. Tiles are processed independently, using Z-functions to measure how
far each period extends on either side of the boundary. The resulting fragments are then merged by
document and period.

This distributes a long document across many tasks, with work per octave linear in its word count.
Tiles that cannot contain a fragment are pruned, and documents without tiles skip the shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.llm.tables import let, store, text_or_empty
from lakeline.llm.workers import (
    Batches,
    rows_to_batches,
    map_batches,
    map_values,
    iter_rows,
    slice_batches,
)

MIN_WORDS, MIN_REPEATS = 24, 3

# A run has at least this many consecutive words, covering at least two periods, that match the word
# one period later. A boundary inside that span has at least half as many matches on one side.
MIN_MATCHES = MIN_WORDS - MIN_WORDS // MIN_REPEATS
PROBE_WORDS = MIN_MATCHES // 2

# Matches a word with its leading whitespace. The last word also includes any trailing whitespace.
_SPACED_WORD_PATTERN = r"\G\s*+\S++(?:\s++\z)?"

_RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
_TILE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("document", "octave", "boundary")]
    + [("words", pa.binary())]
)
_FRAGMENT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("document", "period", "start", "end")]
)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Collapse each periodic run in ``text`` to its first period and add a ``runs`` column.

    ``runs`` lists each run's ``start``, ``length`` and ``period`` in words, sorted by start and
    then period, and replaces any existing column of that name. Runs may overlap or nest. A word is
    removed, along with its leading whitespace, if it falls in any run after that run's first period.

    All rows are returned, including duplicates, and other columns are preserved. Text without runs
    is unchanged, so null text stays null. The full text is searched for every period, regardless
    of its length. Empty input yields no rows.
    """
    columns = [name for name in docs.columns if name != "runs"]
    rows_df = docs.select(
        F.struct(*(docs[f"`{name}`"] for name in columns)).alias("row")
    )
    has_tiles = map_values(docs.sparkSession, _has_tiles, "boolean")(
        text_or_empty("row.text")
    )
    # Materialise the generated ids so that they no longer depend on how the input is read.
    indexed_df = rows_df.filter(has_tiles).withColumn(
        "document", F.monotonically_increasing_id()
    )
    candidates_df = store(indexed_df, "periodic-suspects")

    tiles_df = map_batches(
        candidates_df.select("document", "row.text"), _split_into_tiles, _TILE_SCHEMA
    )
    tiles_df = tiles_df.repartition("document", "octave", "boundary")
    runs_df = _aggregate_runs_by_document(
        _merge_fragments(map_batches(tiles_df, _find_tile_fragments, _FRAGMENT_SCHEMA))
    )

    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(
        _collapsed_text()
    )
    collapsed_df = candidates_df.join(runs_df, "document", "left").select(
        F.col("row").withField("text", text).alias("row"), "runs"
    )
    return (
        rows_df.filter(~has_tiles)
        .unionByName(collapsed_df, allowMissingColumns=True)
        .select(
            "row.*", F.coalesce(F.col("runs"), F.array()).cast(_RUNS_TYPE).alias("runs")
        )
    )


def strongest_run(runs: Column) -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there is none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def boundary_spacing(octave: int) -> int:
    """Return the distance between boundaries for periods in ``[octave, 2 * octave)``."""
    return max(MIN_MATCHES, (MIN_REPEATS - 1) * octave)


def iter_tiles(words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (octave, boundary, words) for each tile that may contain a fragment.

    A tile qualifies only if the ``PROBE_WORDS`` words just before or after its boundary recur one
    period later. Probes are compared by hash, so false positives are possible but false negatives
    are not.
    """
    if len(words) < MIN_WORDS:
        return
    probe_keys = _probe_keys(words)
    sorted_keys = np.sort(probe_keys)
    min_gap = int(np.diff(sorted_keys).min())
    octave = 1 << (min_gap.bit_length() - 1)
    while MIN_REPEATS * octave <= len(words):
        spacing = boundary_spacing(octave)
        boundaries = np.arange(0, len(words) - octave, spacing)
        boundary_keys = probe_keys[
            np.clip([boundaries - PROBE_WORDS, boundaries], 0, len(probe_keys) - 1)
        ]
        has_match = sorted_keys.searchsorted(
            boundary_keys + octave
        ) < sorted_keys.searchsorted(boundary_keys + 2 * octave)
        for boundary in boundaries[has_match.any(axis=0)].tolist():
            start = max(boundary - spacing, 0)
            end = boundary + spacing + 2 * octave
            yield octave, boundary, words[start:end]
        octave *= 2


def find_fragments(
    octave: int, boundary: int, words: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (period, start, end) for each span at the boundary whose words recur one period later.

    Spans are clipped to the adjacent boundaries. Spans too short to belong to a run are skipped,
    as are multiples of a smaller period.
    """
    spacing = boundary_spacing(octave)
    boundary_offset = min(boundary, spacing)
    before = words[:boundary_offset][::-1]
    after = words[boundary_offset:]
    period_limit = min(2 * octave, len(after))
    forward_z = z_function(after, period_limit)
    # In reverse, the words before ``boundary + q`` start ``period_limit - q`` past the separator.
    backward_offset = boundary_offset + 1 + period_limit
    backward_z = z_function(
        [*before, None, *after[:period_limit][::-1], *before],
        backward_offset - octave + 1,
    )
    for period in range(octave, period_limit):
        right_len = min(forward_z[period], spacing)
        left_len = backward_z[backward_offset - period]
        if (
            right_len
            and left_len + right_len >= spacing
            and _is_primitive(period, forward_z)
        ):
            yield period, boundary - left_len, boundary + right_len


def z_function(items: Sequence, count: int) -> list[int]:
    """Return the first ``count`` Z-values: each suffix's common prefix length with ``items``."""
    size, z_values = len(items), [len(items)] * count
    left = right = 0
    for i in range(1, count):
        length = min(z_values[i - left], right - i) if i < right else 0
        while i + length < size and items[length] == items[i + length]:
            length += 1
        z_values[i] = length
        if i + length > right:
            left, right = i, i + length
    return z_values


def _is_primitive(period: int, z_values: list[int]) -> bool:
    """Check from ``z_values`` that the first ``period`` items are not a shorter block repeated."""
    divisors = (
        divisor for divisor in range(1, period // 2 + 1) if period % divisor == 0
    )
    return all(divisor + z_values[divisor] < period for divisor in divisors)


def _probe_keys(words: np.ndarray) -> np.ndarray:
    """Hash the ``PROBE_WORDS`` words at each position, storing the position in the low bits."""
    keys = np.zeros(len(words) - PROBE_WORDS + 1, np.uint64)
    for offset in range(PROBE_WORDS):
        keys += words[offset : offset + len(keys)]
        keys *= np.uint64(0x9E3779B97F4A7C15)
    # Reserve a spare bit at either end so that adding a period cannot carry over.
    position_bits = len(words).bit_length() + 1
    return ((keys >> (position_bits + 1)) << position_bits) | np.arange(
        len(keys), dtype=np.uint64
    )


def _encode_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Dictionary-encode each text's words, so that ids are equal if and only if the words are."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    word_ids = words.values.dictionary_encode().indices.to_numpy().view(np.uint32)
    return (word_ids[start:end] for start, end in pairwise(words.offsets.to_pylist()))


def _has_tiles(texts: pa.Array) -> pa.Array:
    return pa.array(
        [any(iter_tiles(words)) for words in _encode_words(texts)], pa.bool_()
    )


def _split_into_tiles(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        documents = zip(batch["document"].to_pylist(), _encode_words(batch["text"]))
        tiles = (
            (document, octave, boundary, tile.tobytes())
            for document, words in documents
            for octave, boundary, tile in iter_tiles(words)
        )
        yield from rows_to_batches(tiles, _TILE_SCHEMA)


def _find_tile_fragments(batches: Batches) -> Batches:
    fragments = (
        (document, *fragment)
        for document, octave, boundary, words in iter_rows(batches)
        for fragment in find_fragments(
            octave, boundary, np.frombuffer(words, np.uint32).tolist()
        )
    )
    return rows_to_batches(fragments, _FRAGMENT_SCHEMA)


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge overlapping fragments with the same document and period into runs."""
    window_spec = Window.partitionBy("document", "period").orderBy("start", "end")
    starts_new_run = F.col("start") > F.lag("end", default=-1).over(window_spec)
    length = F.max("end") - F.min("start") + F.col("period")
    return (
        fragments.withColumn("is_apart", starts_new_run)
        .withColumn("run", F.count_if("is_apart").over(window_spec))
        .groupBy("document", "period", "run")
        .agg(F.min("start").alias("start"), length.alias("length"))
        .filter(
            F.col("length")
            >= F.greatest(F.lit(MIN_WORDS), MIN_REPEATS * F.col("period"))
        )
    )


def _aggregate_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's ``runs``, ``kept`` spans between repeats and tail offset ``rest``."""
    repeat_start = F.col("start") + F.col("period")
    end = F.col("start") + F.col("length")
    window_spec = Window.partitionBy("document").orderBy(repeat_start, end)
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    kept_span = F.struct("first", (repeat_start - F.col("first")).alias("count"))
    return (
        runs.withColumn("first", F.coalesce(prev_max_end, F.lit(0)))
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias(
                "runs"
            ),
            F.sort_array(
                F.collect_list(F.when(repeat_start > F.col("first"), kept_span))
            ).alias("kept"),
            F.max(end).alias("rest"),
        )
    )


def _collapsed_text() -> Column:
    def join_kept_words(words: Column) -> Column:
        segments = F.transform(
            "kept", lambda span: F.slice(words, span["first"] + 1, span["count"])
        )
        tail = F.slice(words, F.col("rest") + 1, F.size(words))
        return F.array_join(F.concat(F.flatten(segments), tail), "")

    return let(
        F.regexp_extract_all("row.text", F.lit(_SPACED_WORD_PATTERN), 0),
        join_kept_words,
    )
