"""Deduplicate runs of consecutive lines across a corpus.

Texts are split by content-defined chunking: a rolling hash over the line hashes picks the chunk
boundaries. A passage is therefore split the same way wherever it appears, and its copies show up
as duplicate chunks. Only hashes are shuffled at first; chunks with a duplicate hash are then
fetched and compared byte for byte.

Chunk matching misses the edges of a passage, and passages that fall between two boundaries. A
second pass therefore compares the sliding windows of lines (``seams``) that no removed chunk
covers, which extends each match over the identical lines around it. The documents are shuffled
once, and that shuffle is reused both to fetch candidate text and to remove duplicates.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.llm.tables import (
    WHITE_SPACE,
    document_key,
    let,
    store,
    text_or_empty,
    with_group_summary,
)

# Number of lines covered by the rolling hash, and average number of lines per chunk.
ROLLING_LINES, MEAN_CHUNK_LINES = 2, 4


def line_chunks(text: Column) -> Column:
    """Split ``text`` into content-defined chunks, in order, keeping blank lines within a chunk."""

    def get_chunk_texts(lines: Column, filled: Column) -> Column:
        return F.transform(
            _split_chunks(lines, filled), lambda run: _get_run_text(run, lines, filled)
        )

    return _with_lines(text, get_chunk_texts)


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = 2,
    digest: Callable[[Column], Column] = F.xxhash64,
    seams: bool = True,
    min_words: int = 0,
) -> DataFrame:
    """Remove runs of ``window`` or more lines that exactly duplicate an earlier run in ``docs``.

    An earlier run is one in a document with a smaller ``doc_id`` (nulls first), or one that ends
    before the run starts in the same document. Blank lines do not count towards a run's length and
    are removed only from inside a run. An isolated duplicate line is never removed, and the first
    occurrence of every line is kept. If ``seams`` is false, the sliding-window pass is skipped and
    only whole chunks are removed.

    A text left with only blank lines, such as a full duplicate, becomes an empty string. A row is
    dropped only if deduplication shortens its text to fewer than ``min_words`` words. A text with
    nothing to remove is unchanged, so a null text stays null. Texts are searched in full, whatever
    their length. Rows with the same id and text count as one document and get the same result.
    Other columns are unchanged, and empty input returns no rows.
    """
    window = max(window, 2)
    keyed_df = docs.select(document_key(), F.struct("*").alias("row"))
    candidates_df = store(_find_candidate_runs(docs, window, digest), "suspected-runs")

    def verify_candidates(df: DataFrame) -> DataFrame:
        # Every join consumes the whole row struct. Accessing its fields outside ``let`` would
        # prune columns differently per join, and Spark could not reuse one shuffle for all of them.
        runs_with_text = let(
            F.col("row"), lambda row: _with_lines(row["text"], _attach_run_text)
        )
        joined_df = keyed_df.join(df.filter(F.size("suspects") > 0), "document")
        return _find_duplicate_runs(
            joined_df.select("document", F.inline_outer(runs_with_text))
        )

    duplicates_df = verify_candidates(
        candidates_df.select("document", F.col("chunks").alias("suspects"))
    )
    duplicates_df = duplicates_df.withColumn(
        "removed", _window_starts_in(F.col("removed"), window)
    )
    if seams:
        remaining_df = candidates_df.join(duplicates_df, "document", "left").select(
            "document", _remaining_candidates()
        )
        window_duplicates_df = verify_candidates(remaining_df).withColumn(
            "removed", F.col("removed.first")
        )
        grouped = duplicates_df.unionByName(window_duplicates_df).groupBy("document")
        duplicates_df = grouped.agg(
            F.flatten(F.collect_list("removed")).alias("removed")
        )

    cleaned_rows = let(
        F.col("row"), lambda row: _remove_duplicate_lines(row, window, min_words)
    )
    return keyed_df.join(duplicates_df, "document", "left").select(
        F.inline(cleaned_rows)
    )


def _find_candidate_runs(docs: DataFrame, window: int, digest: Callable) -> DataFrame:
    """Return each document's ``chunks`` and sliding windows (``seams``) with a duplicate digest.

    Each run gets a salt (``lane``) that spreads the n runs sharing a digest over about sqrt(n)
    buckets.
    """

    def compute_digests(lines: Column, filled: Column) -> Column:
        def hash_run(is_chunk: bool, run: Column) -> Column:
            run_digest = digest(_get_run_text(run, lines, filled)).alias("digest")
            return F.struct(
                F.lit(is_chunk).alias("is_chunk"), run.alias("run"), run_digest
            )

        chunks = F.filter(
            _split_chunks(lines, filled), lambda r: r["last"] - r["first"] + 1 >= window
        )
        return F.concat(
            F.transform(chunks, lambda run: hash_run(True, run)),
            F.transform(
                _sliding_windows(filled, window), lambda run: hash_run(False, run)
            ),
        )

    runs_df = docs.select(
        document_key(), F.inline_outer(_with_lines(text_or_empty(), compute_digests))
    )
    runs_df = store(runs_df.filter(F.col("digest").isNotNull()), "chunk-digests")
    salt = F.pmod(F.xxhash64("document", "run"), F.floor(F.sqrt("group_size")))
    candidate = F.col("run").withField("lane", salt)
    is_chunk = F.col("is_chunk")
    return (
        with_group_summary(
            runs_df, ["is_chunk", "digest"], ["document", "run"], min_size=2
        )
        .groupBy("document")
        .agg(
            F.collect_set(F.when(is_chunk, candidate)).alias("chunks"),
            F.collect_set(F.when(~is_chunk, candidate)).alias("seams"),
        )
    )


def _remaining_candidates() -> Column:
    """Return the ``seams`` not in ``removed`` as ``suspects``, using a sort-based difference."""

    def make_tombstone(start: Column) -> Column:
        return _make_run(start, F.lit(-1)).withField("lane", F.lit(0).cast("bigint"))

    def drop_removed(runs: Column) -> Column:
        def is_remaining(run: Column, i: Column) -> Column:
            return (run["last"] >= 0) & ~run["first"].eqNullSafe(
                F.get(runs, i - 1)["first"]
            )

        return F.filter(runs, is_remaining)

    sorted_runs = F.sort_array(
        F.concat(F.transform("removed", make_tombstone), "seams")
    )
    return F.coalesce(let(sorted_runs, drop_removed), "seams").alias("suspects")


def _attach_run_text(lines: Column, filled: Column) -> Column:
    return F.transform(
        "suspects", lambda run: run.withField("text", _get_run_text(run, lines, filled))
    )


def _find_duplicate_runs(runs_df: DataFrame) -> DataFrame:
    """Return, as ``removed``, each document's runs whose exact text occurs at an earlier position.

    Deduplicates in two stages to limit skew. Identical runs are first compared within their salt
    bucket (``lane``), and only the first in each bucket carries its text into the second stage. A
    task therefore receives at most about the square root of a run's occurrences.
    """
    position = F.struct("document", "first")
    text = F.col("text")

    def text_if_first(*partition_cols: Column) -> Column:
        return F.when(
            position == F.min(position).over(Window.partitionBy(text, *partition_cols)),
            text,
        )

    return (
        runs_df.withColumn("text", text_if_first(F.col("lane")))
        .withColumn("text", text_if_first(F.when(text.isNull(), position)))
        .filter(text.isNull())
        .groupBy("document")
        .agg(F.collect_set(F.struct("first", "last")).alias("removed"))
    )


def _remove_duplicate_lines(row: Column, window: int, min_words: int) -> Column:
    """Return ``[row]`` without the lines of the ``removed`` windows, or ``[]`` to drop the row."""

    def deduplicate_text(lines: Column, filled: Column) -> Column:
        def join_retained_lines(seams: Column) -> Column:
            get_text = partial(_get_run_text, lines=lines, filled=filled)
            duplicate_starts = _exclude_self_overlaps(
                F.col("removed"), seams, window, get_text
            )
            duplicate_ranges = F.transform(
                duplicate_starts,
                lambda i: F.sequence(filled[i], filled[i + window - 1]),
            )
            retained_indices = F.array_except(
                _positions(lines), F.flatten(duplicate_ranges)
            )
            return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

        return let(_sliding_windows(filled, window), join_retained_lines)

    def update_or_drop_row(text: Column) -> Column:
        has_min_words = text.rlike(rf"\A(?:\s*+\S++){{{min_words}}}")
        updated_row = row.withField("text", F.when(_is_blank(text), "").otherwise(text))
        return F.array_repeat(updated_row, has_min_words.cast("int"))

    deduplicated_text = _with_lines(row["text"], deduplicate_text)
    return F.when(F.col("removed").isNull(), F.array(row)).otherwise(
        let(deduplicated_text, update_or_drop_row)
    )


def _exclude_self_overlaps(
    duplicate_starts: Column, seams: Column, window: int, get_text: Callable
) -> Column:
    """Return the windows in ``duplicate_starts`` that do not overlap their own first occurrence.

    Otherwise, in a run of identical lines, removing the second window would also remove part of
    the first.
    """

    def find_overlapping_duplicates(start: Column) -> Column:
        def is_duplicate(i: Column) -> Column:
            return get_text(F.get(seams, i)) == get_text(seams[start])

        return F.filter(F.sequence(start + 1, start + window - 1), is_duplicate)

    first_occurrences = F.array_except(_positions(seams), duplicate_starts)
    return F.array_except(
        duplicate_starts,
        F.flatten(F.transform(first_occurrences, find_overlapping_duplicates)),
    )


def _with_lines(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Call ``func`` with the lines of ``text`` and the indices of its non-blank lines."""

    def apply_to_lines(lines: Column) -> Column:
        non_blank_indices = F.filter(_positions(lines), lambda i: ~_is_blank(lines[i]))
        return let(non_blank_indices, lambda indices: func(lines, indices))

    return let(F.split(text, "\n"), apply_to_lines)


def _split_chunks(lines: Column, filled: Column) -> Column:
    """Return the chunks of a text as runs of lines.

    A chunk ends where the rolling hash is divisible by ``MEAN_CHUNK_LINES``, or at the last line.
    """

    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            # Each line's hash is shifted further right with every line that follows.
            rolling_hash = hashes[i]
            for lag in range(1, ROLLING_LINES):
                previous_hash = F.coalesce(F.get(hashes, i - lag), F.lit(0))
                rolling_hash = rolling_hash.bitwiseXOR(
                    F.shiftright(previous_hash, 8 * lag)
                )
            return (rolling_hash % MEAN_CHUNK_LINES == 0) | (i == F.size(hashes) - 1)

        return F.filter(_positions(hashes), is_boundary)

    def build_runs(boundaries: Column) -> Column:
        return F.transform(
            boundaries,
            lambda end, i: _make_run(F.coalesce(F.get(boundaries, i - 1) + 1, i), end),
        )

    hashes = F.transform(filled, lambda i: F.xxhash64(lines[i]))
    return let(let(hashes, find_boundaries), build_runs)


def _sliding_windows(filled: Column, window: int) -> Column:
    """Return every run of ``window`` non-blank lines. A window's index is that of its first line."""
    window_ends = F.slice(filled, window, F.size(filled))
    return F.transform(window_ends, lambda _, i: _make_run(i, i + window - 1))


def _window_starts_in(runs: Column, window: int) -> Column:
    return F.flatten(
        F.transform(runs, lambda r: F.sequence(r["first"], r["last"] - window + 1))
    )


def _make_run(first: Column, last: Column) -> Column:
    """Build a struct for an inclusive range of lines, indexed over non-blank lines only."""
    return F.struct(first.alias("first"), last.alias("last"))


def _get_run_text(run: Column, lines: Column, filled: Column) -> Column:
    first = filled[run["first"]]
    last = filled[run["last"]]
    return F.array_join(F.transform(F.sequence(first, last), lambda i: lines[i]), "\n")


def _positions(items: Column) -> Column:
    return F.transform(items, lambda _, position: position)


def _is_blank(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE)) == ""
