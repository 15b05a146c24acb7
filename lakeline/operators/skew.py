"""Skew detection: finding hot keys that have too many rows for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.session import materialize

# Target number of rows per split of a hot key. Splits are much smaller than a task, so that hash
# partitioning distributes them evenly.
PIECE_ROWS = 10_000

# Number of rows sampled per split. Several are needed to detect hot keys reliably.
SAMPLES_PER_SPLIT = 8

# The sample is capped at twice this size; larger inputs get larger splits instead.
SAMPLE_ROWS = 400_000

# A key is considered hot once it has about this many splits.
HOT_KEY_MIN_SPLITS = 4


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table, as detected from a sample.

    ``table`` has one row per hot key, with ``_pieces``, its number of splits, and ``_cuts``, its
    sorted distinct split points. It is materialised, so every task and retry sees the same data,
    and is bounded by the sample size, so it can be broadcast.
    """

    table: DataFrame
    most_cuts: int
    has_heavy_copies: bool


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    piece_rows: int | None = None,
    seed: int = 0,
) -> HotKeys | None:
    """Sample ``df`` for keys with several times ``piece_rows`` rows; return ``None`` if none.

    This triggers Spark jobs that read only the named columns. The sample is deterministic and
    affects only how work is partitioned, never the result.
    """
    piece_rows = piece_rows or PIECE_ROWS
    row_count = df.count()
    if row_count < HOT_KEY_MIN_SPLITS * piece_rows:
        return None
    samples_per_split = min(SAMPLES_PER_SPLIT, piece_rows)
    split_points = F.filter(
        "_positions", lambda _, i: i % samples_per_split == samples_per_split - 1
    )
    hot_keys_df = materialize(
        df.select(*keys, F.struct(*order_by).alias("_position"))
        .sample(
            fraction=min(samples_per_split / piece_rows, SAMPLE_ROWS / row_count),
            seed=seed,
        )
        .limit(2 * SAMPLE_ROWS)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_positions"))
        .select(*keys, split_points.alias("_cuts"))
        .select(
            *keys,
            F.size("_cuts").alias("_pieces"),
            _deduplicate_sorted("_cuts").alias("_cuts"),
        )
        .filter(F.col("_pieces") >= HOT_KEY_MIN_SPLITS)
    )
    num_distinct = F.size("_cuts")
    max_split_points, max_duplicates = hot_keys_df.agg(
        F.max(num_distinct), F.max(F.col("_pieces") - num_distinct)
    ).first()
    if max_split_points is None:
        return None
    return HotKeys(
        hot_keys_df,
        max_split_points,
        has_heavy_copies=max_duplicates >= HOT_KEY_MIN_SPLITS - 1,
    )


def _deduplicate_sorted(array_column: str) -> Column:
    return F.filter(
        array_column, lambda value, i: ~value.eqNullSafe(F.get(array_column, i - 1))
    )
