"""Range predicates built from the keys of a small batch, for data skipping on sorted tables."""

from collections.abc import Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of bins used to summarise the keys, and maximum number of ranges in the filter. Both
# apply per group.
NUM_BINS = 4096
MAX_RANGES = 64


def build_range_filter(
    batch: DataFrame, column: str, per: Sequence[str] = ()
) -> Column:
    """Build a range predicate on the integer ``column`` that matches every key in ``batch``.

    The ranges exclude the widest gaps between keys and can be pushed down to Parquet statistics.
    They are computed separately for each value of the low-cardinality columns ``per``.
    """
    key = F.col(column)
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    bin_width = ((max_key or 0) - (min_key or 0)) // NUM_BINS + 1
    bins = batch.groupBy(
        F.struct(F.lit(0), *per).alias("group"), F.floor(key / bin_width)
    )
    bins = bins.agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()

    conditions = []
    for group, group_bins in groupby(
        sorted(bins, key=lambda row: str(row.group)), lambda row: row.group
    ):
        group_bins = list(group_bins)
        ranges = _merge_ranges(
            sorted((row.low, row.high) for row in group_bins if row.low is not None)
        )
        null_checks = (
            [key.isNull()] if any(row.low is None for row in group_bins) else []
        )
        condition = _balanced_or(
            [key.between(low, high) for low, high in ranges] + null_checks
        )
        for name in per:
            condition &= F.col(name).eqNullSafe(group[name])
        conditions.append(condition)
    return _balanced_or(conditions)


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge the sorted ``ranges`` into at most ``MAX_RANGES``, preserving the widest gaps."""
    gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = [0, *sorted(gap_indices[: MAX_RANGES - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise(boundaries)
        if start < end
    ]


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine ``conditions`` with OR as a balanced tree to keep the expression shallow."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return _balanced_or(conditions[: len(conditions) // 2]) | _balanced_or(
        conditions[len(conditions) // 2 :]
    )
