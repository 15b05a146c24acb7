"""Latest row per key, counts per key and top-n queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    The filter is applied directly to the rank, so for ``n`` up to 1,000 Spark pushes the limit
    below the shuffle. Each map task emits at most ``n`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` (nulls lowest).

    Null keys form one group. The operation is associative: applying it to parts of a table and
    then to the union of the results gives the same rows as applying it once.
    """
    newest_first = [F.col(name).desc_nulls_last() for name in order_by]
    return first_per_group(df, keys, newest_first, 1, "_rank").drop("_rank")


def latest_value(
    value: Column, order_by: Sequence[str], where: Column | None = None
) -> Column:
    """Return an aggregate for the ``value`` of the row that :func:`latest_per_key` would keep.

    Use it to share a shuffle with other aggregates. ``where`` filters the candidate rows.
    """
    sort_key = F.struct(*order_by)
    return F.max_by(value, sort_key if where is None else F.when(where, sort_key))


def count_per_key(df: DataFrame, keys: Sequence[str], count_column: str) -> DataFrame:
    """Count the rows for each key, including duplicates."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_column))


def ranking_order(measure: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Return the sort order ``measure`` descending, then ``tie_breakers`` ascending, nulls last."""
    return [
        F.desc_nulls_last(measure),
        *[F.asc_nulls_last(name) for name in tie_breakers],
    ]


def top_n(
    df: DataFrame, measure: str, n: int, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows by ``measure``. Each task keeps a heap, avoiding a full sort."""
    return df.orderBy(*ranking_order(measure, tie_breakers)).limit(n)
