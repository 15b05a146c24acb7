"""Incremental sums that support additions and retractions in any order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_where(condition: Column, weight: Column) -> Column:
    """Return an aggregate that sums ``weight`` where ``condition`` is true, defaulting to 0."""
    return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0))


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving its name and type."""
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in df.schema
        if field.name not in keys
    ]
    return df.groupBy(*keys).agg(*sums)


def to_mantissa_exponent(value: Column) -> tuple[Column, Column]:
    """Decompose a finite double exactly as ``mantissa * 2 ** exponent``, both integers.

    Mantissas with the same exponent sum without rounding, so retracting a value leaves no residual
    error. Each exponent covers a 256-fold range of magnitudes, so a column has few distinct ones.
    """
    # A double has 52 fraction bits. The extra bit allows for rounding error in the logarithm.
    exponent = F.greatest(
        8 * F.floor(F.log2(F.abs(value)) / 8) - 53, F.lit(-1074)
    ).cast("int")
    return (value / F.pow(F.lit(2.0), exponent)).cast("bigint").cast(
        "decimal(38, 0)"
    ), exponent
