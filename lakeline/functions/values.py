"""Column helpers for numbers, structs and arrays."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def usable_income(income: Column) -> Column:
    """Return ``income`` if it is finite and positive, otherwise null."""
    return F.when(finite(income) > 0, income)


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )


def differing_fields(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """Return the names of the ``fields`` that differ between two structs."""
    return true_condition_names(
        {name: is_distinct_from(left[name], right[name]) for name in fields}
    )


def explode_rows(rows: Sequence[Mapping[str, Column]]) -> Column:
    """Explode each input row into one output row per mapping of column name to value."""
    structs = [
        F.struct(*[value.alias(name) for name, value in row.items()]) for row in rows
    ]
    return F.inline(F.array(*structs))
