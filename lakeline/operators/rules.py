"""Row-level data quality rules, with the resulting quality score and pass/fail flag.

A rule evaluates to true, false or null (unknown). Null handling differs between rules, so the
checks take ``on_null``: true to pass a null value, false to fail it, ``None`` for unknown.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.functions.values import true_condition_names

SCORE_COLUMN = "quality_score"
VERDICT_COLUMN = "is_good_record"


@dataclass(frozen=True, eq=False)
class Rule:
    """A named row-level check and the data quality dimension it measures."""

    name: str
    dimension: str
    test: Column

    @property
    def passed(self) -> Column:
        """The check result, with null treated as a failure."""
        return F.coalesce(self.test, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that none of ``columns`` is null. Blank strings count as present."""
    return reduce(and_, [F.col(name).isNotNull() for name in columns])


def matches_regex(column: str, pattern: str, on_null: bool | None) -> Column:
    """Check that ``column`` matches a regular expression."""
    return _fill_null_result(F.col(column).rlike(pattern), on_null)


def at_most(column: str, limit: Column, on_null: bool | None) -> Column:
    """Check that ``column`` is at most ``limit``."""
    return _fill_null_result(F.col(column) <= limit, on_null)


def one_of(column: str, values: Sequence[object], on_null: bool | None) -> Column:
    """Check that ``column`` exactly matches one of ``values``."""
    return _fill_null_result(F.col(column).isin(*values), on_null)


def required_when(condition: Column, column: str) -> Column:
    """Check that ``column`` is not null wherever ``condition`` is true."""
    return ~condition.eqNullSafe(True) | all_not_null(column)


def score(results: Sequence[Column]) -> Column:
    """Return the number of true results, or null if any result is null."""
    return reduce(add, [result.cast("int") for result in results])


def all_passed(results: Sequence[Column]) -> Column:
    """Return false if any result is false, otherwise null if any is null, otherwise true."""
    return reduce(and_, results)


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the names of the rules that evaluate to false or null, in the order of ``rules``."""
    return true_condition_names({rule.name: ~rule.passed for rule in rules})


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a column per rule, the quality score and the pass/fail flag. No rows are dropped."""
    results = [F.col(rule.name) for rule in rules]
    flagged = df.withColumns({rule.name: rule.test for rule in rules})
    return flagged.withColumns(
        {SCORE_COLUMN: score(results), VERDICT_COLUMN: all_passed(results)}
    )


def _fill_null_result(result: Column, on_null: bool | None) -> Column:
    return result if on_null is None else F.coalesce(result, F.lit(on_null))
