"""Exact quantiles of groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.operators.joins import join_null_safe
from lakeline.session import materialize

# Only the largest N groups are bracketed, which bounds the broadcast size. Every other group
# holds less than 1/N of the rows.
MAX_BRACKETED_GROUPS = 10_000

# A bracket is refined again while it may hold more values than this.
MAX_BRACKET_VALUES = 100_000

# Number of equal-frequency steps that a bracket is divided into during refinement.
SKETCH_STEPS = 1_000

# Bracket half-width as a multiple of the sketch error. This leaves over two ranks of slack.
ERROR_MARGIN_FACTOR = 4


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
    accuracy: int = 10_000,
    bracket_values: int = MAX_BRACKET_VALUES,
) -> DataFrame:
    """Compute the named ``quantiles`` of ``value_column``, plus ``aggregates``, for each group.

    Quantiles are linearly interpolated. Spark's ``percentile`` holds every distinct value of a
    group in one task. To avoid that, a first pass brackets each quantile with a sketch whose rank
    error is at most ``1 / accuracy``, further passes narrow the brackets to about
    ``bracket_values`` values, and the final pass clamps values to them. Clamping preserves the
    quantile while leaving only the few distinct values close to it. Materialise ``df`` if it is
    expensive to recompute.
    """
    probabilities = list(quantiles.values())
    brackets = materialize(
        _initial_brackets(df, keys, value_column, probabilities, accuracy)
    )
    shrink_factor = 2 * (ERROR_MARGIN_FACTOR + 1) / accuracy + 2 / SKETCH_STEPS
    max_bracket_size = (brackets.agg(F.max("_values")).first()[0] or 0) * shrink_factor
    while max_bracket_size > bracket_values and shrink_factor < 1:
        brackets = materialize(
            _refine_brackets(df, brackets, keys, value_column, probabilities, accuracy)
        )
        max_bracket_size *= shrink_factor

    def clamped_quantile(index: int, probability: float) -> Column:
        value, (low, high) = F.col(value_column), _bracket_bounds(index)
        clamped = F.when(value < low, low).when(value > high, high).otherwise(value)
        return F.percentile(clamped, probability)

    quantile_exprs = [
        clamped_quantile(i, p).alias(name)
        for i, (name, p) in enumerate(quantiles.items())
    ]
    bracketed = join_null_safe(df, F.broadcast(brackets), keys, "left")
    return bracketed.groupBy(*keys).agg(*aggregates, *quantile_exprs)


def _bracket_bounds(index: int) -> tuple[Column, Column]:
    return F.col("_edges")[2 * index], F.col("_edges")[2 * index + 1]


def _initial_brackets(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Return the largest groups with their count (``_values``) and quantile bounds (``_edges``)."""
    margin = ERROR_MARGIN_FACTOR / accuracy
    bound_probabilities = [
        min(max(p + offset, 0.0), 1.0)
        for p in probabilities
        for offset in (-margin, margin)
    ]
    return (
        df.groupBy(*keys)
        .agg(
            F.count(value_column).alias("_values"),
            F.percentile_approx(value_column, bound_probabilities, accuracy).alias(
                "_edges"
            ),
        )
        .filter(F.col("_values") >= accuracy)
        .orderBy(F.desc("_values"))
        .limit(MAX_BRACKETED_GROUPS)
    )


def _refine_brackets(
    df: DataFrame,
    brackets: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Narrow each bracket using a quantile sketch of only the values inside it."""
    value = F.col(value_column)
    margin = ERROR_MARGIN_FACTOR / accuracy
    step_probabilities = F.lit(
        [step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1)]
    )

    def bracket_stats(index: int) -> Column:
        low, high = _bracket_bounds(index)
        inside = F.when((value > low) & (value < high), value)
        return F.struct(
            F.count_if(value <= low).alias("below"),
            F.count(inside).alias("inside"),
            F.percentile_approx(inside, step_probabilities, accuracy).alias("steps"),
        )

    def refine_bounds(index: int, probability: float) -> tuple[Column, Column]:
        (low, high), stats = _bracket_bounds(index), F.col("_contents")[index]
        relative_rank = F.try_divide(
            probability * (F.col("_values") - 1) - stats["below"], stats["inside"]
        )
        first = F.floor((relative_rank - margin) * SKETCH_STEPS)
        last = F.ceil((relative_rank + margin) * SKETCH_STEPS)
        is_wide = stats["inside"] >= accuracy
        steps = stats["steps"]
        return (
            F.when(
                is_wide & (first >= 0), steps[F.least(first, F.lit(SKETCH_STEPS))]
            ).otherwise(low),
            F.when(
                is_wide & (last <= SKETCH_STEPS), steps[F.greatest(last, F.lit(0))]
            ).otherwise(high),
        )

    refined_bounds = [
        bound
        for index, p in enumerate(probabilities)
        for bound in refine_bounds(index, p)
    ]
    return (
        join_null_safe(df, F.broadcast(brackets), keys, "inner")
        .groupBy(*keys, "_values", "_edges")
        .agg(F.array(*map(bracket_stats, range(len(probabilities)))).alias("_contents"))
        .select(*keys, "_values", F.array(*refined_bounds).alias("_edges"))
    )
