"""Approximate dashboard metrics from mergeable sketches, which avoid shuffling customer rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.functions.values import explode_rows, finite
from lakeline.plans.geography import with_region
from lakeline.plans.history import filter_keyed, filter_keyed_and_dated
from lakeline.schema import INCOME, KEY, REGION, VERSION_DATE

# 2**14 registers give a standard error below 1%.
HLL_PRECISION = 14

# Rank error of at most 0.1 percentage points.
PERCENTILE_ACCURACY = 1_000

# Number of intermediate groups that per-task frequent-items sketches are merged into before the
# final merge.
MERGE_GROUPS = 256


def active_customers(versions: DataFrame) -> DataFrame:
    """Count versions and estimate distinct customers per month, per year and overall.

    Only monthly HLL sketches are built from the rows; yearly and overall estimates union them.
    """
    monthly_sketches = (
        filter_keyed_and_dated(versions)
        .groupBy(F.trunc(VERSION_DATE, "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(KEY, HLL_PRECISION).alias("customers"),
        )
    )
    period_starts = {
        "month": F.col("month"),
        "year": F.trunc("month", "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = explode_rows(
        [
            {"grain": F.lit(grain), "period_start": start}
            for grain, start in period_starts.items()
        ]
    )
    return (
        monthly_sketches.select(periods, "rows", "customers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("rows").alias("num_versions"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def income_percentiles(
    customers: DataFrame,
    cities: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of finite incomes per region, without interpolation."""
    customers_with_income = with_region(
        customers.filter(finite(F.col(INCOME)).isNotNull()), cities
    )
    fractions = [percentile / 100 for percentile in percentiles]
    region_stats = customers_with_income.groupBy(REGION).agg(
        F.count("*").alias("num_clientes"),
        F.percentile_approx(INCOME, fractions, PERCENTILE_ACCURACY).alias("incomes"),
    )
    return region_stats.select(
        "*", F.posexplode("incomes").alias("index", "renda")
    ).select(
        REGION,
        F.lit(list(percentiles))[F.col("index")].alias("percentile"),
        "num_clientes",
        "renda",
    )


def find_hot_customers(versions: DataFrame, share: float = 0.001) -> DataFrame:
    """Find keys that account for more than ``share`` of the rows, in one pass and bounded memory.

    Every such key is reported, and no key below half that share is. A frequent-items sketch
    that tracks ``m`` keys overestimates by at most ``3.5 / m`` of the rows, here under a quarter
    of ``share``, and the threshold is set at three quarters of ``share``.
    """
    max_items_tracked = round(16 / share)
    top_k = round(2 / share)
    partial_sketches = (
        filter_keyed(versions)
        .groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate({KEY}, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows, as it has no sketches to combine.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_keys = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged_sketch.select(
        top_keys.alias(KEY, "approx_updates"), "total_rows"
    ).filter(F.col("approx_updates") > 0.75 * share * F.col("total_rows"))
