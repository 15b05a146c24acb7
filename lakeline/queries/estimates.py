"""Approximate aggregations that are cheap enough for dashboards over the full history."""

from pyspark.sql import DataFrame, SparkSession

from lakeline.plans import estimates
from lakeline.plans.layers import latest_versions
from lakeline.queries.inputs import cities, versions


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers updated per month, per year and overall."""
    return estimates.active_customers(versions(spark, data_dir))


def approx_income_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five income percentiles for the current customers in each region."""
    customers = latest_versions(versions(spark, data_dir))
    return estimates.income_percentiles(customers, cities(spark, data_dir))


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer keys that account for more than 0.1% of the version history."""
    return estimates.find_hot_customers(versions(spark, data_dir))
