"""Run dates and input table loaders shared by the queries."""

import uuid
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeline.plans.layers import silver_from_versions
from lakeline.sources.registry import load

RUN_DATE = date(2025, 7, 1)
RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)
FULL_LOAD_DATE = date(2025, 6, 1)


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw customer version history from all deliveries."""
    return load(spark, data_dir, "customer_versions")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned latest version of each customer, stamped with the run date."""
    return silver_from_versions(versions(spark, data_dir), RUN_DATE)


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table that maps cities to states and regions."""
    return load(spark, data_dir, "city_regions")


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial snapshot of the source customer table, taken before the first CDC event."""
    return load(spark, data_dir, "customer_full_load")


def load_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change log of the source customer table."""
    return load(spark, data_dir, "customer_cdc")


def load_contact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change log of additional customer contacts."""
    return load(spark, data_dir, "contact_cdc")


def feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load both change logs, keyed by source table name."""
    return {
        "customer": load_customer_changes(spark, data_dir),
        "contact": load_contact_changes(spark, data_dir),
    }


def unique_table_name(prefix: str) -> str:
    """Generate a catalog table name with a random suffix to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
