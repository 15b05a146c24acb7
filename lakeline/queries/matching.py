"""Queries for fuzzy matching of city names and detection of duplicate customers."""

from pyspark.sql import DataFrame, SparkSession

from lakeline.plans import matching
from lakeline.queries.inputs import cities, full_load, versions


def city_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unrecognized city name to its most likely entry in the lookup table."""
    return matching.match_cities(versions(spark, data_dir), cities(spark, data_dir))


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers with the same birth date and similar names."""
    return matching.similar_name_pairs(full_load(spark, data_dir))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each registration to its master record, linking on shared tax IDs and emails."""
    return matching.duplicate_groups(full_load(spark, data_dir))
