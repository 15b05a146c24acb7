"""Queries that train ML models on the input tables and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from lakeline.learning import anomalies, duplicates, imputation, segments
from lakeline.plans.layers import delivery_dates
from lakeline.queries.inputs import RUN_DATE, full_load, versions
from lakeline.sources.registry import load


def learned_duplicate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability of each candidate pair submitted for data steward review."""
    match_reviews = load(spark, data_dir, "match_reviews")
    return duplicates.score_pairs(match_reviews, full_load(spark, data_dir))


def learned_person_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as an individual or a company."""
    return imputation.propose_person_type(full_load(spark, data_dir), RUN_DATE)


def learned_income_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's income from their other attributes."""
    return imputation.estimate_income(full_load(spark, data_dir), RUN_DATE)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six marketing segments by age and income."""
    return segments.segment_customers(full_load(spark, data_dir), RUN_DATE)


def learned_quality_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag latest-delivery records that pass every rule but are outliers against earlier data."""
    versions_df = versions(spark, data_dir)
    latest_delivery_date = max(delivery_dates(versions_df), default=RUN_DATE)
    return anomalies.flag_anomalies(versions_df, latest_delivery_date, RUN_DATE)
