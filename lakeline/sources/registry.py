"""The registry's input tables, stored as ``<name>.parquet`` datasets in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from lakeline import schema

TABLES = {
    "customer_versions": schema.CUSTOMER_VERSION,
    "customer_csv_lines": schema.CSV_LINE,
    "customer_full_load": schema.SOURCE_CUSTOMER,
    "customer_cdc": schema.CUSTOMER_CHANGE,
    "contact_cdc": schema.CONTACT_CHANGE,
    "city_regions": schema.CITY,
    "group_members": schema.GROUP_MEMBER,
    "access_grants": schema.ACCESS_GRANT,
    "membership_periods": schema.MEMBERSHIP_PERIOD,
    "grant_periods": schema.GRANT_PERIOD,
    "access_requests": schema.ACCESS_REQUEST,
    "match_reviews": schema.MATCH_VERDICT,
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
