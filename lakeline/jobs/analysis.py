"""Report the most updated customers and the mean customer age from the raw CSV exports."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from lakeline.functions.dates import utc_today
from lakeline.plans.analytics import (
    MEAN_AGE,
    RANKING_SIZE,
    UPDATE_COUNT,
    ranking_with_mean_age,
    update_counts_with_age,
)
from lakeline.schema import CUSTOMER, KEY
from lakeline.session import materialize
from lakeline.sources.csv_files import read_csv

log = logging.getLogger(__name__)


def run_analysis(
    spark: SparkSession,
    csv_path: str,
    run_date: date | None = None,
    n: int = RANKING_SIZE,
) -> DataFrame:
    """Log and return the ``n`` most updated customers and the mean age of all customers.

    Both results derive from three values per customer, which are materialized so that the CSV
    files are parsed only once.
    """
    history_df = read_csv(spark, csv_path, CUSTOMER)
    customer_stats_df = materialize(
        update_counts_with_age(history_df, run_date or utc_today())
    )
    ranking_df = ranking_with_mean_age(customer_stats_df, n)
    log.info("%s", format_report(ranking_df.collect()))
    return ranking_df


def format_report(rows: Sequence[Row]) -> str:
    """Format the ranking and mean age as a short text report."""
    lines = ["Most updated customers:"]
    for rank, row in enumerate(rows, start=1):
        customer = "(no key)" if row[KEY] is None else row[KEY]
        lines.append(f"  {rank}. customer {customer}: {row[UPDATE_COUNT]} updates")
    mean_age = rows[0][MEAN_AGE] if rows else None
    lines.append(
        "Mean age: " + ("unknown" if mean_age is None else f"{mean_age:.2f} years")
    )
    return "\n".join(lines)
