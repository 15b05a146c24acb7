"""Compute silver data quality metrics and quarantine invalid records and CSV lines."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.plans.quality import (
    quality_metrics,
    quality_report,
    with_failed_rules,
    with_run_time,
)
from lakeline.schema import CUSTOMER, KEY
from lakeline.sources.csv_files import validate_lines
from lakeline.sources.partitioned import PartitionedTable
from lakeline.sources.versioned import VersionedTable


def run_quality(
    silver: PartitionedTable,
    metrics: VersionedTable,
    run_time: datetime | None = None,
    all_dates: bool = False,
) -> DataFrame:
    """Evaluate the quality rules on silver and overwrite ``metrics`` with the result.

    Each processing date holds a full snapshot, so only the latest one as of ``run_time`` is checked.
    With ``all_dates``, all snapshots are checked together, counting a customer once per snapshot.
    """
    run_time = run_time or datetime.now(UTC)
    run_date = (run_time.astimezone(UTC) if run_time.tzinfo else run_time).date()
    customers = silver.read() if all_dates else silver.read_as_of(run_date)
    metrics.replace(
        with_run_time(quality_metrics(quality_report(customers, run_date)), run_time)
    )
    return metrics.read()


def quarantine_customers(
    silver: DataFrame, as_of: date, trusted: VersionedTable, quarantine: VersionedTable
) -> None:
    """Write rows that pass every rule to ``trusted`` and the rest to ``quarantine``.

    Quarantined rows keep all their columns, plus ``failed_rules``.
    """
    validated_df = with_failed_rules(silver, as_of).persist()
    try:
        is_valid = F.size("failed_rules") == 0
        quarantine.replace(validated_df.filter(~is_valid))
        trusted.replace(validated_df.filter(is_valid).drop("failed_rules"))
    finally:
        validated_df.unpersist()


def quarantine_lines(
    lines: DataFrame, accepted: VersionedTable, quarantine: VersionedTable
) -> None:
    """Write valid CSV lines as typed customer rows, and quarantine the rest verbatim with a reason.

    ``lines`` has ``line_no``, ``line`` and any columns that identify the source file. Headers and
    blank lines are dropped.
    """
    data_lines = lines.filter(
        (F.col("line_no") != 1) & F.col("line").rlike(r"[^\x00-\x20]")
    )
    validated_df = validate_lines(data_lines, CUSTOMER, KEY)
    is_valid = F.col("reason").isNull()
    quarantine.replace(validated_df.filter(~is_valid).select(*lines.columns, "reason"))
    accepted.replace(validated_df.filter(is_valid).select(CUSTOMER.names))
