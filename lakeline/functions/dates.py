"""Date, age and timestamp helpers, all independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def utc_today() -> date:
    """Return the current UTC date. Call it once per job so all outputs share the same date."""
    return datetime.now(UTC).date()


def day(value: date | Column | None) -> Column:
    """Return ``value`` as a date column, defaulting to today in UTC if it is ``None``."""
    if isinstance(value, Column):
        return value
    return F.lit((value or utc_today()).isoformat()).cast("date")


def to_naive_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC."""
    return value if value.tzinfo is None else value.astimezone(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC, matching the change logs' timestamp type."""
    return F.lit(to_naive_utc(value).isoformat()).cast("timestamp_ntz")


def instant(value: datetime) -> Column:
    """Return a ``timestamp`` literal. Naive input is assumed to be UTC."""
    aware_dt = value if value.tzinfo is not None else value.replace(tzinfo=UTC)
    return F.lit(aware_dt.isoformat()).cast("timestamp")


def format_partition_date(value: date) -> str:
    """Format a date as a ``yyyyMMdd`` partition value."""
    return value.isoformat().replace("-", "")


def partition_date_col(value: date | Column | None) -> Column:
    """Return the column equivalent of :func:`format_partition_date`."""
    return F.date_format(day(value), "yyyyMMdd")


def age_years(birth_date: Column, as_of: date | Column | None) -> Column:
    """Return the age at ``as_of`` in whole 365.25-day years; negative for a future birth date."""
    return F.floor(F.datediff(day(as_of), birth_date) / DAYS_PER_YEAR)


def hour_start(time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(time), time.cast("date").cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, both ``timestamp_ntz``."""
    # Avoid timestamp_diff, which first interprets both values in the session time zone.
    return (end - start).cast("decimal(18, 6)").cast("double")
