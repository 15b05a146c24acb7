"""Transformations for bronze (normalised history) and silver (latest version per customer)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.functions.dates import partition_date_col, day
from lakeline.functions.text import valid_phone
from lakeline.operators.ranking import latest_per_key
from lakeline.schema import (
    DELIVERY_DATE,
    KEY,
    NAME,
    PHONE,
    PROCESSING_DATE,
    SOURCE_PHONE,
    VERSION_DATE,
    VERSION_ORDER,
)


def upper_case_name(customers: DataFrame) -> DataFrame:
    """Upper-case the name using Unicode rules, preserving whitespace and nulls."""
    return customers.withColumn(NAME, F.upper(NAME))


def rename_phone(customers: DataFrame) -> DataFrame:
    """Rename the source phone column to match the lake schema."""
    return customers.withColumnRenamed(SOURCE_PHONE, PHONE)


def normalise(customers: DataFrame) -> DataFrame:
    """Upper-case the customer name and rename the phone column."""
    return rename_phone(upper_case_name(customers))


def with_processing_date(
    df: DataFrame, run_date: date | Column | None = None
) -> DataFrame:
    """Add ``anomesdia``, the run date (today by default) as a ``yyyyMMdd`` string."""
    return df.withColumn(PROCESSING_DATE, partition_date_col(run_date))


def nullify_malformed_phone(customers: DataFrame) -> DataFrame:
    """Replace malformed phone numbers with null without dropping any rows."""
    return customers.withColumn(PHONE, valid_phone(F.col(PHONE)))


def version_order(history: DataFrame) -> Sequence[str]:
    """Return the sort columns for a customer's versions: the date, then ``seq`` if present.

    Without ``seq``, the remaining columns break ties, so the result is deterministic regardless
    of partitioning.
    """
    if "seq" in history.columns:
        return VERSION_ORDER
    return [
        VERSION_DATE,
        *[name for name in history.columns if name not in (KEY, VERSION_DATE)],
    ]


def latest_versions(history: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest row, unmodified, for each customer and optional ``per`` group.

    A row with a null date is selected only if its group has no dated rows. Rows with a null key
    are treated as one customer.
    """
    return latest_per_key(history, [KEY, *per], version_order(history))


def to_bronze(history: DataFrame, run_date: date | Column | None = None) -> DataFrame:
    """Normalise every history record and add the processing date."""
    return with_processing_date(normalise(history), run_date)


def to_silver(bronze: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate bronze to the latest row per customer and nullify malformed phone numbers.

    Deduplication runs first, so an older valid phone never replaces a newer invalid one.
    """
    return nullify_malformed_phone(latest_versions(bronze, per))


def silver_from_versions(versions: DataFrame, run_date: date) -> DataFrame:
    """Build silver directly from a history with ``seq``, deduplicating before normalising."""
    return nullify_malformed_phone(to_bronze(latest_versions(versions), run_date))


def delivery_dates(versions: DataFrame) -> list[date]:
    """Collect the sorted distinct delivery dates. There is at most one delivery per day."""
    return sorted(row[0] for row in versions.select(DELIVERY_DATE).distinct().collect())


def silver_validity_periods(versions: DataFrame) -> DataFrame:
    """Return every row that was ever in silver, with the period during which it was current.

    ``known_from`` is the row's delivery date. ``known_until`` is exclusive: the date of the
    delivery that superseded the row, or null if it is still current. Each delivery is deduplicated
    by customer first, so the windows process at most one row per delivery even for a hot key.
    """
    window = Window.partitionBy(KEY).orderBy(DELIVERY_DATE)
    sort_key = F.struct(*VERSION_ORDER)
    effective_versions = (
        latest_versions(versions, per=[DELIVERY_DATE])
        .withColumn("_best_so_far", F.max(sort_key).over(window))
        .filter(F.col("_best_so_far") == sort_key)
        .drop("_best_so_far")
    )
    periods = effective_versions.withColumns(
        {
            "known_from": F.col(DELIVERY_DATE),
            "known_until": F.lead(DELIVERY_DATE).over(window),
        }
    )
    return nullify_malformed_phone(normalise(periods))


def days_within(dates: Sequence[date], start: Column, end: Column) -> Column:
    """Return an array of the ``dates`` in ``[start, end)``. A null ``end`` is unbounded."""
    date_array = F.array(*map(day, dates)).cast("array<date>")
    return F.filter(date_array, lambda d: (d >= start) & (end.isNull() | (d < end)))


def silver_snapshots(versions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build a snapshot of silver as of each of ``dates``, in a single pass over the history."""
    snapshot_dates = days_within(dates, F.col("known_from"), F.col("known_until"))
    df = silver_validity_periods(versions).withColumn("_day", F.explode(snapshot_dates))
    return with_processing_date(df, F.col("_day")).drop(
        "_day", "known_from", "known_until"
    )
