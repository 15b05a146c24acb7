"""Change analysis over the customer version history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeline.functions.values import explode_rows, is_distinct_from
from lakeline.operators.ranking import count_per_key
from lakeline.operators.sequences import with_previous
from lakeline.operators.totals import sum_where
from lakeline.plans.geography import with_region
from lakeline.plans.layers import latest_versions
from lakeline.schema import (
    ATTRIBUTES,
    DELIVERY_DATE,
    KEY,
    REGION,
    VERSION_DATE,
    VERSION_ORDER,
)


def filter_keyed(versions: DataFrame) -> DataFrame:
    """Return the versions with a non-null customer key."""
    return versions.filter(F.col(KEY).isNotNull())


def filter_keyed_and_dated(versions: DataFrame) -> DataFrame:
    """Return the versions with a non-null customer key and version date."""
    return filter_keyed(versions).filter(F.col(VERSION_DATE).isNotNull())


def field_change_counts(versions: DataFrame) -> DataFrame:
    """Count the updates that changed, filled or cleared each field, and the customers affected."""
    updates = with_previous(
        filter_keyed(versions), [KEY], VERSION_ORDER, ATTRIBUTES
    ).filter(F.col("previous").isNotNull())
    counts = {}
    for name in ATTRIBUTES:
        old, new = F.col("previous")[name], F.col(name)
        counts[f"changed_{name}"] = F.count_if(is_distinct_from(old, new))
        counts[f"filled_{name}"] = F.count_if(old.isNull() & new.isNotNull())
        counts[f"cleared_{name}"] = F.count_if(old.isNotNull() & new.isNull())
    per_customer = updates.groupBy(KEY).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    totals = per_customer.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts],
        *[
            F.count_if(F.col(f"changed_{n}") > 0).alias(f"customers_{n}")
            for n in ATTRIBUTES
        ],
    )
    rows = [
        {
            "column_name": F.lit(name),
            "num_changes": F.col(f"changed_{name}"),
            "num_filled": F.col(f"filled_{name}"),
            "num_cleared": F.col(f"cleared_{name}"),
            "num_customers": F.col(f"customers_{name}"),
        }
        for name in ATTRIBUTES
    ]
    return totals.select(explode_rows(rows))


def validity_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each customer; ``valid_to`` is exclusive or null.

    Only the last version of each day is used, so the windows process at most one row per customer
    and calendar day. A version with unchanged attributes does not start a new period.
    """
    daily_versions = latest_versions(
        filter_keyed_and_dated(versions), per=[VERSION_DATE]
    )
    customer_window = Window.partitionBy(KEY).orderBy(VERSION_DATE)
    attributes = F.struct(*ATTRIBUTES)
    changed_versions = daily_versions.withColumn(
        "_is_new", is_distinct_from(F.lag(attributes).over(customer_window), attributes)
    ).filter("_is_new")
    return changed_versions.select(
        KEY,
        F.col(VERSION_DATE).alias("valid_from"),
        F.lead(VERSION_DATE).over(customer_window).alias("valid_to"),
        "seq",
        *ATTRIBUTES,
    )


def monthly_activity(versions: DataFrame) -> DataFrame:
    """Compute monthly version counts, active, new and total customers, and the mean update gap.

    A customer's gaps within a month sum to the days between the last update before that month and
    the last update in it, so one row per customer and month is enough. Distinct update days are
    counted with a bitmask.
    """
    day_bit = F.expr(f"shiftleft(1, day({VERSION_DATE}) - 1)")
    customer_months = (
        filter_keyed_and_dated(versions)
        .groupBy(KEY, F.trunc(VERSION_DATE, "month").alias("update_month"))
        .agg(
            F.count("*").alias("versions"),
            F.min(VERSION_DATE).alias("first_day"),
            F.max(VERSION_DATE).alias("last_day"),
            F.bit_count(F.bit_or(day_bit)).alias("days"),
        )
        .withColumn(
            "day_before",
            F.lag("last_day").over(Window.partitionBy(KEY).orderBy("update_month")),
        )
    )
    new_customers = F.count_if(F.col("day_before").isNull())
    gap_days = F.sum(F.datediff("last_day", F.coalesce("day_before", "first_day")))
    monthly_stats = customer_months.groupBy("update_month").agg(
        F.sum("versions").alias("num_versions"),
        F.count("*").alias("active_customers"),
        new_customers.alias("new_customers"),
        F.try_divide(gap_days, F.sum("days") - new_customers).alias("mean_gap_days"),
    )
    return monthly_stats.select(
        "update_month",
        "num_versions",
        "active_customers",
        "new_customers",
        F.sum("new_customers")
        .over(Window.orderBy("update_month"))
        .alias("total_customers"),
        "mean_gap_days",
    )


def region_moves(versions: DataFrame, cities: DataFrame) -> DataFrame:
    """Count moves and distinct customers per pair of regions, ignoring unmatched cities."""
    matched = with_region(filter_keyed_and_dated(versions), cities).filter(
        F.col(REGION).isNotNull()
    )
    region_history = matched.select(KEY, *VERSION_ORDER, REGION)
    transitions = with_previous(region_history, [KEY], VERSION_ORDER, [REGION])
    previous_region = F.col("previous")[REGION]
    return (
        transitions.filter(previous_region != F.col(REGION))
        .groupBy(previous_region.alias("from_region"), F.col(REGION).alias("to_region"))
        .agg(
            F.count("*").alias("num_moves"),
            F.count_distinct(KEY).alias("num_customers"),
        )
    )


def delivery_timeliness(versions: DataFrame) -> DataFrame:
    """Compute the arrival delay in days and the number of late-arriving versions per delivery.

    A version is outdated on arrival if an earlier delivery had a newer date for the same customer.
    Rows are pre-aggregated by customer, delivery and version date, so the number of distinct dates
    bounds both the window partition size and the distinct delays the exact percentiles must store.
    """
    counts = count_per_key(versions, [KEY, DELIVERY_DATE, VERSION_DATE], "rows")
    window = Window.partitionBy(KEY).orderBy(F.unix_date(DELIVERY_DATE))
    max_prior_date = F.max(VERSION_DATE).over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    row_count = F.col("rows")
    delay = F.datediff(DELIVERY_DATE, VERSION_DATE)
    return (
        counts.withColumn("is_outdated", F.col(VERSION_DATE) < max_prior_date)
        .groupBy(DELIVERY_DATE)
        .agg(
            F.sum(row_count).alias("num_versions"),
            sum_where(delay.isNull(), row_count).alias("num_undated"),
            sum_where(delay < 0, row_count).alias("num_future"),
            sum_where(F.col("is_outdated"), row_count).alias("num_outdated"),
            F.percentile(delay, 0.5, row_count).alias("median_delay_days"),
            F.percentile(delay, 0.95, row_count).alias("p95_delay_days"),
        )
    )
