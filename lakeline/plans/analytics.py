"""Customer analytics: update frequency rankings and demographics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeline.functions.dates import age_years
from lakeline.functions.values import finite
from lakeline.operators.quantiles import exact_quantiles
from lakeline.operators.ranking import (
    ranking_order,
    count_per_key,
    first_per_group,
    latest_value,
    top_n,
)
from lakeline.plans.geography import with_region
from lakeline.plans.layers import latest_versions, upper_case_name, version_order
from lakeline.schema import (
    BIRTH_DATE,
    CITY_NAME,
    COUNTRY,
    INCOME,
    KEY,
    NAME,
    PERSON_TYPE,
    REGION,
)

UPDATE_COUNT = "num_atualizacoes"
AGE = "idade_cliente"
MEAN_AGE = "idade_media"
RANKING_SIZE = 5


def count_updates(history: DataFrame) -> DataFrame:
    """Count rows per customer. The first version and exact duplicates also count as updates."""
    return count_per_key(history, [KEY], UPDATE_COUNT)


def most_updated(history: DataFrame, n: int = RANKING_SIZE) -> DataFrame:
    """Return the ``n`` customers with the most rows, breaking ties by ascending key."""
    return top_n(count_updates(history), UPDATE_COUNT, n, [KEY])


def with_age(customers: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add each customer's age on ``as_of`` (default: today), or null without a birth date."""
    return customers.withColumn(AGE, age_years(F.col(BIRTH_DATE), as_of))


def filter_known_birth_date(customers: DataFrame) -> DataFrame:
    """Return the customers with a non-null birth date."""
    return customers.filter(F.col(BIRTH_DATE).isNotNull())


def average_age(history: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row with the mean age of all customers, including companies.

    Only each customer's latest version is used. If it has no birth date, the customer is excluded
    even when an older version has one.
    """
    customers = with_age(filter_known_birth_date(latest_versions(history)), as_of)
    return customers.agg(F.avg(AGE).alias(MEAN_AGE))


def update_counts_with_age(history: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's update count and current age in a single pass over the history."""
    birth_date = latest_value(F.col(BIRTH_DATE), version_order(history))
    return history.groupBy(KEY).agg(
        F.count("*").alias(UPDATE_COUNT), age_years(birth_date, as_of).alias(AGE)
    )


def ranking_with_mean_age(customers: DataFrame, n: int = RANKING_SIZE) -> DataFrame:
    """Return the top ``n`` of :func:`update_counts_with_age` with the mean age of all customers."""
    mean_age = customers.agg(F.avg(AGE)).scalar()
    return top_n(
        customers.select(KEY, UPDATE_COUNT), UPDATE_COUNT, n, [KEY]
    ).withColumn(MEAN_AGE, mean_age)


def update_count_distribution(history: DataFrame) -> DataFrame:
    """Count customers per update count, with the cumulative share of all rows.

    ``n`` rows yield fewer than ``sqrt(2n)`` distinct counts, which bounds the size of the
    unpartitioned window.
    """
    row_count = F.sum(F.col(UPDATE_COUNT) * F.col("num_clientes"))
    running_window = Window.orderBy(UPDATE_COUNT)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count_per_key(
        count_updates(history), [UPDATE_COUNT], "num_clientes"
    ).withColumn(
        "cumulative_row_share",
        row_count.over(running_window) / row_count.over(full_window),
    )


def most_updated_by_region(
    history: DataFrame, cities: DataFrame, n: int = RANKING_SIZE
) -> DataFrame:
    """Return the ``n`` most updated customers per region, based on their latest address."""
    latest_record = latest_value(
        F.struct(NAME, COUNTRY, CITY_NAME), version_order(history)
    )
    customers = history.groupBy(KEY).agg(
        F.count("*").alias(UPDATE_COUNT), latest_record.alias("current")
    )
    customers_with_region = with_region(
        customers.select(KEY, UPDATE_COUNT, "current.*"), cities
    )
    top_customers = first_per_group(
        customers_with_region,
        [REGION],
        ranking_order(UPDATE_COUNT, [KEY]),
        n,
        "position",
    )
    return upper_case_name(top_customers).select(
        REGION, "position", KEY, NAME, UPDATE_COUNT
    )


def age_bands(history: DataFrame, as_of: date, width: int = 10) -> DataFrame:
    """Compute customer count, mean income and exact median income per age band and person type."""
    age_band = F.floor(age_years(F.col(BIRTH_DATE), as_of) / width) * width
    customers = latest_versions(history).select(
        age_band.alias("age_band"), PERSON_TYPE, finite(F.col(INCOME)).alias(INCOME)
    )
    return exact_quantiles(
        customers,
        ["age_band", PERSON_TYPE],
        INCOME,
        {"renda_mediana": 0.5},
        F.count("*").alias("num_clientes"),
        F.avg(INCOME).alias("renda_media"),
    )
