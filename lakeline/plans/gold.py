"""Gold layer: business-facing tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.functions.dates import day
from lakeline.functions.text import PHONE_PATTERN, canonical_email, valid_phone
from lakeline.functions.values import explode_rows, finite
from lakeline.operators.joins import look_up
from lakeline.operators.ranking import latest_value
from lakeline.operators.sequences import with_next
from lakeline.plans.analytics import AGE, MEAN_AGE, UPDATE_COUNT, with_age
from lakeline.plans.changes import (
    change_date,
    headers,
    is_live,
    live_contacts,
    operation_counts,
    timeline,
)
from lakeline.plans.geography import with_region
from lakeline.plans.history import filter_keyed
from lakeline.plans.layers import (
    nullify_malformed_phone,
    normalise,
    rename_phone,
    version_order,
)
from lakeline.plans.matching import GROUP_SIZE, MASTER_KEY, with_duplicate_group
from lakeline.plans.quality import quality_score
from lakeline.schema import (
    ATTRIBUTES,
    BIRTH_DATE,
    CHANGE_DATE,
    CHANGE_ORDER,
    CITY_NAME,
    COMPANY,
    CONTACT_KEY,
    COUNTRY,
    CUSTOMER,
    DELIVERY_COUNT,
    EMAIL,
    HOUSE_NUMBER,
    INCOME,
    INDIVIDUAL,
    KEY,
    NAME,
    PERSON_TYPE,
    PHONE,
    REGION,
    SOURCE_PHONE,
    SOURCE_TABLE,
    STREET,
    VERSION_DATE,
)

CUSTOMER_COUNT = "num_clientes"
WITH_PHONE_COUNT = "num_com_contato"


def enrich_customers(silver: DataFrame, cities: DataFrame, as_of: date) -> DataFrame:
    """Add region, age and quality score to silver rows."""
    return with_age(with_region(silver, cities), as_of).select(
        "*", quality_score(as_of)
    )


def build_customer_view(
    history: DataFrame, cities: DataFrame, as_of: date
) -> DataFrame:
    """Return each customer's latest record with its update count and first and last update dates.

    Records are enriched with :func:`enrich_customers`. The record and its statistics are computed
    in the same aggregation, which avoids a join on the key.
    """
    record = F.struct(*[name for name in CUSTOMER.names if name != KEY])
    update_stats = {
        UPDATE_COUNT: F.count("*"),
        "first_update": F.min(VERSION_DATE),
        "last_update": F.max(VERSION_DATE),
    }
    customers = history.groupBy(KEY).agg(
        latest_value(record, version_order(history)).alias("record"),
        *[value.alias(name) for name, value in update_stats.items()],
    )
    silver = nullify_malformed_phone(
        normalise(customers.select(KEY, "record.*", *update_stats))
    )
    enriched = enrich_customers(silver, cities, as_of)
    record_columns = [name for name in silver.columns if name not in update_stats]
    return enriched.select(*record_columns, REGION, AGE, *update_stats, "quality_score")


def _measures() -> list[Column]:
    return [
        F.count("*").alias(CUSTOMER_COUNT),
        F.avg(AGE).alias(MEAN_AGE),
        F.avg(finite(F.col(INCOME))).alias("renda_media"),
    ]


def aggregate_customers(customers: DataFrame) -> DataFrame:
    """Compute customer count, mean age and mean income per region and person type.

    The result has no sensitive columns.
    """
    return customers.groupBy(REGION, PERSON_TYPE).agg(*_measures())


def aggregate_customers_with_subtotals(customers: DataFrame) -> DataFrame:
    """Compute the :func:`aggregate_customers` measures as a cube with four grouping levels.

    ``level`` distinguishes subtotals from groups with null keys.
    """
    level = F.lit(["region_type", "region", "type", "total"])[F.grouping_id()].alias(
        "level"
    )
    cube = customers.cube(REGION, PERSON_TYPE).agg(level, *_measures())
    return cube.select("level", *cube.drop("level").columns)


def operations(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count inserts, updates, deletes, distinct keys and replays per source table and change date.

    Each row counts as one delivery unless its feed has a ``num_deliveries`` column.
    """
    feeds_with_counts = {
        table: (
            log
            if DELIVERY_COUNT in log.columns
            else log.withColumn(DELIVERY_COUNT, F.lit(1))
        )
        for table, log in feeds.items()
    }
    changes = (
        headers(feeds_with_counts, DELIVERY_COUNT)
        .groupBy(SOURCE_TABLE, change_date(), "primary_key", "change_id", "op")
        .agg(F.sum(DELIVERY_COUNT).alias("n"))
    )
    return changes.groupBy(SOURCE_TABLE, CHANGE_DATE).agg(
        *operation_counts(F.lit(1)),
        F.count_distinct("primary_key").alias("keys_touched"),
        F.sum(F.col("n") - 1).alias("num_replays"),
    )


def _union_contact_entries(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Union customer and contact rows, with ``phone`` and ``email`` set to null where invalid."""
    contact_type = F.col("tp_contato")
    contact_value = F.col("ds_contato")

    def select_entries(
        df: DataFrame, is_customer: bool, phone: Column, email: Column
    ) -> DataFrame:
        return df.select(
            KEY,
            F.lit(is_customer).alias("is_customer"),
            valid_phone(phone).alias("phone"),
            canonical_email(email).alias("email"),
        )

    customer_entries = select_entries(
        rename_phone(customers), True, F.col(PHONE), F.col(EMAIL)
    )
    contact_entries = select_entries(
        filter_keyed(contacts),
        False,
        F.when(contact_type == "TELEFONE", contact_value),
        F.when(contact_type == "EMAIL", contact_value),
    )
    return customer_entries.unionByName(contact_entries)


def customer_contacts(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Collect each live customer's valid phones and emails from both replicated tables.

    The tables are unioned and aggregated rather than joined, so that duplicate values for a
    customer with many contacts are combined map-side. The distinct values must still fit in one
    row; :func:`build_contact_directory` has no such limit.
    """
    return (
        _union_contact_entries(customers, contacts)
        .groupBy(KEY)
        .agg(
            F.bool_or("is_customer").alias("is_live"),
            F.count_if(~F.col("is_customer")).alias("num_contacts"),
            F.sort_array(F.collect_set("phone")).alias("phones"),
            F.sort_array(F.collect_set("email")).alias("emails"),
        )
        .filter("is_live")
        .drop("is_live")
    )


def build_contact_directory(
    customers: DataFrame, contact_changes: DataFrame
) -> DataFrame:
    """Return one row per valid phone or email of each live customer, with no per-customer limit.

    ``is_principal`` flags the values in the customer's own record, and ``num_contacts`` counts
    the live contacts with that value.
    """
    return build_live_contact_directory(
        customers, live_contacts(contact_changes), contact_changes
    )


def build_live_contact_directory(
    customers: DataFrame, contacts: DataFrame, skew_reference: DataFrame
) -> DataFrame:
    """Like :func:`build_contact_directory`, but take live ``contacts`` instead of their changes.

    ``skew_reference`` is used to detect hot customer keys for the join.
    """
    customer_keys = customers.select(KEY, F.lit(True).alias("has_owner"))
    contacts = look_up(
        contacts, customer_keys, KEY, spread_by=CONTACT_KEY, like=skew_reference
    )
    contact_values = [
        {"tp_contato": F.lit(contact_type), "ds_contato": F.col(name)}
        for contact_type, name in (("TELEFONE", "phone"), ("EMAIL", "email"))
    ]
    return (
        _union_contact_entries(customers, contacts.filter("has_owner"))
        .select(KEY, "is_customer", explode_rows(contact_values))
        .filter(F.col("ds_contato").isNotNull())
        .groupBy(KEY, "tp_contato", "ds_contato")
        .agg(
            F.bool_or("is_customer").alias("is_principal"),
            F.count_if(~F.col("is_customer")).alias("num_contacts"),
        )
    )


def daily_customer_base(
    full_load: DataFrame,
    changes: DataFrame,
    cities: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count live customers, and those with a valid phone, per region at the end of each day.

    Each customer state is valid for a date range. Identical ranges are aggregated before they
    are exploded into days, so the cost is not multiplied by the length of the period.
    """
    log = timeline(full_load, changes.filter(change_date() <= day(end_date)))
    has_phone = F.col(SOURCE_PHONE).rlike(PHONE_PATTERN).alias("has_phone")
    states = log.select(
        KEY, *CHANGE_ORDER, is_live().alias("live"), COUNTRY, CITY_NAME, has_phone
    )
    day_before_next = F.date_sub(F.col("next.change_ts").cast("date"), 1)
    date_ranges = (
        with_next(states, [KEY], CHANGE_ORDER, [])
        .withColumns(
            {
                "first_day": F.greatest(change_date(), day(start_date)),
                "last_day": F.least(day_before_next, day(end_date)),
            }
        )
        .filter(F.col("live") & (F.col("first_day") <= F.col("last_day")))
    )
    return (
        with_region(date_ranges, cities)
        .groupBy(REGION, "first_day", "last_day")
        .agg(
            F.count("*").alias(CUSTOMER_COUNT),
            F.count_if("has_phone").alias(WITH_PHONE_COUNT),
        )
        .withColumn("state_date", F.explode(F.sequence("first_day", "last_day")))
        .groupBy("state_date", REGION)
        .agg(*[F.sum(name).alias(name) for name in (CUSTOMER_COUNT, WITH_PHONE_COUNT)])
    )


def build_best_known_records(
    history: DataFrame, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Build one record per customer from the latest valid value of each field across versions.

    All address fields come from the same version, so a street is never paired with the wrong city.
    ``extra_aggs`` are additional aggregates over the customer's rows.
    """
    order = version_order(history)
    address_columns = [COUNTRY, CITY_NAME, STREET, HOUSE_NUMBER]
    has_address = F.col(CITY_NAME).isNotNull() & F.col(STREET).isNotNull()

    def latest_valid_value(name: str, is_valid: Column | None = None) -> Column:
        value = F.col(name)
        return latest_value(
            value, order, value.isNotNull() if is_valid is None else is_valid
        ).alias(name)

    records = (
        filter_keyed(history)
        .groupBy(KEY)
        .agg(
            latest_valid_value(NAME),
            latest_value(F.struct(*address_columns), order, has_address).alias(
                "address"
            ),
            latest_valid_value(SOURCE_PHONE, F.col(SOURCE_PHONE).rlike(PHONE_PATTERN)),
            latest_valid_value(BIRTH_DATE, F.col(BIRTH_DATE) <= day(as_of)),
            latest_valid_value(
                PERSON_TYPE, F.col(PERSON_TYPE).isin(INDIVIDUAL, COMPANY)
            ),
            latest_valid_value(INCOME),
            *extra_aggs,
        )
    )
    remaining_columns = records.columns[records.columns.index("address") + 1 :]
    return normalise(records.select(KEY, NAME, "address.*", *remaining_columns))


def build_master_records(customers: DataFrame, as_of: date) -> DataFrame:
    """Merge each group of duplicate customers into a master record with the group's smallest key.

    Duplicates are treated as versions of one customer, so each field takes the latest valid value
    among them. Ties on update date are broken by the largest key.
    """
    versions = with_duplicate_group(customers).select(
        F.col(MASTER_KEY).alias(KEY), VERSION_DATE, F.col(KEY).alias("seq"), *ATTRIBUTES
    )
    return build_best_known_records(versions, as_of, F.count("*").alias(GROUP_SIZE))
