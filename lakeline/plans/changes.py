"""Change data capture (CDC): state, history and health checks for a replicated table.

Changes to a key are ordered by ``change_ts``, then ``change_id``, regardless of capture time. A
delete removes the row. Any other operation is an upsert of the full row. The full load precedes
all changes: its rows are treated as changes with a null timestamp and id.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.functions.dates import timestamp_ntz_lit, seconds_between
from lakeline.functions.values import explode_rows, differing_fields, is_distinct_from
from lakeline.operators.joins import look_up
from lakeline.operators.quantiles import exact_quantiles
from lakeline.operators.ranking import latest_value, latest_per_key
from lakeline.operators.sequences import with_suffix_min, with_next, with_previous
from lakeline.operators.totals import sum_where
from lakeline.schema import (
    CHANGE_DATE,
    CHANGE_HEADER,
    CHANGE_ORDER,
    CONTACT_KEY,
    DELETE,
    INCOME,
    INSERT,
    KEY,
    PRIMARY_KEYS,
    SOURCE_TABLE,
    UPDATE,
    VERSION_DATE,
)
from lakeline.session import materialize


def payload(changes: DataFrame) -> list[str]:
    """Return the source table's column names, excluding CDC metadata."""
    return [
        name
        for name in changes.columns
        if name not in (*CHANGE_HEADER.names, CHANGE_DATE)
    ]


def is_live(op: Column | str = "op") -> Column:
    """Return whether the row exists after the operation, i.e. ``op`` is not a delete."""
    return (F.col(op) if isinstance(op, str) else op) != DELETE


def change_date() -> Column:
    """Return the date on which a change was made, which may differ from its capture date."""
    return F.col("change_ts").cast("date").alias(CHANGE_DATE)


def full_load_to_changes(full_load: DataFrame) -> DataFrame:
    """Convert a full load into inserts that sort before every logged change."""
    header = {field.name: F.lit(None).cast(field.dataType) for field in CHANGE_HEADER}
    header["op"] = F.lit(INSERT)
    return full_load.select(*[value.alias(name) for name, value in header.items()], "*")


def timeline(full_load: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the full load and the changes into a single change log."""
    return full_load_to_changes(full_load).unionByName(
        changes, allowMissingColumns=True
    )


def last_changes(changes: DataFrame, key: str = KEY) -> DataFrame:
    """Return the latest change per key.

    Deletes are kept as tombstones so that an older change cannot restore the row.
    """
    return latest_per_key(changes, [key], CHANGE_ORDER)


def to_live_rows(latest_changes: DataFrame) -> DataFrame:
    """Drop deletes and return the payload with ``last_change_id`` (null for full-load rows)."""
    return latest_changes.filter(is_live()).select(
        *payload(latest_changes), F.col("change_id").alias("last_change_id")
    )


def current_state(
    full_load: DataFrame, changes: DataFrame, key: str = KEY
) -> DataFrame:
    """Reconstruct the source table after applying all ``changes``."""
    return to_live_rows(last_changes(timeline(full_load, changes), key))


def filter_changes_as_of(changes: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the changes made at or before ``timestamp``."""
    return changes.filter(F.col("change_ts") <= timestamp_ntz_lit(timestamp))


def state_as_of(
    full_load: DataFrame, changes: DataFrame, timestamp: datetime, key: str = KEY
) -> DataFrame:
    """Reconstruct the source table as of ``timestamp``."""
    return current_state(full_load, filter_changes_as_of(changes, timestamp), key)


def history_periods(
    full_load: DataFrame, changes: DataFrame, key: str = KEY
) -> DataFrame:
    """Build an SCD Type 2 history: every version of each row with its validity period."""
    log = timeline(full_load, changes)
    next_change = F.col("next")
    return (
        with_next(log, [key], CHANGE_ORDER, ["op"])
        .filter(is_live())
        .select(
            "change_id",
            F.col("change_ts").alias("valid_from"),
            next_change["change_ts"].alias("valid_to"),
            next_change["op"].eqNullSafe(DELETE).alias("ended_by_delete"),
            *payload(log),
        )
    )


def net_changes(
    full_load: DataFrame,
    changes: DataFrame,
    start: datetime,
    end: datetime,
    key: str = KEY,
) -> DataFrame:
    """Return the net inserts, updates and deletes between ``start`` and ``end``.

    Changes that cancel out are omitted. The before and after states are computed in one
    aggregation, so the log is shuffled once and no join is needed.
    """
    log = timeline(full_load, filter_changes_as_of(changes, end))
    fields = [name for name in payload(log) if name != key]
    row = F.when(is_live(), F.struct(*fields))
    at_or_before_start = F.coalesce(
        F.col("change_ts") <= timestamp_ntz_lit(start), F.lit(True)
    )
    states = log.groupBy(key).agg(
        latest_value(row, CHANGE_ORDER, where=at_or_before_start).alias("before"),
        latest_value(row, CHANGE_ORDER).alias("after"),
    )
    before, after = F.col("before"), F.col("after")
    net_op = (
        F.when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    changed_columns = F.when(
        net_op == UPDATE, differing_fields(before, after, fields)
    ).otherwise(F.array())
    return states.filter(is_distinct_from(before, after)).select(
        key, net_op.alias("net_op"), changed_columns.alias("changed_columns")
    )


def field_audit(full_load: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per field modified by a change to a live customer, with old and new values.

    Income is reported as numbers in ``old_amount`` and ``new_amount``, other fields as strings.
    """
    log = timeline(full_load, changes)
    fields = [name for name in payload(log) if name not in (KEY, VERSION_DATE)]
    previous = F.col("previous")
    updates = with_previous(log, [KEY], CHANGE_ORDER, ["op", *fields]).filter(
        is_live() & is_live(previous["op"])
    )

    def build_audit_entry(name: str) -> dict[str, Column]:
        old, new = previous[name], F.col(name)
        null_pair = (F.lit(None), F.lit(None))
        text_values, amounts = (
            (null_pair, (old, new)) if name == INCOME else ((old, new), null_pair)
        )
        return {
            "column_name": F.when(is_distinct_from(old, new), name),
            "old_value": text_values[0].cast("string"),
            "new_value": text_values[1].cast("string"),
            "old_amount": amounts[0].cast("double"),
            "new_amount": amounts[1].cast("double"),
        }

    entries = updates.select(
        "change_id",
        KEY,
        "change_ts",
        explode_rows([build_audit_entry(name) for name in fields]),
    )
    value_columns = ["old_value", "new_value", "old_amount", "new_amount"]
    changed_entries = entries.filter(F.col("column_name").isNotNull())
    return changed_entries.select(
        "change_id", "column_name", KEY, "change_ts", *value_columns
    )


def find_sequence_anomalies(
    full_load: DataFrame, changes: DataFrame, key: str = KEY
) -> DataFrame:
    """Find operations that are invalid given the previous state, which suggests lost changes."""
    log = timeline(full_load, changes).select(key, *CHANGE_ORDER, "op")
    op, previous = F.col("op"), F.col("previous")
    existed = F.coalesce(is_live(previous["op"]), F.lit(False))
    anomaly = (
        F.when(~op.isin(INSERT, UPDATE, DELETE), "unknown_op")
        .when((op == INSERT) & existed, "insert_existing")
        .when((op == UPDATE) & ~existed, "update_missing")
        .when((op == DELETE) & ~existed, "delete_missing")
    )
    return (
        with_previous(log, [key], CHANGE_ORDER, ["op"])
        .select(
            "change_id",
            key,
            "change_ts",
            anomaly.alias("anomaly"),
            previous["change_id"].alias("previous_change_id"),
        )
        .filter(F.col("anomaly").isNotNull())
    )


def headers(feeds: Mapping[str, DataFrame], *extra_columns: str) -> DataFrame:
    """Union the CDC headers of several feeds, adding ``source_table`` and ``primary_key``."""
    header_dfs = [
        changes.select(
            F.lit(table).alias(SOURCE_TABLE),
            F.col(PRIMARY_KEYS[table]).alias("primary_key"),
            *CHANGE_HEADER.names,
            *extra_columns,
        )
        for table, changes in feeds.items()
    ]
    return reduce(DataFrame.unionByName, header_dfs)


def capture_lag(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute capture lag in seconds and the number of out-of-order changes per table and day.

    A change is out of order if a newer change to the same key was captured strictly earlier.
    """
    log = headers(feeds).drop("op")
    log_with_first_capture = with_suffix_min(
        log, [SOURCE_TABLE, "primary_key"], CHANGE_ORDER, "captured_ts", "first_capture"
    )
    lags = log_with_first_capture.select(
        SOURCE_TABLE,
        change_date(),
        seconds_between(F.col("change_ts"), F.col("captured_ts")).alias("lag"),
        (F.col("first_capture") < F.col("captured_ts")).alias("overtaken"),
    )
    daily_stats = exact_quantiles(
        materialize(lags),
        [SOURCE_TABLE, CHANGE_DATE],
        "lag",
        {"median_lag": 0.5, "p99_lag": 0.99},
        F.count("*").alias("num_changes"),
        F.max("lag").alias("max_lag"),
        F.count_if("overtaken").alias("num_out_of_order"),
    )
    metric_columns = [
        "num_changes",
        "median_lag",
        "p99_lag",
        "max_lag",
        "num_out_of_order",
    ]
    return daily_stats.select(SOURCE_TABLE, CHANGE_DATE, *metric_columns)


def operation_counts(weight: Column) -> list[Column]:
    """Return insert, update and delete count aggregates, counting each row ``weight`` times."""
    op_by_alias = {"num_inserts": INSERT, "num_updates": UPDATE, "num_deletes": DELETE}
    return [
        sum_where(F.col("op") == op, weight).alias(alias)
        for alias, op in op_by_alias.items()
    ]


def landing_summary(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise bronze per table and day, including replays, to reconcile it with the source."""
    feed_dfs = [
        changes.select(F.lit(table).alias(SOURCE_TABLE), CHANGE_DATE, "change_id", "op")
        for table, changes in feeds.items()
    ]
    return (
        reduce(DataFrame.unionByName, feed_dfs)
        .groupBy(SOURCE_TABLE, CHANGE_DATE)
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("change_id").alias("num_changes"),
            F.count_if(F.col("op") == DELETE).alias("num_deletes"),
            F.min("change_id").alias("min_change_id"),
            F.max("change_id").alias("max_change_id"),
        )
    )


def live_contacts(contact_changes: DataFrame) -> DataFrame:
    """Reconstruct the current contacts table from its changes alone, as it has no full load."""
    return to_live_rows(last_changes(contact_changes, CONTACT_KEY))


def find_orphan_contacts(
    full_load: DataFrame, changes: DataFrame, contact_changes: DataFrame
) -> DataFrame:
    """Find live contacts that have no live customer, with the reason for each."""
    customers = last_changes(timeline(full_load, changes)).select(
        KEY, "op", "change_ts"
    )
    contacts = live_contacts(contact_changes).select(CONTACT_KEY, KEY)
    joined = look_up(
        contacts, customers, KEY, spread_by=CONTACT_KEY, like=contact_changes
    )
    reason = (
        F.when(F.col(KEY).isNull(), "no_key")
        .when(F.col("op").isNull(), "unknown")
        .otherwise("deleted")
    )
    return joined.filter(F.col("op").isNull() | ~is_live()).select(
        CONTACT_KEY, KEY, reason.alias("reason"), F.col("change_ts").alias("deleted_ts")
    )
