"""CDC queries for the replicated customer table: state, history and change log health."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeline.jobs.replication import Replica, split_capture_batches
from lakeline.plans import changes
from lakeline.queries.inputs import (
    load_contact_changes,
    load_customer_changes,
    feeds,
    full_load,
)
from lakeline.queries.sql import (
    ALL_CHANGE_FEEDS,
    SOURCE_COLUMNS,
    CURRENT_STATE,
    CHANGE_TIMELINE,
    differing_columns,
    last_change,
    state,
)
from lakeline.schema import INCOME, KEY, SOURCE_CUSTOMER, VERSION_DATE
from lakeline.session import unique_work_dir

MERGE_BATCHES = 3
WEEK_START = datetime(2025, 6, 9)
WEEK_END = datetime(2025, 6, 16)


def _state_as_of_sql(as_of: datetime) -> str:
    return state(f"(SELECT * FROM customer_cdc WHERE change_ts <= TIMESTAMP '{as_of}')")


def _load_source(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return full_load(spark, data_dir), load_customer_changes(spark, data_dir)


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current source customer table from the full load and the entire change log."""
    return changes.current_state(*_load_source(spark, data_dir))


def cdc_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a replica table from the full load and merge the change log into it in batches."""
    replica = Replica(spark, unique_work_dir(spark, "replica"))
    replica.load(full_load(spark, data_dir))
    for batch in split_capture_batches(
        load_customer_changes(spark, data_dir), MERGE_BATCHES
    ):
        replica.merge(batch)
    return replica.read()


CURRENT_STATE_SQL = f"SELECT * FROM {CURRENT_STATE}"


def cdc_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each customer, including deletes."""
    return changes.last_changes(load_customer_changes(spark, data_dir))


LAST_CHANGE_SQL = f"SELECT * FROM {last_change('customer_cdc')}"


def cdc_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the source customer table as of the start of 16 June 2025."""
    return changes.state_as_of(*_load_source(spark, data_dir), WEEK_END)


STATE_AS_OF_SQL = f"SELECT * FROM {_state_as_of_sql(WEEK_END)}"


def cdc_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history: each customer state with its start and end timestamps."""
    return changes.history_periods(*_load_source(spark, data_dir))


HISTORY_PERIODS_SQL = f"""
SELECT change_id, change_ts AS valid_from, lead(change_ts) OVER customer AS valid_to,
       coalesce(lead(op) OVER customer = 'D', FALSE) AS ended_by_delete, {SOURCE_COLUMNS}
FROM {CHANGE_TIMELINE} WINDOW customer AS (PARTITION BY cod_cliente ORDER BY n) QUALIFY op <> 'D'
"""


def cdc_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, updates and deletes for the week starting 9 June 2025."""
    return changes.net_changes(*_load_source(spark, data_dir), WEEK_START, WEEK_END)


NET_CHANGES_SQL = f"""
SELECT coalesce(a.cod_cliente, b.cod_cliente) AS cod_cliente,
       CASE WHEN a.cod_cliente IS NULL THEN 'I' WHEN b.cod_cliente IS NULL THEN 'D' ELSE 'U' END
           AS net_op,
       CASE WHEN net_op = 'U' THEN {differing_columns('a', 'b', SOURCE_CUSTOMER.names[1:])} ELSE [] END
           AS changed_columns
FROM {_state_as_of_sql(WEEK_START)} a FULL JOIN {_state_as_of_sql(WEEK_END)} b ON a.cod_cliente = b.cod_cliente
WHERE net_op <> 'U' OR len(changed_columns) > 0
"""


def cdc_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns modified by each change, with their old and new values."""
    return changes.field_audit(*_load_source(spark, data_dir))


def _audit_sql(column: str) -> str:
    exprs = ("NULL", "NULL", f"a.{column}", f"b.{column}")
    old, new, old_amount, new_amount = (
        exprs if column == INCOME else exprs[2:] + exprs[:2]
    )
    return f"""
SELECT b.change_id, '{column}' AS column_name, b.cod_cliente, b.change_ts,
       {old}::VARCHAR AS old_value, {new}::VARCHAR AS new_value,
       {old_amount}::DOUBLE AS old_amount, {new_amount}::DOUBLE AS new_amount
FROM timeline a JOIN timeline b ON a.cod_cliente = b.cod_cliente AND b.n = a.n + 1
WHERE a.op <> 'D' AND b.op <> 'D' AND a.{column} IS DISTINCT FROM b.{column}
"""


FIELD_AUDIT_SQL = f"WITH timeline AS {CHANGE_TIMELINE}" + "UNION ALL".join(
    _audit_sql(column)
    for column in SOURCE_CUSTOMER.names
    if column not in (KEY, VERSION_DATE)
)


def cdc_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CDC operations that are unknown or invalid given the customer's previous state."""
    return changes.find_sequence_anomalies(*_load_source(spark, data_dir))


SEQUENCE_ANOMALIES_SQL = f"""
WITH timeline AS {CHANGE_TIMELINE}
SELECT b.change_id, b.cod_cliente, b.change_ts,
       CASE WHEN b.op NOT IN ('I', 'U', 'D') THEN 'unknown_op'
            WHEN a.op <> 'D' THEN CASE b.op WHEN 'I' THEN 'insert_existing' END
            ELSE CASE b.op WHEN 'U' THEN 'update_missing' WHEN 'D' THEN 'delete_missing' END
       END AS anomaly,
       a.change_id AS previous_change_id
FROM timeline b LEFT JOIN timeline a ON a.cod_cliente = b.cod_cliente AND b.n = a.n + 1
WHERE b.change_id IS NOT NULL AND anomaly IS NOT NULL
"""


def cdc_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure capture lag and count out-of-order changes per source table and day."""
    return changes.capture_lag(feeds(spark, data_dir))


CAPTURE_LAG_SQL = f"""
SELECT source_table, change_ts::DATE AS change_date, count(*) AS num_changes,
       quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.99) AS p99_lag,
       max(lag) AS max_lag, count(*) FILTER (newer_captured < captured_ts) AS num_out_of_order
FROM (
    SELECT *, (epoch_us(captured_ts) - epoch_us(change_ts)) / 1e6 AS lag,
           min(captured_ts) OVER (
               PARTITION BY source_table, primary_key ORDER BY change_ts, change_id
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS newer_captured
    FROM (SELECT DISTINCT * FROM {ALL_CHANGE_FEEDS})
)
GROUP BY 1, 2
"""


def orphan_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-deleted contacts whose customer key is null, unknown or deleted."""
    return changes.find_orphan_contacts(
        *_load_source(spark, data_dir), load_contact_changes(spark, data_dir)
    )


ORPHAN_CONTACTS_SQL = f"""
SELECT cod_contato, c.cod_cliente,
       CASE WHEN c.cod_cliente IS NULL THEN 'no_key' WHEN l.op = 'D' THEN 'deleted'
            ELSE 'unknown' END AS reason,
       l.change_ts AS deleted_ts
FROM {last_change('contact_cdc', 'cod_contato')} c
LEFT JOIN {last_change('customer_cdc')} l ON l.cod_cliente = c.cod_cliente
WHERE c.op <> 'D' AND NOT EXISTS (SELECT 1 FROM {CURRENT_STATE} s WHERE s.cod_cliente = c.cod_cliente)
"""
