"""Queries that build and publish the gold tables."""

from datetime import date, timedelta
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from lakeline.jobs.operations import DailyOperations
from lakeline.jobs.replication import split_capture_batches
from lakeline.plans import gold
from lakeline.plans.analytics import with_age
from lakeline.plans.changes import current_state, live_contacts
from lakeline.plans.geography import with_region
from lakeline.plans.layers import latest_versions
from lakeline.queries.inputs import (
    RUN_DATE,
    cities,
    load_contact_changes,
    load_customer_changes,
    feeds,
    full_load,
    unique_table_name,
    versions,
)
from lakeline.queries.sql import (
    AGE,
    ALL_CHANGE_FEEDS,
    CLEAN_PHONE,
    FINITE_INCOME,
    LATEST_VERSIONS,
    SILVER,
    CURRENT_STATE,
    age,
    is_valid_phone,
    with_quality_results,
    lake_columns,
    last_change,
    join_region,
)
from lakeline.schema import KEY, REGION
from lakeline.session import unique_work_dir
from lakeline.sources.change_log import ChangeLog
from lakeline.sources.versioned import VersionedTable
from lakeline.streaming.refresh import Lake

JUNE_DATE_RANGE = (date(2025, 6, 1), date(2025, 6, 30))
PREVIOUS_RUN_DATE = RUN_DATE - timedelta(days=1)

# Number of batches in which each change log is ingested.
LANDING_BATCHES = 3

MEASURES = f"""count(*) AS num_clientes, avg({AGE}) AS idade_media,
    avg({FINITE_INCOME}) AS renda_media"""


def _published(df: DataFrame, table_name: str) -> DataFrame:
    table = VersionedTable(
        df.sparkSession, unique_work_dir(df.sparkSession, table_name)
    )
    table.replace(df)
    return table.read()


def gold_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's current record with region, age, quality score and update history."""
    view = gold.build_customer_view(
        versions(spark, data_dir), cities(spark, data_dir), RUN_DATE
    )
    return _published(view, "gold-customers")


GOLD_CUSTOMERS_SQL = f"""
SELECT s.cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente,
       num_casa_cliente, num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa,
       vl_renda, nm_regiao, {AGE} AS idade_cliente, num_atualizacoes, first_update, last_update,
       quality_score
FROM {join_region(with_quality_results(SILVER))} s
JOIN (
    SELECT cod_cliente, count(*) AS num_atualizacoes, min(dt_atualizacao) AS first_update,
           max(dt_atualizacao) AS last_update
    FROM customer_versions GROUP BY 1
) h ON s.cod_cliente IS NOT DISTINCT FROM h.cod_cliente
"""


def gold_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer counts and mean age and income by region and person type, with subtotals."""
    customers = with_region(
        latest_versions(versions(spark, data_dir)), cities(spark, data_dir)
    )
    aggregates = gold.aggregate_customers_with_subtotals(with_age(customers, RUN_DATE))
    return _published(aggregates, "gold-aggregates")


GOLD_AGGREGATES_SQL = f"""
WITH customers AS {join_region(LATEST_VERSIONS)}
SELECT 'region_type' AS level, nm_regiao, tp_pessoa, {MEASURES} FROM customers GROUP BY 2, 3
UNION ALL SELECT 'region', nm_regiao, NULL, {MEASURES} FROM customers GROUP BY 2
UNION ALL SELECT 'type', NULL, tp_pessoa, {MEASURES} FROM customers GROUP BY 3
UNION ALL SELECT 'total', NULL, NULL, {MEASURES} FROM customers HAVING count(*) > 0
"""


def gold_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lakehouse for the previous day and return the gold rows restated on the run date.

    Only customers whose age or quality score changes between the two dates are rewritten.
    """
    lake = Lake(spark, unique_work_dir(spark, "lake"))
    lake.bronze["customer"].append(load_customer_changes(spark, data_dir), 0)
    for as_of in (PREVIOUS_RUN_DATE, RUN_DATE):
        lake.refresh(full_load(spark, data_dir), cities(spark, data_dir), as_of)
    return lake.gold_customers.newest_batch().select(
        KEY, REGION, "idade_cliente", "quality_score"
    )


RESTATED_CUSTOMERS_SQL = f"""
WITH live AS (SELECT {lake_columns(CLEAN_PHONE)} FROM {CURRENT_STATE})
SELECT cod_cliente, nm_regiao, {AGE} AS idade_cliente, quality_score FROM {join_region(with_quality_results('live'))}
EXCEPT
SELECT cod_cliente, nm_regiao, {age(f"DATE '{PREVIOUS_RUN_DATE}'")}, quality_score
FROM {join_region(with_quality_results('live', f"DATE '{PREVIOUS_RUN_DATE}'"))}
"""


def lake_rebucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double the bucket count between two batches, then read gold customers from the catalog."""
    lake = Lake(spark, unique_work_dir(spark, "lake"), f"{unique_table_name('lake')}_")
    for batch_id, batch in enumerate(
        split_capture_batches(load_customer_changes(spark, data_dir), 2)
    ):
        if batch_id:
            lake.rebucket(2 * lake.silver.table.buckets)
        lake.bronze["customer"].append(batch, batch_id)
        lake.refresh(full_load(spark, data_dir), cities(spark, data_dir), RUN_DATE)
    customers = spark.table(f"{lake.prefix}gold_customers")
    return customers.select(
        KEY, "last_change_id", REGION, "idade_cliente", "num_atualizacoes"
    )


REPLICATED_CUSTOMERS_SQL = f"""
SELECT cod_cliente, last_change_id, nm_regiao, {AGE} AS idade_cliente, num_atualizacoes
FROM {join_region(CURRENT_STATE)}
JOIN (
    SELECT cod_cliente, count(*) AS num_atualizacoes FROM (
        SELECT NULL, cod_cliente FROM customer_full_load
        UNION SELECT change_id, cod_cliente FROM customer_cdc WHERE op <> 'D'
    ) GROUP BY 1
) USING (cod_cliente)
"""


def gold_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily insert, update, delete, distinct key and replay counts per source table."""
    return _published(gold.operations(feeds(spark, data_dir)), "gold-operations")


GOLD_OPERATIONS_SQL = f"""
SELECT source_table, change_ts::DATE AS change_date,
       count(DISTINCT change_id) FILTER (op = 'I') AS num_inserts,
       count(DISTINCT change_id) FILTER (op = 'U') AS num_updates,
       count(DISTINCT change_id) FILTER (op = 'D') AS num_deletes,
       count(DISTINCT primary_key) AS keys_touched,
       count(*) - count(DISTINCT change_id) AS num_replays
FROM {ALL_CHANGE_FEEDS} GROUP BY 1, 2
"""


def _count_operations_incrementally(
    spark: SparkSession, data_dir: str
) -> DailyOperations:
    root = unique_work_dir(spark, "operations")
    change_feeds = feeds(spark, data_dir)
    logs = {table: ChangeLog(spark, f"{root}/bronze", table) for table in change_feeds}
    daily_operations = DailyOperations(spark, f"{root}/gold")
    batch_groups = zip_longest(
        *(
            split_capture_batches(feed, LANDING_BATCHES)
            for feed in change_feeds.values()
        )
    )
    for batch_id, batches in enumerate(batch_groups):
        for log, batch in zip(logs.values(), batches):
            if batch is not None:
                log.append(batch, batch_id)
        daily_operations.update(list(logs.values()))
    return daily_operations


def operations_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`gold_operations` incrementally from the new files of both change logs."""
    return _count_operations_incrementally(spark, data_dir).read()


def gold_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct changed keys over a trailing 7-day window, per table and day with changes."""
    return _count_operations_incrementally(spark, data_dir).rolling_keys(days=7)


WEEKLY_ACTIVITY_SQL = f"""
WITH touched AS (SELECT source_table, change_ts::DATE AS day, primary_key FROM {ALL_CHANGE_FEEDS})
SELECT source_table, change_date, count(DISTINCT primary_key) AS keys_touched
FROM (SELECT DISTINCT source_table, day AS change_date FROM touched)
JOIN touched USING (source_table) WHERE day BETWEEN change_date - 6 AND change_date GROUP BY 1, 2
"""


def gold_customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-deleted customer with arrays of their valid phone numbers and emails."""
    customers = current_state(
        full_load(spark, data_dir), load_customer_changes(spark, data_dir)
    )
    return gold.customer_contacts(
        customers, live_contacts(load_contact_changes(spark, data_dir))
    )


GOLD_CUSTOMER_CONTACTS_SQL = f"""
SELECT cod_cliente, coalesce(contacts, 0) AS num_contacts,
       list_sort(list_distinct(list_filter(
           list_append(more_phones, telefone_cliente), lambda p: {is_valid_phone('p')}))) AS phones,
       list_sort(list_distinct(list_transform(
           list_filter(list_append(more_emails, ds_email), lambda email: contains(email, '@')),
           lambda email: lower(trim(email, ' '))))) AS emails
FROM {CURRENT_STATE}
LEFT JOIN (
    SELECT cod_cliente, count(*) AS contacts,
           list(ds_contato) FILTER (tp_contato = 'TELEFONE') AS more_phones,
           list(ds_contato) FILTER (tp_contato = 'EMAIL') AS more_emails
    FROM {last_change('contact_cdc', 'cod_contato')} WHERE op <> 'D' GROUP BY 1
) USING (cod_cliente)
"""


def gold_contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid phone number or email of each non-deleted customer."""
    customers = current_state(
        full_load(spark, data_dir), load_customer_changes(spark, data_dir)
    )
    return gold.build_contact_directory(
        customers, load_contact_changes(spark, data_dir)
    )


GOLD_CONTACT_DIRECTORY_SQL = f"""
WITH live AS (SELECT * FROM {CURRENT_STATE}),
entries AS (
    SELECT cod_cliente, true AS is_own, 'TELEFONE' AS tp_contato, telefone_cliente AS written
    FROM live
    UNION ALL SELECT cod_cliente, true, 'EMAIL', ds_email FROM live
    UNION ALL SELECT cod_cliente, false, tp_contato, ds_contato
    FROM {last_change('contact_cdc', 'cod_contato')}
    WHERE op <> 'D' AND cod_cliente IN (SELECT cod_cliente FROM live)
)
SELECT cod_cliente, tp_contato,
       if(tp_contato = 'EMAIL', lower(trim(written, ' ')), written) AS ds_contato,
       bool_or(is_own) AS is_principal, count(*) FILTER (NOT is_own) AS num_contacts
FROM entries
WHERE (tp_contato = 'TELEFONE' AND {is_valid_phone('written')})
   OR (tp_contato = 'EMAIL' AND contains(written, '@'))
GROUP BY 1, 2, 3
"""


def gold_daily_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-deleted customers per region at the end of each day in June 2025."""
    source_dfs = full_load(spark, data_dir), load_customer_changes(spark, data_dir)
    return gold.daily_customer_base(
        *source_dfs, cities(spark, data_dir), *JUNE_DATE_RANGE
    )


GOLD_DAILY_CUSTOMER_BASE_SQL = f"""
WITH log AS (
    SELECT * FROM customer_cdc UNION ALL BY NAME SELECT *, 'I' AS op FROM customer_full_load
),
states AS (
    SELECT * FROM (SELECT DATE '2025-06-01' + range::INT AS state_date FROM range(30))
    JOIN log ON coalesce(change_ts::DATE, DATE '2025-06-01') <= state_date
    QUALIFY row_number() OVER (
        PARTITION BY state_date, cod_cliente ORDER BY change_ts DESC NULLS LAST, change_id DESC) = 1
)
SELECT state_date, nm_regiao, count(*) AS num_clientes,
       count(*) FILTER ({is_valid_phone('telefone_cliente')}) AS num_com_contato
FROM {join_region('states')} WHERE op <> 'D' GROUP BY 1, 2
"""


def gold_best_known_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest valid value per column, falling back to earlier versions."""
    return gold.build_best_known_records(versions(spark, data_dir), RUN_DATE)


def _latest_usable_sql(column: str, condition: str) -> str:
    return f"first({column} ORDER BY dt_atualizacao DESC NULLS LAST, seq DESC) FILTER ({condition})"


_HAS_ADDRESS = "nm_cidade_cliente IS NOT NULL AND nm_rua_cliente IS NOT NULL"

GOLD_BEST_KNOWN_RECORD_SQL = f"""
SELECT cod_cliente, upper({_latest_usable_sql('nm_cliente', 'nm_cliente IS NOT NULL')}) AS nm_cliente,
       {_latest_usable_sql('nm_pais_cliente', _HAS_ADDRESS)} AS nm_pais_cliente,
       {_latest_usable_sql('nm_cidade_cliente', _HAS_ADDRESS)} AS nm_cidade_cliente,
       {_latest_usable_sql('nm_rua_cliente', _HAS_ADDRESS)} AS nm_rua_cliente,
       {_latest_usable_sql('num_casa_cliente', _HAS_ADDRESS)} AS num_casa_cliente,
       {_latest_usable_sql('telefone_cliente', is_valid_phone('telefone_cliente'))} AS num_telefone_cliente,
       {_latest_usable_sql('dt_nascimento_cliente', "dt_nascimento_cliente <= DATE '2025-07-01'")}
           AS dt_nascimento_cliente,
       {_latest_usable_sql('tp_pessoa', "tp_pessoa IN ('PF', 'PJ')")} AS tp_pessoa,
       {_latest_usable_sql('vl_renda', 'vl_renda IS NOT NULL')} AS vl_renda
FROM customer_versions WHERE cod_cliente IS NOT NULL GROUP BY 1
"""


def gold_master_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate registrations into one master record per customer."""
    return gold.build_master_records(full_load(spark, data_dir), RUN_DATE)
