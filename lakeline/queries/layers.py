"""Queries that load, write and read back the bronze and silver layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.jobs import deliveries
from lakeline.jobs.audit_history import AuditHistory
from lakeline.jobs.etl import Layers, layer_table
from lakeline.jobs.quality import quarantine_lines
from lakeline.plans.analytics import most_updated
from lakeline.plans.history import filter_keyed
from lakeline.plans.layers import delivery_dates
from lakeline.queries.inputs import silver, unique_table_name, versions
from lakeline.queries.sql import (
    CLEAN_PHONE,
    CSV_RECORDS,
    SILVER,
    is_valid_phone,
    lake_columns,
    newest,
)
from lakeline.schema import CUSTOMER, CUSTOMER_VERSION, KEY, PROCESSING_DATE
from lakeline.session import unique_work_dir
from lakeline.sources.registry import load
from lakeline.sources.versioned import VersionedTable

REPROCESSED_DATE = date(2025, 6, 1)
SNAPSHOT_DAY = date(2025, 3, 15)
EXTRACTED_PERIOD = (date(2025, 1, 15), date(2025, 3, 14))
AUDITED_RANK, AUDITED_MONTH = 5, (2025, 3)


def _with_seq_last(df: DataFrame) -> DataFrame:
    return df.select(*df.columns[1 : len(CUSTOMER) + 1], PROCESSING_DATE, "seq")


def silver_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest version, normalized and with malformed phones set to null."""
    return _with_seq_last(silver(spark, data_dir))


SILVER_LATEST_VERSIONS_SQL = f"SELECT * FROM {SILVER}"


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the malformed CSV lines that a permissive read would corrupt."""
    root = unique_work_dir(spark, "csv-quarantine")
    accepted, rejected = (
        VersionedTable(spark, f"{root}/{name}") for name in ("accepted", "rejected")
    )
    quarantine_lines(load(spark, data_dir, "customer_csv_lines"), accepted, rejected)
    return rejected.read()


CSV_QUARANTINE_SQL = f"""
SELECT file_id, line_no, line,
       CASE WHEN len(fields) <> 11 THEN 'field_count'
            WHEN cod_cliente IS NULL THEN 'bad_key'
            WHEN fields[6] IS NOT NULL AND num_casa_cliente IS NULL
              OR fields[8] IS NOT NULL AND dt_nascimento_cliente IS NULL
              OR fields[9] IS NOT NULL AND dt_atualizacao IS NULL
              OR fields[11] IS NOT NULL AND vl_renda IS NULL THEN 'bad_value' END AS reason
FROM {CSV_RECORDS} WHERE reason IS NOT NULL
"""


def delivery_append_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the earlier deliveries, then the latest, and count the rows in the catalog tables."""
    versions_df = versions(spark, data_dir)
    root = unique_work_dir(spark, "deliveries")
    prefix = unique_table_name("deliveries")
    layers = Layers.create(spark, root, prefix, CUSTOMER_VERSION)
    dates = delivery_dates(versions_df)
    deliveries.append_deliveries(versions_df, dates[:-1], layers)
    deliveries.append_deliveries(versions_df, dates[-1:], layers)
    return deliveries.summarize_loads(layers)


DELIVERY_APPEND_LOADS_SQL = f"""
SELECT strftime(dt_arquivo, '%Y%m%d') AS anomesdia, bronze_rows, silver_rows, silver_phones
FROM (SELECT dt_arquivo, count(*) AS bronze_rows FROM customer_versions GROUP BY ALL)
JOIN (
    SELECT dt_arquivo, count(*) AS silver_rows,
           count(*) FILTER ({is_valid_phone('telefone_cliente')}) AS silver_phones
    FROM {newest('customer_versions', 'cod_cliente, dt_arquivo')} GROUP BY ALL
) USING (dt_arquivo)
"""


def reprocess_one_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze partitioned by delivery, deduplicate one date, and count rows per partition."""
    versions_df = versions(spark, data_dir)
    bronze = layer_table(
        spark, unique_work_dir(spark, "bronze"), source=CUSTOMER_VERSION
    )
    bronze.append(deliveries.build_bronze_by_delivery(versions_df))
    deliveries.reprocess_delivery(versions_df, REPROCESSED_DATE, bronze)
    return deliveries.summarize_partitions(bronze)


REPROCESS_ONE_DATE_SQL = """
SELECT strftime(dt_arquivo, '%Y%m%d') AS anomesdia,
       CASE WHEN anomesdia = '20250601' THEN count(DISTINCT seq) ELSE count(*) END AS num_rows,
       count(DISTINCT seq) AS num_records, count(DISTINCT cod_cliente) AS num_customers
FROM customer_versions GROUP BY 1
"""


def silver_snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one snapshot per delivery, then read the customers as of 15 March 2025."""
    snapshots = layer_table(
        spark, unique_work_dir(spark, "snapshots"), source=CUSTOMER_VERSION
    )
    deliveries.backfill_snapshots(versions(spark, data_dir), snapshots)
    return _with_seq_last(snapshots.read_as_of(SNAPSHOT_DAY))


SILVER_SNAPSHOT_READ_SQL = f"""
WITH known AS (SELECT * FROM customer_versions WHERE dt_arquivo <= DATE '2025-03-15')
SELECT {lake_columns(CLEAN_PHONE)},
       (SELECT strftime(max(dt_arquivo), '%Y%m%d') FROM known) AS anomesdia, seq
FROM {newest('known')}
"""


def silver_upsert_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into one silver table in order and return merge metrics per delivery."""
    table = deliveries.UpsertedSilver(spark, unique_work_dir(spark, "silver"))
    return table.backfill(versions(spark, data_dir))


SILVER_UPSERT_DELIVERIES_SQL = f"""
WITH days AS (SELECT DISTINCT dt_arquivo AS day FROM customer_versions),
so_far AS (
    SELECT *, min(dt_arquivo) OVER customer AS first_day, max(dt_arquivo) OVER customer AS last_day
    FROM days JOIN customer_versions ON dt_arquivo <= day
    WINDOW customer AS (PARTITION BY day, cod_cliente)
)
SELECT day AS dt_arquivo, count(*) FILTER (first_day = day) AS inserted,
       count(*) FILTER (first_day < day AND stored.dt_arquivo = day) AS updated,
       count(*) FILTER (last_day = day AND stored.dt_arquivo < day) AS ignored,
       count(*) AS silver_rows
FROM {newest('so_far', 'day, cod_cliente')} stored GROUP BY day
"""


def history_by_update_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by update month, then read a two-month date range."""
    history = deliveries.HistoryByMonth(spark, unique_work_dir(spark, "history"))
    history.store(versions(spark, data_dir))
    return history.between(*EXTRACTED_PERIOD)


HISTORY_BY_UPDATE_DATE_SQL = """
SELECT *, strftime(dt_atualizacao, '%Y%m') AS update_month FROM customer_versions
WHERE dt_atualizacao BETWEEN DATE '2025-01-15' AND DATE '2025-03-14'
"""


def history_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history once, then look up the fifth most updated customer and a single month."""
    history = AuditHistory(spark, unique_work_dir(spark, "audit-history"))
    history.store(versions(spark, data_dir))
    top_customers = most_updated(
        filter_keyed(history.table.read()), AUDITED_RANK
    ).collect()
    customer_df = history.of_customer(top_customers[-1][KEY] if top_customers else None)
    month_df = history.of_month(*AUDITED_MONTH)
    return customer_df.select(F.lit("customer").alias("lookup"), "*").unionByName(
        month_df.select(F.lit("month").alias("lookup"), "*")
    )


HISTORY_LOOKUPS_SQL = """
WITH busiest AS (
    SELECT cod_cliente, count(*) AS n FROM customer_versions WHERE cod_cliente IS NOT NULL
    GROUP BY 1 ORDER BY n DESC, cod_cliente LIMIT 5
)
SELECT 'customer' AS lookup, * FROM customer_versions
WHERE cod_cliente = (SELECT cod_cliente FROM busiest ORDER BY n, cod_cliente DESC LIMIT 1)
UNION ALL
SELECT 'month', * FROM customer_versions
WHERE dt_atualizacao BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
"""
