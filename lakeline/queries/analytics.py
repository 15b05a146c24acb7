"""Queries for customer analytics and version history."""

from pyspark.sql import DataFrame, SparkSession

from lakeline.plans import analytics, history
from lakeline.queries.inputs import RUN_DATE, cities, versions
from lakeline.queries.sql import (
    AGE,
    FINITE_INCOME,
    LATEST_VERSIONS,
    listed,
    join_region,
    newest,
)
from lakeline.schema import ATTRIBUTES

UPDATE_COUNTS = """(
    SELECT cod_cliente, count(*) AS num_atualizacoes FROM customer_versions GROUP BY 1
)"""
KEYED_DATED_VERSIONS = """(
    SELECT * FROM customer_versions WHERE cod_cliente IS NOT NULL AND dt_atualizacao IS NOT NULL
)"""


def most_updated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers with the most versions."""
    return analytics.most_updated(versions(spark, data_dir))


MOST_UPDATED_CUSTOMERS_SQL = f"""
SELECT * FROM {UPDATE_COUNTS} ORDER BY num_atualizacoes DESC, cod_cliente NULLS LAST LIMIT 5
"""


def average_customer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean customer age from each customer's latest version."""
    return analytics.average_age(versions(spark, data_dir), RUN_DATE)


AVERAGE_CUSTOMER_AGE_SQL = f"SELECT avg({AGE}) AS idade_media FROM {LATEST_VERSIONS}"


def update_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by their number of versions."""
    return analytics.update_count_distribution(versions(spark, data_dir))


UPDATE_COUNT_DISTRIBUTION_SQL = f"""
SELECT num_atualizacoes, count(*) AS num_clientes,
       sum(num_atualizacoes * count(*)) OVER (ORDER BY num_atualizacoes)
           / (SELECT count(*) FROM customer_versions) AS cumulative_row_share
FROM {UPDATE_COUNTS} GROUP BY 1
"""


def most_updated_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most updated customers per region, for the regional operations teams."""
    return analytics.most_updated_by_region(
        versions(spark, data_dir), cities(spark, data_dir)
    )


MOST_UPDATED_BY_REGION_SQL = f"""
SELECT nm_regiao,
       row_number() OVER (
           PARTITION BY nm_regiao ORDER BY num_atualizacoes DESC, l.cod_cliente NULLS LAST
       )::INT AS position,
       l.cod_cliente, upper(nm_cliente) AS nm_cliente, num_atualizacoes
FROM {join_region(LATEST_VERSIONS)} l JOIN {UPDATE_COUNTS} u ON l.cod_cliente IS NOT DISTINCT FROM u.cod_cliente
QUALIFY position <= 5
"""


def age_bands_by_person_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current customers by ten-year age band and person type, with mean and median income."""
    return analytics.age_bands(versions(spark, data_dir), RUN_DATE)


AGE_BANDS_BY_PERSON_TYPE_SQL = f"""
SELECT floor({AGE} / 10)::BIGINT * 10 AS age_band, tp_pessoa, count(*) AS num_clientes,
       avg({FINITE_INCOME}) AS renda_media, median({FINITE_INCOME}) AS renda_mediana
FROM {LATEST_VERSIONS} GROUP BY 1, 2
"""


def field_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count value changes per column between consecutive versions, including to and from null."""
    return history.field_change_counts(versions(spark, data_dir))


FIELD_CHANGE_COUNTS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY cod_cliente ORDER BY dt_atualizacao NULLS FIRST, seq) AS n
    FROM (SELECT DISTINCT * FROM customer_versions WHERE cod_cliente IS NOT NULL)
)
""" + "UNION ALL".join(
    f"""
SELECT '{column}' AS column_name, count(*) AS num_changes,
       count(*) FILTER (a.{column} IS NULL) AS num_filled,
       count(*) FILTER (b.{column} IS NULL) AS num_cleared,
       count(DISTINCT a.cod_cliente) AS num_customers
FROM numbered a JOIN numbered b ON a.cod_cliente = b.cod_cliente AND b.n = a.n + 1
WHERE a.{column} IS DISTINCT FROM b.{column}
""" for column in ATTRIBUTES
)


def version_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the version history to SCD Type 2 validity periods for point-in-time joins."""
    return history.validity_periods(versions(spark, data_dir))


VERSION_VALIDITY_PERIODS_SQL = f"""
SELECT cod_cliente, dt_atualizacao AS valid_from,
       lead(dt_atualizacao) OVER (PARTITION BY cod_cliente ORDER BY dt_atualizacao) AS valid_to,
       seq, {listed(ATTRIBUTES)}
FROM (
    SELECT * FROM {newest(KEYED_DATED_VERSIONS, 'cod_cliente, dt_atualizacao')}
    WINDOW days AS (PARTITION BY cod_cliente ORDER BY dt_atualizacao)
    QUALIFY row_number() OVER days = 1
         OR {' OR '.join(f'lag({column}) OVER days IS DISTINCT FROM {column}' for column in ATTRIBUTES)}
)
"""


def monthly_update_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize versions, active and new customers, and mean days between updates by month."""
    return history.monthly_activity(versions(spark, data_dir))


MONTHLY_UPDATE_ACTIVITY_SQL = f"""
WITH days AS (
    SELECT cod_cliente, dt_atualizacao, count(*) AS versions,
           dt_atualizacao
               - lag(dt_atualizacao) OVER (PARTITION BY cod_cliente ORDER BY dt_atualizacao) AS gap
    FROM {KEYED_DATED_VERSIONS} GROUP BY 1, 2
)
SELECT date_trunc('month', dt_atualizacao)::DATE AS update_month,
       sum(versions)::BIGINT AS num_versions, count(DISTINCT cod_cliente) AS active_customers,
       count(*) FILTER (gap IS NULL) AS new_customers,
       sum(new_customers) OVER (ORDER BY update_month)::BIGINT AS total_customers,
       avg(gap) AS mean_gap_days
FROM days GROUP BY 1
"""


def region_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves between regions, which reassign them to another regional team."""
    return history.region_moves(versions(spark, data_dir), cities(spark, data_dir))


REGION_MOVES_SQL = f"""
SELECT from_region, to_region, count(*) AS num_moves, count(DISTINCT cod_cliente) AS num_customers
FROM (
    SELECT cod_cliente, nm_regiao AS to_region,
           lag(nm_regiao) OVER (PARTITION BY cod_cliente ORDER BY dt_atualizacao, seq)
               AS from_region
    FROM {join_region(KEYED_DATED_VERSIONS)} WHERE nm_regiao IS NOT NULL
)
WHERE from_region <> to_region GROUP BY 1, 2
"""
