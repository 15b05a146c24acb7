"""Data quality queries: rule results, metrics, quarantine and profiling."""

from pyspark.sql import DataFrame, SparkSession

from lakeline.jobs.etl import layer_table
from lakeline.jobs.quality import quarantine_customers, run_quality
from lakeline.plans import history, profiling, quality
from lakeline.plans.layers import rename_phone
from lakeline.queries.inputs import (
    FULL_LOAD_DATE,
    RUN_DATE,
    RUN_TIME,
    cities,
    full_load,
    silver,
    versions,
)
from lakeline.queries.sql import (
    BRONZE,
    CLEAN_PHONE,
    LATEST_VERSIONS,
    METRICS,
    SILVER,
    differing_columns,
    is_valid_phone,
    with_quality_results,
    lake_columns,
    listed,
    join_region,
    newest,
    rule_conditions,
)
from lakeline.schema import ATTRIBUTES, CUSTOMER, DELIVERY_DATE, KEY
from lakeline.session import unique_work_dir
from lakeline.sources.versioned import VersionedTable

SAMPLE_SIZE = 50
SAMPLE_SEED = 20250701

RULES = list(rule_conditions())
DIMENSIONS = 3 * ["completeness"] + 3 * ["validity"] + ["consistency", "timeliness"]


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table, compute its quality metrics and publish them as a single row."""
    root = unique_work_dir(spark, "quality")
    silver_table = layer_table(spark, f"{root}/silver")
    silver_table.replace_partitions(silver(spark, data_dir))
    return run_quality(
        silver_table, VersionedTable(spark, f"{root}/gold/quality"), RUN_TIME
    )


QUALITY_JOB_SQL = f"""
SELECT {METRICS}, TIMESTAMP '2025-07-01' AS dt_referencia FROM {with_quality_results(SILVER)}
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver customer with the eight rule results, a score and a pass/fail flag."""
    return quality.quality_report(
        silver(spark, data_dir).drop("seq", DELIVERY_DATE), RUN_DATE
    )


QUALITY_REPORT_SQL = f"SELECT * EXCLUDE (seq) FROM {with_quality_results(SILVER)}"


def quality_metrics_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bronze and silver quality metrics to show which issues cleaning fixes or masks."""
    return quality.metrics_by_layer(versions(spark, data_dir), RUN_DATE)


QUALITY_METRICS_BY_LAYER_SQL = f"""
SELECT 'bronze' AS layer, {METRICS} FROM {with_quality_results(BRONZE)} HAVING count(*) > 0
UNION ALL
SELECT 'silver', {METRICS} FROM {with_quality_results(SILVER)} HAVING count(*) > 0
"""


def quality_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures per rule on the raw history, and rows that fail only that rule."""
    return quality.rule_summary(rename_phone(versions(spark, data_dir)), RUN_DATE)


QUALITY_RULE_SUMMARY_SQL = f"WITH report AS {with_quality_results(BRONZE)}" + "UNION ALL".join(
    f"""
SELECT '{rule}' AS rule_name, '{dimension}' AS dimension, count(*) FILTER ({rule}) AS num_passed,
       count(*) FILTER (NOT {rule}) AS num_failed, count(*) FILTER ({rule} IS NULL) AS num_unknown,
       count(*) FILTER ({rule} IS NOT TRUE AND {' AND '.join(r for r in RULES if r != rule)})
           AS num_only_problem
FROM report
""" for rule, dimension in zip(RULES, DIMENSIONS)
)


def quality_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver quality metrics by region and state to show where records need cleanup."""
    return quality.metrics_by_state(
        silver(spark, data_dir), cities(spark, data_dir), RUN_DATE
    )


QUALITY_BY_REGION_SQL = f"""
SELECT nm_regiao, nm_estado, total_registros, registros_validos, avg_quality_score, pct_com_contato
FROM (SELECT nm_regiao, nm_estado, {METRICS} FROM {join_region(with_quality_results(SILVER))} GROUP BY 1, 2)
"""


def quality_trend_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track silver quality metrics across processing dates."""
    return quality.trend_by_delivery(versions(spark, data_dir))


QUALITY_TREND_BY_DELIVERY_SQL = f"""
WITH known AS (
    SELECT * FROM (SELECT DISTINCT dt_arquivo AS day FROM customer_versions)
    JOIN customer_versions ON dt_arquivo <= day
),
snapshots AS (SELECT day, {lake_columns(CLEAN_PHONE)} FROM {newest('known', 'day, cod_cliente')})
SELECT strftime(day, '%Y%m%d') AS anomesdia, total_registros, registros_validos,
       registros_validos / total_registros AS pct_validos,
       pct_validos - lag(pct_validos) OVER (ORDER BY day) AS pct_validos_change, avg_quality_score
FROM (SELECT day, {METRICS} FROM {with_quality_results('snapshots', 'day')} GROUP BY day)
"""


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split silver into trusted and quarantined rows, and return the latter's failed rules."""
    root = unique_work_dir(spark, "quarantine")
    trusted, quarantine = (
        VersionedTable(spark, f"{root}/{name}") for name in ("trusted", "quarantine")
    )
    quarantine_customers(silver(spark, data_dir), RUN_DATE, trusted, quarantine)
    return quarantine.read().select(KEY, "seq", "failed_rules")


QUALITY_QUARANTINE_SQL = f"""
SELECT cod_cliente, seq,
       list_filter([{listed(f"CASE WHEN {rule} IS NOT TRUE THEN '{rule}' END" for rule in RULES)}],
                   lambda name: name IS NOT NULL) AS failed_rules
FROM {with_quality_results(SILVER)} WHERE is_good_record IS NOT TRUE
"""


def quality_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose latest version fails a rule that their previous version passed."""
    return quality.find_regressions(rename_phone(versions(spark, data_dir)), RUN_DATE)


QUALITY_REGRESSIONS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY cod_cliente ORDER BY dt_atualizacao DESC NULLS LAST, seq DESC) AS n
    FROM (SELECT DISTINCT * FROM {with_quality_results(BRONZE)})
)
""" + "UNION ALL".join(
    f"""
SELECT a.cod_cliente, '{rule}' AS rule_name, a.seq, b.seq AS previous_seq
FROM ranked a JOIN ranked b ON a.cod_cliente = b.cod_cliente AND a.n = 1 AND b.n = 2
WHERE b.{rule} AND a.{rule} IS NOT TRUE
""" for rule in RULES
)


def quality_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 50 silver customers per quality score for manual review by data stewards."""
    return quality.sample_by_score(
        silver(spark, data_dir), RUN_DATE, SAMPLE_SIZE, SAMPLE_SEED
    )


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with duplicate or conflicting versions."""
    return profiling.find_version_conflicts(versions(spark, data_dir))


VERSION_CONFLICTS_SQL = f"""
WITH contents AS (SELECT DISTINCT {listed(CUSTOMER.names)} FROM customer_versions),
dates AS (
    SELECT cod_cliente, count(*) AS contents, row_number() OVER (
        PARTITION BY cod_cliente ORDER BY dt_atualizacao DESC NULLS LAST) = 1 AS is_latest
    FROM contents GROUP BY cod_cliente, dt_atualizacao
)
SELECT cod_cliente, (all_rows - sum(contents))::BIGINT AS repeated_rows,
       count(*) FILTER (contents > 1) AS conflicting_dates,
       bool_or(is_latest AND contents > 1) AS latest_is_ambiguous, birth_dates
FROM dates JOIN (
    SELECT cod_cliente, count(*) AS all_rows, count(DISTINCT dt_nascimento_cliente) AS birth_dates
    FROM customer_versions GROUP BY 1
) USING (cod_cliente)
GROUP BY cod_cliente, all_rows, birth_dates
HAVING repeated_rows > 0 OR conflicting_dates > 0 OR birth_dates > 1
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness, cardinality and range for each customer column in the raw history."""
    return profiling.profile_columns(versions(spark, data_dir).select(CUSTOMER.names))


def _profile_sql(column: str, type_name: str) -> str:
    is_text = type_name == "string"
    is_date = type_name == "date"
    numeric_expr = (
        "NULL"
        if is_text or is_date
        else f"CASE WHEN isfinite({column}::DOUBLE) THEN {column} END"
    )
    return f"""
SELECT '{column}' AS column_name, count(*) - count({column}) AS num_nulls,
       count(DISTINCT {column}) AS num_distinct,
       {f"count(*) FILTER (trim({column}, ' ') = '')" if is_text else 'NULL'}::BIGINT AS num_blank,
       max({f'length({column})' if is_text else 'NULL'})::INT AS max_length,
       min({numeric_expr})::DOUBLE AS min_number, max({numeric_expr})::DOUBLE AS max_number,
       min({column if is_date else 'NULL'})::DATE AS min_date,
       max({column if is_date else 'NULL'})::DATE AS max_date
FROM customer_versions
"""


COLUMN_PROFILE_SQL = "UNION ALL".join(
    _profile_sql(f.name, f.dataType.typeName()) for f in CUSTOMER
)


def rejected_phone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and affected customers for each phone format that silver rejects."""
    return profiling.rejected_phone_formats(versions(spark, data_dir))


REJECTED_PHONE_SHAPES_SQL = f"""
SELECT regexp_replace(telefone_cliente, '[0-9]', 'N', 'g') AS shape, count(*) AS num_rows,
       count(*) / sum(count(*)) OVER () AS row_share,
       count(DISTINCT seq) FILTER (seq IN (SELECT seq FROM {LATEST_VERSIONS})) AS num_customers_lost
FROM customer_versions WHERE NOT {is_valid_phone('telefone_cliente')} GROUP BY 1
"""


def export_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file exports with the database full load and return mismatched customers."""
    exports = versions(spark, data_dir)
    return profiling.reconcile(exports, full_load(spark, data_dir), FULL_LOAD_DATE)


EXPORT_SOURCE_RECONCILIATION_SQL = f"""
WITH exported AS (
    SELECT * FROM customer_versions
    WHERE cod_cliente IS NOT NULL AND (dt_atualizacao >= DATE '2025-06-01') IS NOT TRUE
)
SELECT coalesce(e.cod_cliente, s.cod_cliente) AS cod_cliente,
       CASE WHEN e.cod_cliente IS NULL THEN 'only_source'
            WHEN s.cod_cliente IS NULL THEN 'only_export' ELSE 'different' END AS status,
       CASE WHEN status = 'different' THEN {differing_columns('e', 's', ATTRIBUTES)} ELSE [] END
           AS differing_columns
FROM {newest('exported')} e FULL JOIN customer_full_load s ON e.cod_cliente = s.cod_cliente
WHERE status <> 'different' OR len(differing_columns) > 0
"""


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of each delivery's versions, which the timeliness rule ignores."""
    return history.delivery_timeliness(versions(spark, data_dir))


DELIVERY_TIMELINESS_SQL = """
WITH newest AS (
    SELECT cod_cliente AS customer, dt_arquivo AS delivery, max(dt_atualizacao) AS newest_date
    FROM customer_versions GROUP BY 1, 2
),
delayed AS (
    SELECT *, dt_arquivo - dt_atualizacao AS delay, EXISTS (
        SELECT 1 FROM newest WHERE customer IS NOT DISTINCT FROM cod_cliente
           AND delivery < dt_arquivo AND newest_date > dt_atualizacao) AS is_outdated
    FROM customer_versions
)
SELECT dt_arquivo, count(*) AS num_versions, count(*) - count(delay) AS num_undated,
       count(*) FILTER (delay < 0) AS num_future, count(*) FILTER (is_outdated) AS num_outdated,
       quantile_cont(delay, 0.5) AS median_delay_days, quantile_cont(delay, 0.95) AS p95_delay_days
FROM delayed GROUP BY 1
"""
