"""Queries that run individual steps of the ETL, analytics and data quality jobs in isolation.

Use them to debug a metric by inspecting the effect of one step or rule on the customer history.
Rules are evaluated against bronze, which still contains malformed phone numbers.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeline.operators.rules import SCORE_COLUMN, VERDICT_COLUMN
from lakeline.plans import analytics, layers, quality
from lakeline.queries.inputs import RUN_DATE, RUN_TIME, versions
from lakeline.queries.sql import (
    AGE,
    BRONZE,
    CLEAN_PHONE,
    LATEST_VERSIONS,
    METRICS,
    with_quality_results,
)
from lakeline.schema import BIRTH_DATE, DELIVERY_DATE, KEY, NAME, PHONE, PROCESSING_DATE


def upper_cased_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's customer name, uppercased as in bronze."""
    return layers.upper_case_name(versions(spark, data_dir)).select("seq", KEY, NAME)


UPPER_CASED_NAMES_SQL = f"SELECT seq, cod_cliente, nm_cliente FROM {BRONZE}"


def renamed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer history with the phone column renamed to match the lake schema."""
    return layers.rename_phone(versions(spark, data_dir))


RENAMED_HISTORY_SQL = (
    f"SELECT * RENAME (telefone_cliente AS {PHONE}) FROM customer_versions"
)


def stamped_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processing date partition assigned to each version on the run date."""
    dated_df = layers.with_processing_date(versions(spark, data_dir), RUN_DATE)
    return dated_df.select("seq", KEY, PROCESSING_DATE)


STAMPED_HISTORY_SQL = f"SELECT seq, cod_cliente, anomesdia FROM {BRONZE}"


def bronze_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the typed customer history into bronze rows."""
    return layers.to_bronze(
        versions(spark, data_dir).drop("seq", DELIVERY_DATE), RUN_DATE
    )


BRONZE_HISTORY_SQL = f"SELECT * EXCLUDE (seq) FROM {BRONZE}"


def kept_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's phone number, with malformed values set to null as in silver."""
    return layers.nullify_malformed_phone(renamed_history(spark, data_dir)).select(
        "seq", KEY, PHONE
    )


KEPT_PHONES_SQL = (
    f"SELECT seq, cod_cliente, {CLEAN_PHONE} AS {PHONE} FROM customer_versions"
)


def winning_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each customer, as selected for silver but untransformed."""
    return layers.latest_versions(versions(spark, data_dir))


WINNING_VERSIONS_SQL = f"SELECT * FROM {LATEST_VERSIONS}"


def updates_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update counts used to rank the most frequently updated customers."""
    return analytics.count_updates(versions(spark, data_dir))


UPDATES_PER_CUSTOMER_SQL = """
SELECT cod_cliente, count(*) AS num_atualizacoes FROM customer_versions GROUP BY 1
"""


def customers_with_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers included in the mean age: those with a non-null birth date."""
    return analytics.filter_known_birth_date(winning_versions(spark, data_dir)).select(
        KEY, BIRTH_DATE
    )


CUSTOMERS_WITH_BIRTH_DATE_SQL = f"""
SELECT cod_cliente, dt_nascimento_cliente FROM {LATEST_VERSIONS} WHERE dt_nascimento_cliente IS NOT NULL
"""


def customer_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer ages used to compute the mean age."""
    return analytics.with_age(customers_with_birth_date(spark, data_dir), RUN_DATE)


CUSTOMER_AGES_SQL = (
    f"SELECT *, {AGE} AS idade_cliente FROM ({CUSTOMERS_WITH_BIRTH_DATE_SQL})"
)


def _quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(renamed_history(spark, data_dir), RUN_DATE)


def _result_sql(column: str) -> str:
    return f"SELECT seq, cod_cliente, {column} FROM {with_quality_results(BRONZE)}"


def name_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag versions that have a name."""
    return _quality_report(spark, data_dir).select("seq", KEY, "is_nome_preenchido")


NAME_PRESENCE_SQL = _result_sql("is_nome_preenchido")


def address_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag versions that have both a city and a street."""
    return _quality_report(spark, data_dir).select("seq", KEY, "is_endereco_minimo")


ADDRESS_PRESENCE_SQL = _result_sql("is_endereco_minimo")


def phone_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag versions that have a phone number, regardless of format."""
    return _quality_report(spark, data_dir).select("seq", KEY, "has_contato")


PHONE_PRESENCE_SQL = _result_sql("has_contato")


def phone_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag versions whose phone number is well-formed or null."""
    return _quality_report(spark, data_dir).select("seq", KEY, "is_telefone_valido")


PHONE_VALIDITY_SQL = _result_sql("is_telefone_valido")


def birth_date_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag versions whose birth date is null or not in the future."""
    return _quality_report(spark, data_dir).select(
        "seq", KEY, "is_dt_nascimento_valida"
    )


BIRTH_DATE_VALIDITY_SQL = _result_sql("is_dt_nascimento_valida")


def person_type_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag versions whose person type is exactly PF or PJ. A null type yields a null flag."""
    return _quality_report(spark, data_dir).select("seq", KEY, "is_tp_pessoa_valido")


PERSON_TYPE_VALIDITY_SQL = _result_sql("is_tp_pessoa_valido")


def birth_date_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each version against the rule that individuals must have a birth date."""
    return _quality_report(spark, data_dir).select("seq", KEY, "is_consistente")


BIRTH_DATE_CONSISTENCY_SQL = _result_sql("is_consistente")


def version_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag versions whose update date is non-null and not in the future."""
    return _quality_report(spark, data_dir).select("seq", KEY, "is_atual")


VERSION_TIMELINESS_SQL = _result_sql("is_atual")


def version_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's quality score, the number of rules it passes."""
    return _quality_report(spark, data_dir).select("seq", KEY, SCORE_COLUMN)


VERSION_SCORES_SQL = _result_sql(SCORE_COLUMN)


def version_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag versions that pass all quality rules."""
    return _quality_report(spark, data_dir).select("seq", KEY, VERDICT_COLUMN)


VERSION_VERDICTS_SQL = _result_sql(VERDICT_COLUMN)


def bronze_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality job's metrics row on bronze instead of silver."""
    return quality.with_run_time(
        quality.quality_metrics(_quality_report(spark, data_dir)), RUN_TIME
    )


BRONZE_METRICS_SQL = f"""
SELECT {METRICS}, TIMESTAMP '2025-07-01' AS dt_referencia FROM {with_quality_results(BRONZE)}
"""


def _metrics_by_delivery(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    metrics_df = quality.quality_metrics(
        _quality_report(spark, data_dir), [DELIVERY_DATE]
    )
    return metrics_df.select(DELIVERY_DATE, *columns)


def _metrics_by_delivery_sql(columns: str) -> str:
    report_sql = with_quality_results(f"({RENAMED_HISTORY_SQL})")
    metrics_sql = f"(SELECT dt_arquivo, {METRICS} FROM {report_sql} GROUP BY 1)"
    return f"SELECT dt_arquivo, {columns} FROM {metrics_sql}"


def delivered_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid and invalid records per delivery date."""
    count_columns = ("total_registros", "registros_validos", "registros_invalidos")
    return _metrics_by_delivery(spark, data_dir, *count_columns)


DELIVERED_RECORD_COUNTS_SQL = _metrics_by_delivery_sql(
    "total_registros, registros_validos, registros_invalidos"
)


def delivered_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean quality score per delivery date."""
    return _metrics_by_delivery(spark, data_dir, "avg_quality_score")


DELIVERED_MEAN_SCORE_SQL = _metrics_by_delivery_sql("avg_quality_score")


def delivered_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass rates of the phone, address and contact rules per delivery date."""
    return _metrics_by_delivery(spark, data_dir, *quality.PASS_RATES)


DELIVERED_PASS_RATES_SQL = _metrics_by_delivery_sql(", ".join(quality.PASS_RATES))
