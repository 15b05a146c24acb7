"""Tests for the data quality rules and the jobs that apply them."""

from datetime import UTC, date, datetime

import pytest

from lakeline.jobs.etl import layer_table
from lakeline.jobs.quality import quarantine_customers, run_quality
from lakeline.plans.layers import to_bronze, to_silver
from lakeline.plans.profiling import profile_columns
from lakeline.plans.quality import customer_rules, quality_metrics, quality_report
from lakeline.schema import CUSTOMER
from lakeline.sources.versioned import VersionedTable
from tests.made_up import customer, create_df

AS_OF = date(2025, 7, 1)
TOMORROW = date(2025, 7, 2)


def bronze(spark, *rows, run_date=AS_OF):
    return to_bronze(create_df(spark, list(rows), CUSTOMER), run_date)


@pytest.mark.parametrize(
    ("values", "not_passed"),
    [
        ({}, {}),
        ({"nm_cliente": None}, {"is_nome_preenchido": False}),
        ({"nm_cliente": "", "nm_rua_cliente": " "}, {}),
        ({"nm_cidade_cliente": None}, {"is_endereco_minimo": False}),
        ({"nm_rua_cliente": None}, {"is_endereco_minimo": False}),
        ({"nm_pais_cliente": None, "num_casa_cliente": None, "vl_renda": None}, {}),
        ({"telefone_cliente": None}, {"has_contato": False}),
        ({"telefone_cliente": "123"}, {"is_telefone_valido": False}),
        ({"dt_nascimento_cliente": AS_OF, "dt_atualizacao": AS_OF}, {}),
        ({"dt_nascimento_cliente": TOMORROW}, {"is_dt_nascimento_valida": False}),
        ({"dt_nascimento_cliente": None}, {"is_consistente": False}),
        ({"dt_nascimento_cliente": None, "tp_pessoa": "PJ"}, {}),
        (
            {"dt_nascimento_cliente": None, "tp_pessoa": "pf"},
            {"is_tp_pessoa_valido": False},
        ),
        (
            {"dt_nascimento_cliente": None, "tp_pessoa": None},
            {"is_tp_pessoa_valido": None},
        ),
        ({"dt_atualizacao": date(1900, 1, 1)}, {}),
        ({"dt_atualizacao": TOMORROW}, {"is_atual": False}),
        (
            {"dt_atualizacao": None, "tp_pessoa": None},
            {"is_atual": False, "is_tp_pessoa_valido": None},
        ),
    ],
    ids=str,
)
def test_report_computes_rule_results_score_and_validity(spark, values, not_passed):
    row = quality_report(bronze(spark, customer(**values)), AS_OF).first()
    results = {rule.name: row[rule.name] for rule in customer_rules(AS_OF)}
    assert {
        name: result for name, result in results.items() if result is not True
    } == not_passed
    is_unknown = None in not_passed.values()
    has_failed = False in not_passed.values()
    assert row.quality_score == (None if is_unknown else 8 - len(not_passed))
    assert row.is_good_record is (False if has_failed else None if is_unknown else True)


def test_malformed_phone_counts_as_missing_contact_in_silver(spark):
    row = quality_report(
        to_silver(bronze(spark, customer(telefone_cliente="123"))), AS_OF
    ).first()
    assert (row.is_telefone_valido, row.has_contato) == (True, False)


def test_null_validity_counts_as_invalid_and_is_excluded_from_mean_score(spark):
    overrides = [
        {},
        {"telefone_cliente": "1"},
        {"tp_pessoa": None},
        {"nm_rua_cliente": None},
    ]
    rows = [customer(**values) for values in overrides]
    metrics_df = quality_metrics(quality_report(bronze(spark, *rows), AS_OF))
    assert metrics_df.collect() == [(4, 1, 3, 22 / 3, 0.75, 0.75, 1.0)]


def test_metrics_are_null_for_empty_input(spark):
    assert quality_metrics(quality_report(bronze(spark), AS_OF)).collect() == [
        (0, *[None] * 6)
    ]


def test_quality_job_reads_one_snapshot_and_overwrites_metrics(spark, tmp_path):
    silver_table = layer_table(spark, str(tmp_path / "silver"))
    for num_customers, run_date in enumerate(
        [date(2025, 6, 1), AS_OF, TOMORROW], start=1
    ):
        silver_table.append(
            bronze(spark, *map(customer, range(num_customers)), run_date=run_date)
        )
    metrics_table = VersionedTable(spark, str(tmp_path / "gold"))
    run_time = datetime(2025, 7, 1, tzinfo=UTC)
    assert (
        run_quality(silver_table, metrics_table, run_time).first().total_registros == 2
    )
    run_quality(silver_table, metrics_table, run_time, all_dates=True)
    assert [row.total_registros for row in metrics_table.read().collect()] == [6]


def test_every_row_is_either_trusted_or_quarantined(spark, tmp_path):
    silver_df = bronze(spark, customer(1), customer(2, tp_pessoa=None, nm_cliente=None))
    trusted, quarantine = (VersionedTable(spark, str(tmp_path / name)) for name in "ab")
    quarantine_customers(silver_df, AS_OF, trusted, quarantine)
    valid_row, invalid_row = silver_df.collect()
    assert trusted.read().collect() == [valid_row]
    assert quarantine.read().collect() == [
        (*invalid_row, ["is_nome_preenchido", "is_tp_pessoa_valido"])
    ]


def test_profile_columns_raises_on_unsupported_type(spark):
    with pytest.raises(TypeError, match="tags"):
        profile_columns(spark.range(1).selectExpr("array(id) AS tags"))
