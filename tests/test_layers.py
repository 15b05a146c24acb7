"""Unit tests for the bronze and silver transformations and the two analytics queries."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from lakeline.functions.dates import format_partition_date, utc_today
from lakeline.plans.analytics import average_age, most_updated
from lakeline.plans.layers import to_bronze, to_silver
from lakeline.schema import CUSTOMER, CUSTOMER_VERSION
from tests.made_up import VALID_PHONE, customer, create_df

RUN_DATE = date(2025, 7, 1)
OLD, NEW = date(2021, 4, 2), date(2024, 9, 30)


@pytest.fixture
def silver(spark):
    def build_silver(*rows, schema=CUSTOMER):
        return to_silver(
            to_bronze(create_df(spark, list(rows), schema), RUN_DATE)
        ).collect()

    return build_silver


def test_bronze_normalises_and_keeps_every_row(spark):
    rows = [customer(nm_cliente=" joão straße ", telefone_cliente="123")] * 2
    bronze_df = to_bronze(
        create_df(spark, [*rows, customer(None, nm_cliente=None)], CUSTOMER), RUN_DATE
    )
    assert (
        bronze_df.columns[6] == "num_telefone_cliente"
        and bronze_df.columns[-1] == "anomesdia"
    )
    actual = bronze_df.select(
        "nm_cliente", "num_telefone_cliente", "anomesdia"
    ).collect()
    assert actual == [(" JOÃO STRASSE ", "123", "20250701")] * 2 + [
        (None, VALID_PHONE, "20250701")
    ]


def test_run_date_defaults_to_today(spark):
    date_before = format_partition_date(utc_today())
    row = to_bronze(create_df(spark, [customer()], CUSTOMER)).first()
    assert date_before <= row.anomesdia <= format_partition_date(utc_today())


def test_silver_keeps_latest_version_and_its_phone(silver):
    older = customer(dt_atualizacao=OLD, telefone_cliente="(21)90000-0001")
    (row,) = silver(older, customer(dt_atualizacao=NEW))
    assert (row.dt_atualizacao, row.num_telefone_cliente) == (NEW, VALID_PHONE)


@pytest.mark.parametrize("phone", ["11912345678", None])
def test_invalid_or_null_phone_is_not_filled_from_older_version(silver, phone):
    newer = customer(dt_atualizacao=NEW, telefone_cliente=phone)
    (row,) = silver(customer(dt_atualizacao=OLD), newer)
    assert row.num_telefone_cliente is None


def test_dedup_breaks_ties_by_highest_seq(silver):
    versions = [
        {"seq": 2, **customer(vl_renda=1.0)},
        {"seq": 1, **customer(vl_renda=2.0)},
    ]
    assert [row.seq for row in silver(*versions, schema=CUSTOMER_VERSION)] == [2]


def test_dedup_without_seq_breaks_ties_by_remaining_columns(silver):
    tied = [
        customer(nm_cliente=name, vl_renda=i)
        for i, name in enumerate(["b", "B", "a", None])
    ]
    assert [(row.nm_cliente, row.vl_renda) for row in silver(*tied)] == [("B", 1.0)]


def test_dedup_ranks_null_update_dates_last(silver):
    undated = [customer(key, dt_atualizacao=None) for key in (1, 2)]
    rows = silver(*undated, customer(1, dt_atualizacao=OLD))
    assert {row.cod_cliente: row.dt_atualizacao for row in rows} == {1: OLD, 2: None}


def test_dedup_treats_null_keys_as_one_customer(silver):
    assert (
        len(
            silver(
                customer(None, dt_atualizacao=OLD), customer(None, dt_atualizacao=NEW)
            )
        )
        == 1
    )


def test_bronze_raises_on_missing_column(spark):
    with pytest.raises(AnalysisException, match="nm_cliente"):
        to_bronze(create_df(spark, [customer()], CUSTOMER).drop("nm_cliente"))


def test_duplicate_rows_count_as_updates(spark):
    history_df = create_df(
        spark, [customer(key) for key in (3, 3, 3, None, None, 2, 2, 1)], CUSTOMER
    )
    assert most_updated(history_df, 3).collect() == [(3, 3), (2, 2), (None, 2)]


def test_average_age_uses_only_latest_version_per_customer(spark):
    rows = [
        customer(1, dt_nascimento_cliente=date(2005, 6, 1)),
        customer(2, dt_nascimento_cliente=date(2025, 7, 2), tp_pessoa="PJ"),
        customer(3, dt_atualizacao=OLD),
        customer(3, dt_atualizacao=NEW, dt_nascimento_cliente=None),
    ]
    assert (
        average_age(create_df(spark, rows, CUSTOMER), RUN_DATE).first().idade_media
        == (20 - 1) / 2
    )
    assert average_age(create_df(spark, [], CUSTOMER), RUN_DATE).collect() == [(None,)]
