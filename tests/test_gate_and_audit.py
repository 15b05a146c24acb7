"""Tests for the write-time quality gate and for lookups in the Z-ordered audit history."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lakeline.jobs.audit_history import AuditHistory
from lakeline.jobs.gate import GatedSilver
from lakeline.operators.zorder import interleave_bits
from lakeline.plans.layers import normalise, to_silver
from lakeline.plans.quality import quality_metrics, quality_report
from lakeline.queries import inputs
from lakeline.queries.inputs import RUN_DATE
from lakeline.schema import CUSTOMER_VERSION
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import customer, create_df
from tests.physical import (
    get_executed_plan_nodes,
    count_scanned_rows,
    count_rows_per_file,
)


def make_delivery_df(
    spark, first_seq: int, valid_keys: list[int], invalid_keys: list[int]
):
    rows = [customer(key) for key in valid_keys] + [
        customer(key, tp_pessoa=None) for key in invalid_keys
    ]
    return create_df(
        spark, [r | {"seq": n} for n, r in enumerate(rows, first_seq)], CUSTOMER_VERSION
    )


def test_metrics_observed_during_write_match_full_scan(spark, tmp_path, data_dir):
    gate = GatedSilver(spark, str(tmp_path))
    versions_df = inputs.versions(spark, data_dir)
    gate.offer(versions_df, RUN_DATE)
    expected_df = quality_metrics(
        quality_report(to_silver(normalise(versions_df)), RUN_DATE)
    )
    assert_same_rows(
        collect_rows(gate.runs.read().select(expected_df.columns)),
        collect_rows(expected_df),
    )


def test_gate_reads_input_once_and_never_scans_output(spark, tmp_path, monkeypatch):
    gate = GatedSilver(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(gate.table, "_scan", lambda *_: 1 / 0)
    delivery_df = make_delivery_df(spark, 0, [1, 2], [3]).mapInArrow(
        count_rows, CUSTOMER_VERSION
    )
    assert gate.offer(delivery_df, RUN_DATE) and rows_read.value == 3


def test_rejected_deliveries_are_not_published_and_retries_are_idempotent(
    spark, tmp_path, monkeypatch
):
    gate = GatedSilver(spark, str(tmp_path), inputs.unique_table_name("gated"))
    delivery_dates = [date(2025, month, 1) for month in (2, 3, 4)]
    assert not gate.offer(make_delivery_df(spark, 0, [1], [2, 3]), delivery_dates[1])
    assert spark.table(gate.name).count() == 0

    at_threshold_df = make_delivery_df(spark, 10, [4], [5])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gate.runs, "merge_combined", lambda *_, **__: 1 / 0)
        gate.offer(at_threshold_df, delivery_dates[2])
    assert spark.table(gate.name).count() == 0
    assert gate.offer(at_threshold_df, delivery_dates[2]) and gate.offer(
        at_threshold_df, delivery_dates[2]
    )
    assert not gate.offer(make_delivery_df(spark, 20, [1], []), delivery_dates[1])
    assert gate.offer(make_delivery_df(spark, 30, [6], []), delivery_dates[0])

    assert sorted(row.cod_cliente for row in spark.table(gate.name).collect()) == [
        4,
        5,
        6,
    ]
    runs = gate.runs.read().orderBy("dt_arquivo").collect()
    assert [(r.total_registros, r.published) for r in runs] == [
        (1, True),
        (3, False),
        (2, True),
    ]
    assert spark.read.parquet(runs[1].folder).count() == 3


def test_interleave_bits(spark):
    columns = [F.lit(n).cast("bigint") for n in (0b110, 0b011, 0b001)]
    assert (
        spark.range(1).select(interleave_bits(columns, 3)).first()[0] == 0b100_110_011
    )


def test_customer_and_month_lookups_skip_most_of_large_skewed_history(spark, tmp_path):
    num_rows = 1_500_000
    versions_df = spark.range(num_rows).selectExpr(
        "id AS seq",
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 250 > 1 THEN bigint(pow(pmod(hash(id), 2e5), 3)) END"
        " AS cod_cliente",
        "IF(id % 6 = 0, NULL, DATE '2018-01-01' + pmod(hash(id, 1), 2700)) AS dt_atualizacao",
    )
    history = AuditHistory(spark, str(tmp_path), row_group_bytes=32_000)
    history.store(versions_df, files=16)
    rows_per_file = count_rows_per_file(tmp_path).values()
    assert sum(rows_per_file) == num_rows and max(rows_per_file) < num_rows / 8

    customer_df = history.of_customer(123_457**3)
    month_df = history.of_month(2023, 3)
    assert count_scanned_rows(get_executed_plan_nodes(customer_df)) < 0.01 * num_rows
    assert count_scanned_rows(get_executed_plan_nodes(month_df)) < 0.1 * num_rows
    assert (
        customer_df.count()
        == versions_df.filter(f"cod_cliente = {123_457**3}").count()
        > 0
    )
    assert (
        month_df.count()
        == versions_df.filter("trunc(dt_atualizacao, 'MM') = '2023-03-01'").count()
    )
