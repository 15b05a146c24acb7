"""Tests for converting values to their silver column type after a source type change."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeline.jobs.repair import run_repair
from lakeline.schema import (
    BIRTH_DATE,
    CUSTOMER_CHANGE,
    KEY,
    PHONE,
    SOURCE_CUSTOMER,
    SOURCE_PHONE,
)
from lakeline.sources.versioned import VersionedTable
from lakeline.streaming.refresh import Lake
from tests.made_up import make_change, customer, create_df

PARSE_DAY_FIRST_SQL = "try_to_date(string(value), 'dd/MM/yyyy')"
PARSE_MONTH_FIRST_SQL = "try_to_date(string(value), 'MM/dd/yyyy')"
BORN = date(1990, 5, 17)


@pytest.fixture
def full_load(spark):
    return create_df(spark, [customer(1)], SOURCE_CUSTOMER)


@pytest.fixture
def lake(spark, tmp_path, full_load):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.update_silver(full_load)
    return lake


def land(lake: Lake, key: int, column: str, value: str) -> None:
    """Append a bronze change for customer ``key``, setting ``column`` to the SQL expression ``value``."""
    change_log = lake.bronze["customer"]
    change_df = create_df(lake.spark, [make_change(key, key)], CUSTOMER_CHANGE)
    change_log.append(
        change_df.withColumn(column, F.expr(value)), change_log.landings()
    )


def values(lake: Lake, column: str) -> list:
    return [
        value for _, value in sorted(lake.silver.read().select(KEY, column).collect())
    ]


def test_conversion_is_idempotent_and_can_be_replaced_or_reverted(lake, full_load):
    for key, value in enumerate(["'03/02/2001'", "'N/D'", "20010203"], 2):
        land(lake, key, BIRTH_DATE, value)
    lake.update_silver(full_load)
    lake.silver.convert(BIRTH_DATE, PARSE_MONTH_FIRST_SQL)
    assert values(lake, BIRTH_DATE) == [BORN, date(2001, 3, 2), None, None]
    expected_type_counts = [(BIRTH_DATE, "BIGINT", 1, 1), (BIRTH_DATE, "STRING", 2, 1)]
    assert sorted(lake.silver.other_types().collect()) == expected_type_counts

    version = lake.silver.table.version()
    lake.silver.convert(BIRTH_DATE, PARSE_MONTH_FIRST_SQL)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT|TASK_WRITE_FAILED"):
        lake.silver.convert(BIRTH_DATE, "date(string(value))")
    assert lake.silver.table.version() == version

    multi_format_sql = (
        f"coalesce({PARSE_DAY_FIRST_SQL}, try_to_date(string(value), 'yyyyMMdd'))"
    )
    lake.silver.convert(BIRTH_DATE, multi_format_sql)
    assert values(lake, BIRTH_DATE) == [BORN, date(2001, 2, 3), None, date(2001, 2, 3)]
    lake.silver.convert(BIRTH_DATE, "NULL")
    assert values(lake, BIRTH_DATE) == [BORN, None, None, None]


def test_preregistered_conversion_writes_no_rows_and_its_results_are_validated(
    lake, full_load
):
    revision = lake.silver.table.revision()
    lake.silver.convert(SOURCE_PHONE, "try_variant_get(value, '$[0]', 'string')")
    assert (
        lake.silver.table.revision() == revision and lake.silver.other_types().isEmpty()
    )

    # Both phone numbers are synthetic; the second is malformed.
    for key, phone in enumerate(["(11)90000-0002", "11900000003"], 2):
        land(lake, key, SOURCE_PHONE, f"array('{phone}')")
    lake.update_silver(full_load)
    assert values(lake, PHONE)[1:] == ["(11)90000-0002", None]


def test_repair_applies_conversions_to_restored_rows(spark, tmp_path, lake, full_load):
    lake.silver.convert(BIRTH_DATE, PARSE_DAY_FIRST_SQL)
    land(lake, 2, BIRTH_DATE, "'03/02/2001'")
    findings_table = VersionedTable(spark, str(tmp_path / "findings"))
    run_repair(lake.silver, full_load, lake.bronze["customer"].read(), findings_table)
    assert values(lake, BIRTH_DATE) == [BORN, date(2001, 2, 3)]


def test_invalid_conversion_is_rejected_at_registration(lake):
    for column in (KEY, "op", "unknown"):
        with pytest.raises(ValueError, match=column):
            lake.silver.convert(column, "value")
    with pytest.raises(AnalysisException):
        lake.silver.convert(BIRTH_DATE, "try_to_date(string(misspelt))")
    assert lake.silver.conversions() == {}
