"""Tests for approximate and sampled results, checked against exact values and error bounds."""

from collections import Counter, defaultdict

import pytest

from lakeline.plans.estimates import find_hot_customers
from lakeline.plans.quality import sample_by_score
from lakeline.queries import estimates, inputs, quality
from lakeline.queries.sql import (
    LATEST_VERSIONS,
    SILVER,
    with_quality_results,
    join_region,
)
from tests.brute_force import table
from tests.comparison import connect_duckdb, collect_rows


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_customers_within_five_percent(spark, data_dir):
    keys_by_period = defaultdict(list)
    for row in table(data_dir, "customer_versions"):
        key = row["cod_cliente"]
        day = row["dt_atualizacao"]
        if key is not None and day is not None:
            month = day.replace(day=1)
            for period in [
                ("month", month),
                ("year", month.replace(month=1)),
                ("all", None),
            ]:
                keys_by_period[period].append(key)
    actual = collect_rows(estimates.approx_active_customers(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(keys_by_period.keys())
    for grain, start, version_count, customer_count in actual:
        keys = keys_by_period[grain, start]
        assert version_count == len(keys)
        assert abs(customer_count - len(set(keys))) <= max(2, 0.05 * len(set(keys)))


def test_approx_income_percentiles_within_one_percentile_point(spark, data_dir):
    sql = f"SELECT nm_regiao, list(vl_renda) FROM {join_region(LATEST_VERSIONS)}"
    incomes = dict(
        connect_duckdb(data_dir)
        .sql(f"{sql} WHERE isfinite(vl_renda) GROUP BY 1")
        .fetchall()
    )
    actual = collect_rows(estimates.approx_income_percentiles(spark, data_dir))
    assert len({row[:2] for row in actual}) == len(actual) == 5 * len(incomes)
    for region, percentile, customer_count, income in actual:
        values = incomes[region]
        assert customer_count == len(values) and income in values
        assert 100 * sum(v < income for v in values) <= (percentile + 1) * len(values)
        assert 100 * sum(v <= income for v in values) >= (percentile - 1) * len(values)


def assert_hot_keys(actual: list[tuple], counts: Counter, share: float) -> None:
    total = counts.total()
    hot_keys = {key for key, count in counts.items() if count > share * total}
    assert hot_keys <= {row[0] for row in actual}
    for key, estimate, reported_total in actual:
        assert reported_total == total and counts[key] >= share / 2 * total
        assert abs(estimate - counts[key]) <= share / 2 * total


def test_approx_hot_customers_reports_all_hot_keys(spark, data_dir):
    keys = [row["cod_cliente"] for row in table(data_dir, "customer_versions")]
    actual = collect_rows(estimates.approx_hot_customers(spark, data_dir))
    assert_hot_keys(actual, Counter(key for key in keys if key is not None), 0.001)


def test_finds_hot_customers_when_cardinality_far_exceeds_sketch_size(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 - id % 77 % 13 ELSE id END"
    versions_df = spark.range(0, 200_000, 1, 13).selectExpr(
        f"{key_expr} AS cod_cliente"
    )
    counts = Counter(row[0] for row in collect_rows(versions_df))
    assert_hot_keys(
        collect_rows(find_hot_customers(versions_df, share=0.005)), counts, 0.005
    )


def test_stratified_sample_has_up_to_fifty_customers_per_score(spark, data_dir):
    sql = f"SELECT quality_score, list(cod_cliente) FROM {with_quality_results(SILVER)} GROUP BY 1"
    strata = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    sampled = defaultdict(dict)
    for score, rank, key, size in collect_rows(
        quality.quality_review_sample(spark, data_dir)
    ):
        assert size == len(strata[score]) and key in strata[score]
        sampled[score][key] = rank
    assert {score: sorted(ranks.values()) for score, ranks in sampled.items()} == {
        score: list(range(1, min(50, len(keys)) + 1)) for score, keys in strata.items()
    }


def test_sample_depends_on_seed_but_not_partitioning(spark, sample_dir):
    silver_df = inputs.silver(spark, sample_dir)

    def draw_sample(df, seed):
        return set(collect_rows(sample_by_score(df, inputs.RUN_DATE, 50, seed)))

    assert (
        draw_sample(silver_df, 1)
        == draw_sample(silver_df.repartition(5), 1)
        != draw_sample(silver_df, 2)
    )
