"""Force the large-table code paths of queries and test them on the sample tables."""

import pytest

from lakeline.operators import joins, sequences, skew
from lakeline.queries import access, analytics, changes, gold, inputs, layers
from lakeline.sources import versioned
from lakeline.streaming.regional_totals import RegionalTotals
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows

SPLIT_AT_SCALE = [
    (changes.cdc_history_periods, changes.HISTORY_PERIODS_SQL),
    (changes.cdc_field_audit, changes.FIELD_AUDIT_SQL),
    (changes.cdc_sequence_anomalies, changes.SEQUENCE_ANOMALIES_SQL),
    (changes.cdc_capture_lag, changes.CAPTURE_LAG_SQL),
    (changes.orphan_contacts, changes.ORPHAN_CONTACTS_SQL),
    (analytics.field_change_counts, analytics.FIELD_CHANGE_COUNTS_SQL),
    (analytics.region_moves, analytics.REGION_MOVES_SQL),
    (gold.gold_daily_customer_base, gold.GOLD_DAILY_CUSTOMER_BASE_SQL),
    (access.access_request_decisions, access.REQUEST_DECISIONS_SQL),
    (access.access_decisions_as_of, access.DECISIONS_AS_OF_SQL),
    (access.access_entitlement_usage, access.ENTITLEMENT_USAGE_SQL),
]
FILTERED_AT_SCALE = [
    (layers.silver_upsert_deliveries, layers.SILVER_UPSERT_DELIVERIES_SQL)
]


def names(cases: list) -> list[str]:
    return [query.__name__ for query, _ in cases]


@pytest.fixture
def hot_keys_found(monkeypatch) -> list:
    """Lower the skew split size and record the result of each find_hot_keys call."""
    results = []

    def spy_find_hot_keys(*args):
        results.append(skew.find_hot_keys(*args))
        return results[-1]

    monkeypatch.setattr(skew, "PIECE_ROWS", 5)
    for module in (joins, sequences):
        monkeypatch.setattr(module, "find_hot_keys", spy_find_hot_keys)
    return results


@pytest.fixture
def key_filters_used(monkeypatch) -> list:
    """Treat every stored table as large and record the key columns of each key filter."""
    calls = []

    def spy_split_by_keys(df, keys_df, keys):
        calls.append(keys)
        return joins.split_by_keys(df, keys_df, keys)

    monkeypatch.setattr(versioned, "LARGE_BYTES", 0)
    monkeypatch.setattr(versioned, "BATCH_SHARE", 100)
    monkeypatch.setattr(versioned, "split_by_keys", spy_split_by_keys)
    return calls


@pytest.mark.parametrize(("query", "sql"), SPLIT_AT_SCALE, ids=names(SPLIT_AT_SCALE))
def test_hot_key_splitting_preserves_results(
    spark, sample_dir, hot_keys_found, query, sql
):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)
    assert hot_keys_found and None not in hot_keys_found


@pytest.mark.parametrize(
    ("query", "sql"), FILTERED_AT_SCALE, ids=names(FILTERED_AT_SCALE)
)
def test_key_filter_preserves_results(spark, sample_dir, key_filters_used, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)
    assert key_filters_used


def test_key_filter_preserves_regional_totals(spark, odd_dir, tmp_path, request):
    changes_df = inputs.load_customer_changes(spark, odd_dir)

    def compute_totals(name: str) -> list[tuple]:
        job = RegionalTotals(spark, str(tmp_path / name), inputs.cities(spark, odd_dir))
        job.load(inputs.full_load(spark, odd_dir))
        for batch_id in range(2):
            job._absorb(changes_df.filter(f"change_id % 2 = {batch_id}"), batch_id)
        return collect_rows(job.read())

    expected = compute_totals("plain")
    filter_calls = request.getfixturevalue("key_filters_used")
    assert_same_rows(compute_totals("filtered"), expected)
    assert filter_calls
