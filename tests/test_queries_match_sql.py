"""Compare each query that has a SQL equivalent with it on sample, edge-case and empty tables."""

import pytest

from lakeline.queries import access, analytics, changes, gold, layers, quality, steps
from tests.comparison import assert_matches_sql

CASES = [
    (layers.silver_latest_versions, layers.SILVER_LATEST_VERSIONS_SQL),
    (layers.csv_quarantine, layers.CSV_QUARANTINE_SQL),
    (layers.delivery_append_loads, layers.DELIVERY_APPEND_LOADS_SQL),
    (layers.reprocess_one_date, layers.REPROCESS_ONE_DATE_SQL),
    (layers.silver_snapshot_read, layers.SILVER_SNAPSHOT_READ_SQL),
    (layers.silver_upsert_deliveries, layers.SILVER_UPSERT_DELIVERIES_SQL),
    (layers.history_by_update_date, layers.HISTORY_BY_UPDATE_DATE_SQL),
    (layers.history_lookup_job, layers.HISTORY_LOOKUPS_SQL),
    (analytics.most_updated_customers, analytics.MOST_UPDATED_CUSTOMERS_SQL),
    (analytics.average_customer_age, analytics.AVERAGE_CUSTOMER_AGE_SQL),
    (analytics.update_count_distribution, analytics.UPDATE_COUNT_DISTRIBUTION_SQL),
    (analytics.most_updated_by_region, analytics.MOST_UPDATED_BY_REGION_SQL),
    (analytics.age_bands_by_person_type, analytics.AGE_BANDS_BY_PERSON_TYPE_SQL),
    (analytics.field_change_counts, analytics.FIELD_CHANGE_COUNTS_SQL),
    (analytics.version_validity_periods, analytics.VERSION_VALIDITY_PERIODS_SQL),
    (analytics.monthly_update_activity, analytics.MONTHLY_UPDATE_ACTIVITY_SQL),
    (analytics.region_moves, analytics.REGION_MOVES_SQL),
    (quality.quality_job, quality.QUALITY_JOB_SQL),
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
    (quality.quality_metrics_by_layer, quality.QUALITY_METRICS_BY_LAYER_SQL),
    (quality.quality_rule_summary, quality.QUALITY_RULE_SUMMARY_SQL),
    (quality.quality_by_region, quality.QUALITY_BY_REGION_SQL),
    (quality.quality_trend_by_delivery, quality.QUALITY_TREND_BY_DELIVERY_SQL),
    (quality.quality_quarantine, quality.QUALITY_QUARANTINE_SQL),
    (quality.quality_regressions, quality.QUALITY_REGRESSIONS_SQL),
    (quality.version_conflicts, quality.VERSION_CONFLICTS_SQL),
    (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.rejected_phone_shapes, quality.REJECTED_PHONE_SHAPES_SQL),
    (quality.export_source_reconciliation, quality.EXPORT_SOURCE_RECONCILIATION_SQL),
    (quality.delivery_timeliness, quality.DELIVERY_TIMELINESS_SQL),
    (changes.current_customers, changes.CURRENT_STATE_SQL),
    (changes.cdc_merge_job, changes.CURRENT_STATE_SQL),
    (changes.cdc_last_change, changes.LAST_CHANGE_SQL),
    (changes.cdc_state_as_of, changes.STATE_AS_OF_SQL),
    (changes.cdc_history_periods, changes.HISTORY_PERIODS_SQL),
    (changes.cdc_net_changes, changes.NET_CHANGES_SQL),
    (changes.cdc_field_audit, changes.FIELD_AUDIT_SQL),
    (changes.cdc_sequence_anomalies, changes.SEQUENCE_ANOMALIES_SQL),
    (changes.cdc_capture_lag, changes.CAPTURE_LAG_SQL),
    (changes.orphan_contacts, changes.ORPHAN_CONTACTS_SQL),
    (gold.gold_customers, gold.GOLD_CUSTOMERS_SQL),
    (gold.gold_aggregates, gold.GOLD_AGGREGATES_SQL),
    (gold.gold_operations, gold.GOLD_OPERATIONS_SQL),
    (gold.operations_refresh_job, gold.GOLD_OPERATIONS_SQL),
    (gold.gold_weekly_activity, gold.WEEKLY_ACTIVITY_SQL),
    (gold.gold_restatement_job, gold.RESTATED_CUSTOMERS_SQL),
    (gold.lake_rebucket_job, gold.REPLICATED_CUSTOMERS_SQL),
    (gold.gold_customer_contacts, gold.GOLD_CUSTOMER_CONTACTS_SQL),
    (gold.gold_contact_directory, gold.GOLD_CONTACT_DIRECTORY_SQL),
    (gold.gold_daily_customer_base, gold.GOLD_DAILY_CUSTOMER_BASE_SQL),
    (gold.gold_best_known_record, gold.GOLD_BEST_KNOWN_RECORD_SQL),
    (access.access_tables, access.ENTITLEMENTS_SQL),
    (access.access_columns, access.NON_SENSITIVE_CHANGES_SQL),
    (access.access_rows, access.OPERATIONS_VIEW_SQL),
    (access.access_request_decisions, access.REQUEST_DECISIONS_SQL),
    (access.access_decisions_as_of, access.DECISIONS_AS_OF_SQL),
    (access.access_history_audit, access.HISTORY_AUDIT_SQL),
    (access.access_entitlement_usage, access.ENTITLEMENT_USAGE_SQL),
    (access.role_views_job, access.VISIBILITY_SQL),
    (steps.upper_cased_names, steps.UPPER_CASED_NAMES_SQL),
    (steps.renamed_history, steps.RENAMED_HISTORY_SQL),
    (steps.stamped_history, steps.STAMPED_HISTORY_SQL),
    (steps.bronze_history, steps.BRONZE_HISTORY_SQL),
    (steps.kept_phones, steps.KEPT_PHONES_SQL),
    (steps.winning_versions, steps.WINNING_VERSIONS_SQL),
    (steps.updates_per_customer, steps.UPDATES_PER_CUSTOMER_SQL),
    (steps.customers_with_birth_date, steps.CUSTOMERS_WITH_BIRTH_DATE_SQL),
    (steps.customer_ages, steps.CUSTOMER_AGES_SQL),
    (steps.name_presence, steps.NAME_PRESENCE_SQL),
    (steps.address_presence, steps.ADDRESS_PRESENCE_SQL),
    (steps.phone_presence, steps.PHONE_PRESENCE_SQL),
    (steps.phone_validity, steps.PHONE_VALIDITY_SQL),
    (steps.birth_date_validity, steps.BIRTH_DATE_VALIDITY_SQL),
    (steps.person_type_validity, steps.PERSON_TYPE_VALIDITY_SQL),
    (steps.birth_date_consistency, steps.BIRTH_DATE_CONSISTENCY_SQL),
    (steps.version_timeliness, steps.VERSION_TIMELINESS_SQL),
    (steps.version_scores, steps.VERSION_SCORES_SQL),
    (steps.version_verdicts, steps.VERSION_VERDICTS_SQL),
    (steps.bronze_metrics, steps.BRONZE_METRICS_SQL),
    (steps.delivered_record_counts, steps.DELIVERED_RECORD_COUNTS_SQL),
    (steps.delivered_mean_score, steps.DELIVERED_MEAN_SCORE_SQL),
    (steps.delivered_pass_rates, steps.DELIVERED_PASS_RATES_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
