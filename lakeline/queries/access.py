"""Access control queries: entitlements, row- and column-level security, and audits."""

from pyspark.sql import DataFrame, SparkSession

from lakeline.jobs.user_catalog import UserCatalog
from lakeline.jobs.views import RoleViews, count_rows_by_region, build_lake_tables
from lakeline.plans import access
from lakeline.plans.changes import current_state, timeline
from lakeline.plans.geography import with_region
from lakeline.queries.inputs import (
    RUN_DATE,
    cities,
    load_customer_changes,
    full_load,
    unique_table_name,
)
from lakeline.queries.sql import CURRENT_STATE, CHANGE_TIMELINE, join_region
from lakeline.session import unique_work_dir
from lakeline.sources.registry import load

OPERATIONS_USER = "u0002"

# Each user's direct and group grants, deduplicated.
USER_GRANTS = """(
    SELECT grantee AS user_name, * FROM access_grants WHERE grantee_type = 'user'
    UNION
    SELECT user_name, g.* FROM access_grants g
    JOIN group_members ON grantee_type = 'group' AND grantee = group_name
)"""

# Predicates: whether grant ``g`` covers request ``r``, and whether ``r`` reads a sensitive column.
GRANT_COVERS_REQUEST = (
    "r.cod_cliente IS NULL OR g.nm_regiao IS NULL OR g.nm_regiao = r.nm_regiao"
)
IS_SENSITIVE_REQUEST = (
    "list_has_any(column_names, ['num_telefone_cliente', 'nr_cpf', 'ds_email'])"
)


def _load_policy(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "group_members"), load(
        spark, data_dir, "access_grants"
    )


def _customers_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = current_state(
        full_load(spark, data_dir), load_customer_changes(spark, data_dir)
    )
    return with_region(customers, cities(spark, data_dir))


def access_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve direct and group grants into the tables and regions that each user may read."""
    return access.resolve_entitlements(*_load_policy(spark, data_dir))


ENTITLEMENTS_SQL = f"""
SELECT user_name, table_name, nm_regiao, bool_or(sees_sensitive) AS sees_sensitive,
       count(DISTINCT grant_id) AS num_grants
FROM {USER_GRANTS} GROUP BY 1, 2, 3
"""


def access_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the change history, excluding sensitive columns."""
    return access.select_allowed_columns(load_customer_changes(spark, data_dir))


NON_SENSITIVE_CHANGES_SQL = (
    "SELECT * EXCLUDE (telefone_cliente, nr_cpf, ds_email) FROM customer_cdc"
)


def access_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in the operations user's regions, masking sensitive values unless granted."""
    entitlements = access_tables(spark, data_dir)
    region_permissions = access.collect_user_permissions(
        entitlements, OPERATIONS_USER
    ).get("gold_customers", {})
    return access.apply_access_policy(
        _customers_with_region(spark, data_dir), region_permissions
    )


OPERATIONS_VIEW_SQL = f"""
SELECT c.* EXCLUDE (last_change_id, nm_estado) REPLACE (
           CASE WHEN unmasked THEN telefone_cliente END AS telefone_cliente,
           CASE WHEN unmasked THEN nr_cpf END AS nr_cpf,
           CASE WHEN unmasked THEN ds_email END AS ds_email)
FROM {join_region(CURRENT_STATE)} c
JOIN (
    SELECT cod_cliente, bool_or(sees_sensitive) AS unmasked
    FROM {join_region(CURRENT_STATE)} s JOIN {USER_GRANTS} g ON g.nm_regiao IS NULL OR g.nm_regiao = s.nm_regiao
    WHERE user_name = 'u0002' AND table_name = 'gold_customers' GROUP BY 1
) USING (cod_cliente)
"""


def access_request_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each read request against the current table, row and column permissions."""
    requests = load(spark, data_dir, "access_requests")
    requests_with_region = access.requests_with_current_region(
        requests, _customers_with_region(spark, data_dir)
    )
    decisions = access.with_decision(
        requests_with_region, access_tables(spark, data_dir)
    )
    return decisions.select("request_id", "user_name", "table_name", "decision")


def _decisions_sql(
    requests_sql: str,
    columns: str,
    grants_sql: str = USER_GRANTS,
    join_condition: str = "TRUE",
) -> str:
    return f"""
SELECT {columns},
       CASE WHEN count(grant_id) = 0 THEN 'no_table'
            WHEN count(*) FILTER (covers) = 0 THEN 'no_row'
            WHEN bool_or(asks_sensitive) AND count(*) FILTER (covers AND sees_sensitive) = 0
                THEN 'no_column'
            ELSE 'allowed' END AS decision
FROM (
    SELECT r.*, grant_id, sees_sensitive, {GRANT_COVERS_REQUEST} AS covers, {IS_SENSITIVE_REQUEST} AS asks_sensitive
    FROM {requests_sql} r LEFT JOIN {grants_sql} g
      ON g.user_name = r.user_name AND g.table_name = r.table_name AND {join_condition}
)
GROUP BY {columns}
"""


REQUESTS_WITH_CURRENT_REGION = f"""(
    SELECT r.*, nm_regiao FROM access_requests r LEFT JOIN {join_region(CURRENT_STATE)} USING (cod_cliente)
)"""
REQUEST_DECISIONS_SQL = _decisions_sql(
    REQUESTS_WITH_CURRENT_REGION, "request_id, user_name, table_name"
)


def _requests_with_region_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    change_log = timeline(
        full_load(spark, data_dir), load_customer_changes(spark, data_dir)
    )
    requests = load(spark, data_dir, "access_requests")
    return access.requests_with_region_as_of(
        requests, with_region(change_log, cities(spark, data_dir))
    )


def access_decisions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each read request using the customer's region as of the request time.

    Using current regions would report false violations for customers since moved or deleted.
    """
    requests_with_region = _requests_with_region_as_of(spark, data_dir)
    decisions = access.with_decision(
        requests_with_region, access_tables(spark, data_dir)
    )
    return decisions.select(
        "request_id", "user_name", "table_name", "nm_regiao", "decision"
    )


REQUESTS_WITH_REGION_AS_OF = f"""(
    SELECT r.*, nm_regiao FROM (SELECT DISTINCT * FROM access_requests) r
    ASOF LEFT JOIN (
        SELECT cod_cliente, coalesce(change_ts, TIMESTAMP '0001-01-01') AS since,
               CASE WHEN op <> 'D' THEN nm_regiao END AS nm_regiao
        FROM {join_region(CHANGE_TIMELINE)}
        QUALIFY row_number() OVER (PARTITION BY cod_cliente, change_ts ORDER BY n DESC) = 1
    ) s ON r.cod_cliente = s.cod_cliente AND r.request_ts >= s.since
)"""
DECISIONS_AS_OF_SQL = _decisions_sql(
    REQUESTS_WITH_REGION_AS_OF, "request_id, user_name, table_name, nm_regiao"
)


def access_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each read request using the grants, memberships and regions as of the request time.

    Using the current policy would flag reads under a grant that has since expired, and miss reads
    made before a grant took effect.
    """
    catalog = UserCatalog(
        spark, unique_work_dir(spark, "policy"), f"{unique_table_name('policy')}_", {}
    )
    catalog.set_policy(
        *(load(spark, data_dir, n) for n in ("membership_periods", "grant_periods"))
    )
    requests_with_region = _requests_with_region_as_of(spark, data_dir)
    decisions = access.with_decision_as_of(requests_with_region, catalog.timeline())
    return decisions.select(
        "request_id", "user_name", "table_name", "nm_regiao", "decision"
    )


# Each user's grant periods, from ``since`` to ``until`` (exclusive, or null if open-ended).
USER_GRANT_PERIODS = """(
    SELECT grantee AS user_name, period_id AS grant_id, table_name, nm_regiao, sees_sensitive,
           valid_from AS since, valid_to AS until
    FROM grant_periods WHERE grantee_type = 'user'
    UNION ALL
    SELECT user_name, g.period_id, table_name, nm_regiao, sees_sensitive,
           greatest(g.valid_from, m.valid_from), least(g.valid_to, m.valid_to)
    FROM grant_periods g
    JOIN membership_periods m ON grantee_type = 'group' AND grantee = group_name
)"""
HISTORY_AUDIT_SQL = _decisions_sql(
    REQUESTS_WITH_REGION_AS_OF,
    "request_id, user_name, table_name, nm_regiao",
    USER_GRANT_PERIODS,
    "g.since <= request_ts AND request_ts < coalesce(g.until, TIMESTAMP 'infinity')",
)


def access_entitlement_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per entitlement, so that unused entitlements can be revoked."""
    requests_with_region = _requests_with_region_as_of(spark, data_dir)
    return access.entitlement_usage(
        requests_with_region, access_tables(spark, data_dir)
    )


ENTITLEMENT_USAGE_SQL = f"""
SELECT g.user_name, g.table_name, g.nm_regiao, sees_sensitive, count(request_id) AS num_requests,
       count(*) FILTER ({IS_SENSITIVE_REQUEST}) AS num_sensitive_requests,
       max(request_ts) AS last_request_ts
FROM ({ENTITLEMENTS_SQL}) g LEFT JOIN {REQUESTS_WITH_REGION_AS_OF} r
  ON g.user_name = r.user_name AND g.table_name = r.table_name AND ({GRANT_COVERS_REQUEST})
GROUP BY 1, 2, 3, 4
"""


def role_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the operations user's views and report the visible row counts for every user."""
    source_dfs = full_load(spark, data_dir), load_customer_changes(spark, data_dir)
    tables = build_lake_tables(*source_dfs, cities(spark, data_dir), RUN_DATE)
    return RoleViews(tables, *_load_policy(spark, data_dir)).run(
        [OPERATIONS_USER], count_rows_by_region(tables)
    )


VISIBILITY_SQL = f"""
WITH customers AS {join_region(CURRENT_STATE)},
lake AS (
    SELECT table_name, nm_regiao, count(*) AS n FROM (
        SELECT 'bronze' AS table_name, nm_regiao FROM {join_region('customer_cdc')}
        UNION ALL SELECT 'silver', nm_regiao FROM customers
        UNION ALL SELECT 'gold_customers', nm_regiao FROM customers
        UNION ALL SELECT 'gold_aggregates', nm_regiao FROM customers GROUP BY nm_regiao, tp_pessoa
    ) GROUP BY 1, 2
)
SELECT user_name, table_name, coalesce(sum(n), 0)::BIGINT AS visible_rows,
       coalesce(sum(n) FILTER (unmasked AND table_name <> 'gold_aggregates'), 0)::BIGINT
           AS sensitive_rows
FROM (
    SELECT user_name, g.table_name, l.nm_regiao, n, bool_or(sees_sensitive) AS unmasked
    FROM {USER_GRANTS} g LEFT JOIN lake l
      ON l.table_name = g.table_name AND (g.nm_regiao IS NULL OR g.nm_regiao = l.nm_regiao)
    WHERE g.table_name IN ('bronze', 'silver', 'gold_customers', 'gold_aggregates')
    GROUP BY 1, 2, 3, 4
)
GROUP BY 1, 2
"""
