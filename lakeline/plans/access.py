"""Table-, row- and column-level access control for the data lake.

These functions return the data that a user is entitled to. They are not a security boundary:
anyone with access to the underlying files can bypass them.
"""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.functions.dates import timestamp_ntz_lit
from lakeline.functions.values import explode_rows
from lakeline.operators.joins import broadcast_if_small, look_up
from lakeline.operators.ranking import count_per_key
from lakeline.operators.sequences import as_of_join
from lakeline.operators.totals import sum_where
from lakeline.plans.changes import is_live
from lakeline.schema import (
    CHANGE_HEADER,
    CHANGE_ORDER,
    CUSTOMER,
    EMAIL,
    KEY,
    PHONE,
    PROCESSING_DATE,
    REGION,
    SOURCE_PHONE,
    STATE,
    TAX_ID,
)

# Sensitive column names: those used in the lake, and the full list including source names.
LAKE_SENSITIVE_COLUMNS = (PHONE, TAX_ID, EMAIL)
SENSITIVE_COLUMNS = (SOURCE_PHONE, *LAKE_SENSITIVE_COLUMNS)

# Columns visible to any reader of a table. Columns in neither list are hidden from everyone.
NON_SENSITIVE_COLUMNS = (
    *CHANGE_HEADER.names,
    *[name for name in CUSTOMER.names if name not in SENSITIVE_COLUMNS],
    PROCESSING_DATE,
    REGION,
    STATE,
    "idade_cliente",
    "num_atualizacoes",
    "first_update",
    "last_update",
    "num_contacts",
    "quality_score",
    "level",
    "num_clientes",
    "idade_media",
    "renda_media",
)

USER_TABLE_KEYS = ["user_name", "table_name"]

# Validity period of a membership or grant, in UTC. The start is inclusive and the end exclusive.
PERIOD_COLUMNS = ["valid_from", "valid_to"]


def filter_active_at(periods: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the membership or grant periods that are active at ``timestamp``."""
    has_ended = (F.col("valid_to") <= timestamp_ntz_lit(timestamp)).eqNullSafe(True)
    return periods.filter(
        (F.col("valid_from") <= timestamp_ntz_lit(timestamp)) & ~has_ended
    )


def resolve_entitlements(members: DataFrame, grants: DataFrame) -> DataFrame:
    """Resolve direct and group grants into one entitlement per user, table and region.

    A null region means all rows. A user and a group with the same name are unrelated.
    """
    user_grants, group_grants = _split_by_grantee_type(grants)
    members = members.select("user_name", "group_name").distinct()
    inherited_grants = members.join(broadcast_if_small(group_grants), "group_name")
    return (
        user_grants.unionByName(inherited_grants.drop("group_name"))
        .groupBy(*USER_TABLE_KEYS, REGION)
        .agg(
            F.bool_or("sees_sensitive").alias("sees_sensitive"),
            F.count("*").alias("num_grants"),
        )
    )


def resolve_entitlement_periods(members: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each user's direct and inherited grants with their ``PERIOD_COLUMNS``.

    An inherited grant is valid while the group grant and the membership overlap. Rows of an input
    without period columns are always valid. A null end is open-ended, and periods that do not
    start before they end are dropped.
    """
    user_grants, group_grants = _split_by_grantee_type(_normalise_periods(grants))
    memberships = _normalise_periods(members).select(
        "user_name", "group_name", F.struct(*PERIOD_COLUMNS).alias("stay")
    )
    overlap = {
        "valid_from": F.greatest("valid_from", "stay.valid_from"),
        "valid_to": F.least("valid_to", "stay.valid_to"),
    }
    inherited_grants = memberships.distinct().join(
        broadcast_if_small(group_grants), "group_name"
    )
    columns = [*USER_TABLE_KEYS, REGION, "sees_sensitive", *PERIOD_COLUMNS]
    return user_grants.select(columns).union(
        _normalise_periods(inherited_grants.withColumns(overlap)).select(columns)
    )


def build_permissions_timeline(periods: DataFrame) -> DataFrame:
    """Convert entitlement periods into table permissions over non-overlapping intervals.

    Takes the output of :func:`resolve_entitlement_periods` and applies
    :func:`aggregate_table_permissions` per interval. Every period boundary starts an interval, and
    running sums determine which regions are accessible in it. The cost per user is periods times
    regions, regardless of how many periods overlap.
    """
    boundaries = [
        {"edge": F.col(name), "step": F.lit(delta)}
        for name, delta in zip(PERIOD_COLUMNS, (1, -1))
    ]
    events = periods.select(
        *USER_TABLE_KEYS,
        F.col(REGION).alias("of"),
        "sees_sensitive",
        explode_rows(boundaries),
    )
    regions = periods.select(*USER_TABLE_KEYS, REGION).distinct()
    is_same_region = F.col("of").eqNullSafe(F.col(REGION))
    window = Window.partitionBy(*USER_TABLE_KEYS, REGION).orderBy("valid_from")
    intervals = (
        events.join(regions, USER_TABLE_KEYS)
        .groupBy(*USER_TABLE_KEYS, REGION, F.col("edge").alias("valid_from"))
        .agg(
            sum_where(is_same_region, F.col("step")).alias("grants"),
            sum_where(is_same_region & F.col("sees_sensitive"), F.col("step")).alias(
                "sensitive"
            ),
        )
        .withColumns(
            {
                "valid_to": F.lead("valid_from").over(window),
                "is_open": F.sum("grants").over(window) > 0,
                "sees_sensitive": F.sum("sensitive").over(window) > 0,
            }
        )
    )
    return aggregate_table_permissions(intervals.filter("is_open"), *PERIOD_COLUMNS)


def _split_by_grantee_type(grants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split grants into user grants (with ``user_name``) and group grants (with ``group_name``)."""
    return tuple(
        grants.filter(F.col("grantee_type") == grantee_type).withColumnRenamed(
            "grantee", f"{grantee_type}_name"
        )
        for grantee_type in ("user", "group")
    )


def _normalise_periods(df: DataFrame) -> DataFrame:
    """Fill in default period bounds and drop rows whose period is empty or invalid."""
    start = (
        F.col("valid_from")
        if "valid_from" in df.columns
        else timestamp_ntz_lit(datetime.min)
    )
    end = F.col("valid_to") if "valid_to" in df.columns else F.lit(None)
    start = start.cast("timestamp_ntz")
    end = end.cast("timestamp_ntz")
    df = df.withColumns(
        dict(
            zip(
                PERIOD_COLUMNS,
                (start, F.coalesce(end, timestamp_ntz_lit(datetime.max))),
            )
        )
    )
    return df.filter(F.col("valid_from") < F.col("valid_to"))


def select_allowed_columns(
    df: DataFrame, allowed_columns: Collection[str] = NON_SENSITIVE_COLUMNS
) -> DataFrame:
    """Select only ``allowed_columns``, so that columns added later are hidden by default."""
    return df.select([name for name in df.columns if name in allowed_columns])


def collect_user_permissions(
    entitlements: DataFrame, user: str
) -> dict[str, dict[str | None, bool]]:
    """Collect a user's entitlements as ``{table: {region: sees_sensitive}}``.

    :func:`resolve_entitlements` yields at most one row per user, table and region, so the result
    is small enough to apply as plain filters.
    """
    permissions = {}
    for row in entitlements.filter(F.col("user_name") == user).collect():
        permissions.setdefault(row.table_name, {})[row[REGION]] = row.sees_sensitive
    return permissions


def build_user_views(
    tables: Mapping[str, DataFrame], entitlements: DataFrame, user: str
) -> dict[str, DataFrame]:
    """Build a filtered, masked view of each table granted to ``user``, omitting all others."""
    permissions = collect_user_permissions(entitlements, user)
    return {
        name: apply_access_policy(df, permissions[name])
        for name, df in tables.items()
        if name in permissions
    }


def apply_access_policy(
    df: DataFrame, region_permissions: Mapping[str | None, bool]
) -> DataFrame:
    """Filter ``df`` to the granted regions, masking sensitive values unless a region maps to true.

    The region ``None`` matches every row and is the only one that matches rows with a null region.
    """

    def in_regions(regions: Collection[str | None]) -> Column:
        return F.lit(True) if None in regions else F.col(REGION).isin(sorted(regions))

    visible = select_allowed_columns(
        df.filter(in_regions(region_permissions)),
        (*NON_SENSITIVE_COLUMNS, *SENSITIVE_COLUMNS),
    )
    is_unmasked = in_regions(
        [
            region
            for region, sees_sensitive in region_permissions.items()
            if sees_sensitive
        ]
    )
    return visible.withColumns(
        {
            name: F.when(is_unmasked, F.col(name))
            for name in SENSITIVE_COLUMNS
            if name in visible.columns
        }
    )


def aggregate_table_permissions(entitlements: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate row-level and sensitive-data permissions per user, table and ``extra_keys``."""
    covers_all_regions = F.col(REGION).isNull()
    sees_sensitive = F.col("sees_sensitive")
    return entitlements.groupBy(*USER_TABLE_KEYS, *extra_keys).agg(
        F.bool_or(covers_all_regions).alias("all_rows"),
        F.bool_or(covers_all_regions & sees_sensitive).alias("all_sensitive"),
        F.collect_set(REGION).alias("regions"),
        F.collect_set(F.when(sees_sensitive, F.col(REGION))).alias("sensitive_regions"),
    )


def _covers_region(all_regions_col: str, regions_col: str) -> Column:
    return F.col(all_regions_col) | F.array_contains(
        regions_col, F.col(REGION)
    ).eqNullSafe(True)


def region_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count per table and region in a ``rows`` column."""
    counts = [
        count_per_key(df, [REGION], "rows").withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def count_visible_rows(
    tables: Mapping[str, DataFrame],
    entitlements: DataFrame,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Count visible rows, and those with unmasked sensitive values, per user and granted table.

    Only the :func:`region_sizes` are needed, so the cost does not grow with the number of users.
    """
    sizes = region_sizes(tables) if sizes is None else sizes
    permissions = aggregate_table_permissions(
        entitlements.filter(F.col("table_name").isin(list(tables)))
    )
    sensitive_tables = [
        name for name, df in tables.items() if set(df.columns) & set(SENSITIVE_COLUMNS)
    ]
    has_sensitive = F.col("table_name").isin(sensitive_tables)
    sees_sensitive = has_sensitive & _covers_region(
        "all_sensitive", "sensitive_regions"
    )
    return (
        permissions.join(sizes, "table_name", "left")
        .groupBy(*USER_TABLE_KEYS)
        .agg(
            sum_where(_covers_region("all_rows", "regions"), F.col("rows")).alias(
                "visible_rows"
            ),
            sum_where(sees_sensitive, F.col("rows")).alias("sensitive_rows"),
        )
    )


def requests_with_current_region(
    requests: DataFrame, customers: DataFrame
) -> DataFrame:
    """Deduplicate requests and add the customer's region from ``customers``, if any."""
    distinct_requests = _flag_sensitive_requests(requests).drop("request_ts").distinct()
    regions = customers.select(KEY, REGION)
    return look_up(
        distinct_requests, regions, KEY, spread_by="request_id", like=requests
    )


def requests_with_region_as_of(
    requests: DataFrame, log_with_region: DataFrame
) -> DataFrame:
    """Deduplicate requests and add the customer's region as of the request time, if any.

    ``log_with_region`` contains the full load and the changes, with a region on each row.
    """
    region_history = log_with_region.select(
        KEY, *CHANGE_ORDER, F.when(is_live(), F.col(REGION)).alias(REGION)
    )
    joined = as_of_join(
        _flag_sensitive_requests(requests),
        region_history,
        KEY,
        ("request_ts", "request_id"),
        CHANGE_ORDER,
    )
    return joined.withColumn(REGION, F.col("state")[REGION]).drop("state")


def _flag_sensitive_requests(requests: DataFrame) -> DataFrame:
    """Replace each request's column list with a flag for whether any column is sensitive."""
    overlaps = F.arrays_overlap("column_names", F.lit(list(LAKE_SENSITIVE_COLUMNS)))
    asks_sensitive = overlaps.eqNullSafe(True).alias("asks_sensitive")
    return requests.select(
        "request_id", "request_ts", *USER_TABLE_KEYS, KEY, asks_sensitive
    )


def with_decision(requests: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Add a ``decision`` column: ``no_table``, ``no_row``, ``no_column`` or ``allowed``.

    ``requests`` must already have a region. A request without a customer key is covered by all of
    the user's grants on the table.
    """
    joined = requests.join(
        broadcast_if_small(aggregate_table_permissions(entitlements)),
        USER_TABLE_KEYS,
        "left",
    )
    return joined.select(*requests.columns, _access_decision())


def with_decision_as_of(requests: DataFrame, timeline: DataFrame) -> DataFrame:
    """Like :func:`with_decision`, but use the permissions in effect at ``request_ts``.

    ``timeline`` is the materialized output of :func:`build_permissions_timeline`. Each request
    matches at most one interval, so no aggregation is needed after the join.
    """
    permissions = timeline.withColumnsRenamed(
        {"user_name": "holder", "table_name": "granted"}
    )
    keys_match = (F.col("user_name") == F.col("holder")) & (
        F.col("table_name") == F.col("granted")
    )
    request_ts = F.col("request_ts")
    in_interval = (F.col("valid_from") <= request_ts) & (request_ts < F.col("valid_to"))
    joined = requests.join(
        broadcast_if_small(permissions), keys_match & in_interval, "left"
    )
    return joined.select(*requests.columns, _access_decision())


def _access_decision() -> Column:
    """Build the ``decision`` column for requests left-joined to their table permissions."""
    is_table_request = F.col(KEY).isNull()
    sees_sensitive = _covers_region("all_sensitive", "sensitive_regions") | (
        is_table_request & (F.size("sensitive_regions") > 0)
    )
    return (
        F.when(F.col("all_rows").isNull(), "no_table")
        .when(~is_table_request & ~_covers_region("all_rows", "regions"), "no_row")
        .when(F.col("asks_sensitive") & ~sees_sensitive, "no_column")
        .otherwise("allowed")
        .alias("decision")
    )


def entitlement_usage(requests: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Count the requests covered by each entitlement, to identify unused entitlements.

    ``requests`` must already have a region. They are pre-aggregated per user, table and region,
    so both sides of the join are about the size of the access policy.
    """
    request_counts = requests.groupBy(
        *USER_TABLE_KEYS,
        F.col(KEY).isNull().alias("whole_table"),
        F.col(REGION).alias("asked_region"),
    ).agg(
        F.count("*").alias("requests"),
        F.count_if("asks_sensitive").alias("sensitive_requests"),
        F.max("request_ts").alias("last_request"),
    )
    region = F.col(REGION)
    is_covered = (
        region.isNull() | F.col("whole_table") | (F.col("asked_region") == region)
    )
    return (
        entitlements.join(request_counts, USER_TABLE_KEYS, "left")
        .groupBy(*USER_TABLE_KEYS, REGION, "sees_sensitive")
        .agg(
            sum_where(is_covered, F.col("requests")).alias("num_requests"),
            sum_where(is_covered, F.col("sensitive_requests")).alias(
                "num_sensitive_requests"
            ),
            F.max(F.when(is_covered, F.col("last_request"))).alias("last_request_ts"),
        )
    )
