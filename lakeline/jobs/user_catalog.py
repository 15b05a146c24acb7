"""Persistent views that enforce row-level security and column masking for SQL and BI users.

Each table has one view, shared by all users. The view is plain SQL that looks up ``current_user()``
in the stored policy at query time, so it does not depend on this code and policy changes apply to
the next query. Time-bound grants and memberships also start and expire without running a job.
The views offer no protection against users with direct access to the underlying tables or files.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.plans.access import (
    NON_SENSITIVE_COLUMNS,
    SENSITIVE_COLUMNS,
    resolve_entitlement_periods,
    build_permissions_timeline,
)
from lakeline.schema import ACCESS_GRANT, GROUP_MEMBER, REGION
from lakeline.sources import catalog
from lakeline.sources.catalog import identifier, quote_literal
from lakeline.sources.versioned import VersionedTable, create_empty_df

# Query time in UTC, so users cannot shift it by changing the session time zone.
_NOW_SQL = "timestampadd(MICROSECOND, unix_micros(current_timestamp()), TIMESTAMP_NTZ '1970-01-01')"
_ACTIVE_GRANT_SQL = f"valid_from <= {_NOW_SQL} AND {_NOW_SQL} < valid_to"


class UserCatalog:
    """Manages the ``<prefix>my_<table>`` views and their access policy, ``<prefix>access_rights``.

    ``tables`` maps each table name used in grants to a SQL query returning its rows and region.
    """

    def __init__(
        self, spark: SparkSession, path: str, prefix: str, tables: Mapping[str, str]
    ):
        self.spark = spark
        self.prefix = prefix
        self.tables = tables
        self.rights = VersionedTable(spark, path)
        self.rights_name = f"{prefix}access_rights"

    def view_name(self, table: str) -> str:
        """Return the catalog name of the restricted view of ``table``."""
        return f"{self.prefix}my_{table}"

    def set_policy(
        self, members: DataFrame, grants: DataFrame, logins: DataFrame | None = None
    ) -> None:
        """Atomically replace all memberships and grants, including for open sessions.

        By default, a login maps to the user with exactly the same name. If ``logins`` (``login``,
        ``user_name``) is given, a login instead gets the combined entitlements of its users, and
        unlisted logins get none. Memberships and grants with ``valid_from`` and ``valid_to`` apply
        only within that period.
        """
        entitlements = resolve_entitlement_periods(members, grants)
        if logins is not None:
            entitlements = entitlements.join(
                logins.select("login", "user_name"), "user_name"
            )
            entitlements = entitlements.withColumn("user_name", F.col("login"))
        self.rights.replace(
            build_permissions_timeline(entitlements).withColumnRenamed(
                "user_name", "login"
            )
        )
        catalog.publish(self.rights_name, self.rights, _ACTIVE_GRANT_SQL)

    def timeline(self) -> DataFrame:
        """Return each login's permissions over time for auditing, keyed by ``user_name``."""
        return self.rights.read().withColumnRenamed("login", "user_name")

    def publish(self) -> list[str]:
        """Create the views and return their names. The views are empty until a policy is set.

        There is no need to republish after a refresh, a policy change or column type widening.
        Columns added to the source stay hidden.
        """
        if not self.rights.exists():
            self.set_policy(
                create_empty_df(self.spark, GROUP_MEMBER),
                create_empty_df(self.spark, ACCESS_GRANT),
            )
        catalog.publish(self.rights_name, self.rights, _ACTIVE_GRANT_SQL)
        for table in self.tables:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.view_name(table)} WITH SCHEMA TYPE EVOLUTION "
                f"AS {self._restricted(table)}"
            )
        return [self.view_name(table) for table in self.tables]

    def _restricted(self, table: str) -> str:
        """Build the query that applies row filtering and column masking to ``table``.

        A user has at most one active permissions row per table, so a filter can replace a join.
        """
        user_filter = f"login = current_user() AND table_name = {quote_literal(table)}"

        def build_access_predicate(all_regions_col: str, regions_col: str) -> str:
            return (
                f"((SELECT {all_regions_col} FROM {self.rights_name} WHERE {user_filter}) OR "
                f"array_contains((SELECT {regions_col} FROM {self.rights_name} WHERE {user_filter}), {REGION}))"
            )

        def mask_if_sensitive(name: str) -> str:
            if name not in SENSITIVE_COLUMNS:
                return identifier(name)
            can_unmask = build_access_predicate("all_sensitive", "sensitive_regions")
            return f"CASE WHEN {can_unmask} THEN {identifier(name)} END AS {identifier(name)}"

        source_sql = self.tables[table]
        allowed_columns = [
            n
            for n in self.spark.sql(source_sql).columns
            if n in (*NON_SENSITIVE_COLUMNS, *SENSITIVE_COLUMNS)
        ]
        select_list = ", ".join(map(mask_if_sensitive, allowed_columns))
        return f"SELECT {select_list} FROM ({source_sql}) WHERE {build_access_predicate('all_rows', 'regions')}"
