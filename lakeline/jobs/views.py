"""Per-user, access-controlled views of the lake's tables."""

import hashlib
import re
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.functions.values import explode_rows
from lakeline.operators.ranking import count_per_key
from lakeline.plans.access import (
    resolve_entitlements,
    region_sizes,
    build_user_views,
    count_visible_rows,
)
from lakeline.plans.changes import current_state
from lakeline.plans.geography import with_region
from lakeline.plans.gold import aggregate_customers, enrich_customers
from lakeline.plans.layers import nullify_malformed_phone, normalise
from lakeline.schema import PERSON_TYPE, REGION
from lakeline.sources.catalog import identifier


def view_name(user: str, table: str) -> str:
    """Return ``<user>_<table>``, adding a hash of the user name unless it is lowercase alphanumeric.

    The catalog is case-insensitive but grants are not, so ``ana`` and ``ANA`` must not share a view.
    """
    if re.fullmatch("[a-z0-9]+", user):
        return f"{user}_{table}"
    sanitised_user = re.sub("[^a-z0-9]", "", user.lower())
    return f"{sanitised_user}_{hashlib.sha256(user.encode()).hexdigest()[:16]}_{table}"


def build_lake_tables(
    full_load: DataFrame, changes: DataFrame, cities: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    """Build the tables referenced by grants from the replicated source, each with a region column."""
    silver = nullify_malformed_phone(normalise(current_state(full_load, changes)))
    customers = enrich_customers(silver, cities, as_of)
    return {
        "bronze": with_region(changes, cities),
        "silver": with_region(silver, cities),
        "gold_customers": customers,
        "gold_aggregates": aggregate_customers(customers),
    }


def count_rows_by_region(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per region for :func:`build_lake_tables`, scanning the current customers once."""
    group_counts = count_per_key(tables["silver"], [REGION, PERSON_TYPE], "customers")
    customer_count = F.col("customers")
    one = F.lit(1).cast("bigint")
    row_counts = {
        "silver": customer_count,
        "gold_customers": customer_count,
        "gold_aggregates": one,
    }
    derived_counts = group_counts.select(
        REGION,
        explode_rows(
            [{"table_name": F.lit(name), "rows": n} for name, n in row_counts.items()]
        ),
    )
    return derived_counts.unionByName(region_sizes({"bronze": tables["bronze"]}))


class RoleViews:
    """Applies a role-based access policy to the lake's tables."""

    def __init__(
        self, tables: Mapping[str, DataFrame], members: DataFrame, grants: DataFrame
    ):
        self.tables = tables
        self.held = resolve_entitlements(members, grants)

    def views_of(self, user: str) -> dict[str, DataFrame]:
        """Return views of only those tables on which ``user`` has a grant."""
        return build_user_views(self.tables, self.held, user)

    def publish(self, user: str) -> list[str]:
        """Register the user's temporary views under :func:`view_name` and return their names.

        Previously published views are dropped if the user no longer has a grant on the table.
        """
        views, published = self.views_of(user), []
        for table in self.tables:
            name = view_name(user, table)
            if table in views:
                views[table].createOrReplaceTempView(identifier(name))
                published.append(name)
            else:
                self.held.sparkSession.catalog.dropTempView(name)
        return published

    def run(
        self, users: Iterable[str] = (), sizes: DataFrame | None = None
    ) -> DataFrame:
        """Publish views for ``users`` and return visible row counts for every user and table.

        Pass per-region row counts as ``sizes`` when that is cheaper than counting each table.
        """
        for user in users:
            self.publish(user)
        return count_visible_rows(self.tables, self.held, sizes)
