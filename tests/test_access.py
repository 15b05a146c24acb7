"""Tests for role-based views of the lake. All users and grants are synthetic."""

import pytest
from pyspark.sql import functions as F

from lakeline.jobs.views import RoleViews, build_lake_tables
from lakeline.plans.access import SENSITIVE_COLUMNS, select_allowed_columns
from lakeline.queries import inputs
from lakeline.schema import (
    ACCESS_GRANT,
    CITY,
    CUSTOMER_CHANGE,
    GROUP_MEMBER,
    SOURCE_CUSTOMER,
)
from lakeline.sources.registry import load
from tests.made_up import (
    CITIES,
    VALID_PHONE,
    make_change,
    customer,
    create_df,
    make_row,
)

MEMBERS = [
    ("mia", "marketing"),
    ("otto", "serra"),
    ("otto", "serra"),
    ("otto", "costa"),
    ("gus", "guests"),
]
GRANTS = [
    ("group", "marketing", "gold_aggregates", None, False),
    ("group", "serra", "gold_customers", "Serra", True),
    ("group", "costa", "gold_customers", "Costa", False),
    ("user", "otto", "gold_customers", "Serra", False),
    ("user", "tess", "bronze", None, True),
    ("user", "tess", "silver", None, False),
    ("user", "guests", "silver", None, True),
]


def policy(spark, grants=GRANTS) -> RoleViews:
    customers = [
        customer(1),
        customer(2, nm_pais_cliente="Sul"),
        customer(3, nm_pais_cliente=None),
    ]
    tables = build_lake_tables(
        create_df(spark, customers, SOURCE_CUSTOMER),
        create_df(spark, [make_change(1, 1)], CUSTOMER_CHANGE),
        create_df(spark, CITIES, CITY),
        inputs.RUN_DATE,
    )
    members_df = create_df(
        spark, [make_row(GROUP_MEMBER, *row) for row in MEMBERS], GROUP_MEMBER
    )
    grant_rows = [
        make_row(ACCESS_GRANT, grant_id, *row) for grant_id, row in enumerate(grants)
    ]
    return RoleViews(tables, members_df, create_df(spark, grant_rows, ACCESS_GRANT))


def test_marketing_sees_aggregates_without_sensitive_columns(spark):
    views = policy(spark).views_of("mia")
    assert list(views) == ["gold_aggregates"] and views["gold_aggregates"].count() == 3
    assert not set(views["gold_aggregates"].columns) & set(SENSITIVE_COLUMNS)


def test_overlapping_grants_return_each_row_once_and_mask_ungranted_phones(spark):
    view_df = policy(spark).views_of("otto")["gold_customers"]
    phones = view_df.select("cod_cliente", "num_telefone_cliente").collect()
    assert sorted(phones) == [(1, VALID_PHONE), (2, None)]


def test_only_all_rows_grant_covers_customers_without_region(spark):
    views = policy(spark).views_of("tess")
    assert views["silver"].agg(
        F.count("*"), F.count("num_telefone_cliente")
    ).first() == (3, 0)
    assert views["bronze"].first().telefone_cliente == VALID_PHONE


@pytest.mark.parametrize("user", ["gus", "nobody"])
def test_user_without_grants_gets_no_views(spark, user):
    assert policy(spark).views_of(user) == {} and policy(spark).publish(user) == []


def test_revoking_grant_drops_published_view(spark):
    assert policy(spark).publish("tess") == ["tess_bronze", "tess_silver"]
    assert spark.table("tess_silver").count() == 3
    policy(spark, GRANTS[:5]).publish("tess")
    assert spark.catalog.tableExists("tess_bronze") and not spark.catalog.tableExists(
        "tess_silver"
    )


@pytest.mark.parametrize(
    "users", [["ana", "ANA", "Ana", "a`na"], ["Ana", "a`na", "ANA", "ana"]]
)
def test_usernames_differing_only_in_case_get_separate_views(spark, users):
    grants = [
        ("user", "ana", "silver", "Serra", False),
        ("user", "ANA", "silver", None, True),
    ]
    role_views = policy(spark, grants)
    view_names = {user: role_views.publish(user) for user in users}
    assert (view_names["ana"], view_names["Ana"], view_names["a`na"]) == (
        ["ana_silver"],
        [],
        [],
    )
    visible_counts = {
        user: spark.table(*view_names[user])
        .agg(F.count("*"), F.count("num_telefone_cliente"))
        .first()
        for user in ("ana", "ANA")
    }
    assert visible_counts == {"ana": (1, 0), "ANA": (3, 3)}


def test_new_column_is_hidden_by_default(spark):
    changes_df = create_df(spark, [make_change(1, 1)], CUSTOMER_CHANGE).withColumn(
        "passport", F.lit("X")
    )
    assert "passport" not in select_allowed_columns(changes_df).columns
    role_views = policy(spark)
    role_views.tables["bronze"] = role_views.tables["bronze"].withColumn(
        "passport", F.lit("X")
    )
    assert "passport" not in role_views.views_of("tess")["bronze"].columns


def test_report_matches_view_row_counts(spark, odd_dir):
    source_dfs = inputs.full_load(spark, odd_dir), inputs.load_customer_changes(
        spark, odd_dir
    )
    tables = build_lake_tables(
        *source_dfs, inputs.cities(spark, odd_dir), inputs.RUN_DATE
    )
    members_df, grants_df = (
        load(spark, odd_dir, name) for name in ("group_members", "access_grants")
    )
    role_views = RoleViews(tables, members_df, grants_df)
    report = role_views.run().collect()
    for user in ("u0002", "ops"):
        reported_counts = {
            row.table_name: row.visible_rows for row in report if row.user_name == user
        }
        assert reported_counts == {
            name: view.count() for name, view in role_views.views_of(user).items()
        }
