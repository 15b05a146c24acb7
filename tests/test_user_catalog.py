"""Test the persistent user views from separate sessions with simulated logins."""

import random
import time
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import product

import pytest

from lakeline.jobs.views import RoleViews
from lakeline.plans.access import (
    PERIOD_COLUMNS,
    resolve_entitlement_periods,
    build_permissions_timeline,
)
from lakeline.queries import inputs
from lakeline.schema import ACCESS_GRANT, CUSTOMER_CHANGE, GROUP_MEMBER
from lakeline.sources.registry import load
from lakeline.streaming.refresh import Lake
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import make_change, create_df, make_row
from tests.physical import get_executed_plan_nodes, count_shuffled_rows


@contextmanager
def logged_in(spark, login: str):
    """Yield a new session with the current user set to ``login``, as an SQL gateway would."""
    current_user = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.CurrentUserContext"
    ).CURRENT_USER()
    current_user.set(login)
    try:
        yield spark.newSession()
    finally:
        current_user.remove()


@pytest.fixture(scope="module")
def lake(spark, odd_dir, tmp_path_factory):
    """Publish a lakehouse in its own database, then apply an update without publishing it."""
    database = inputs.unique_table_name("lake")
    cities = inputs.cities(spark, odd_dir)
    spark.sql(f"CREATE DATABASE {database}")
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")), f"{database}.")
    lake.bronze["customer"].append(inputs.load_customer_changes(spark, odd_dir), 0)
    lake.refresh(inputs.full_load(spark, odd_dir), cities, inputs.RUN_DATE)
    lake.user_catalog().publish()
    lake.bronze["customer"].append(
        create_df(spark, [make_change(9_999, 4711, "I")], CUSTOMER_CHANGE), 1
    )
    lake.update_silver(inputs.full_load(spark, odd_dir))
    lake.update_gold(cities, inputs.RUN_DATE)
    return lake


def test_shared_views_enforce_grants_per_login(spark, lake, odd_dir):
    policy = [load(spark, odd_dir, name) for name in ("group_members", "access_grants")]
    catalog = lake.user_catalog()
    catalog.set_policy(*policy)
    role_views = RoleViews(lake.granted_tables(inputs.cities(spark, odd_dir)), *policy)
    for login in ("u0001", "u0002", "ops", "U0002"):
        expected = {
            table: collect_rows(view)
            for table, view in role_views.views_of(login).items()
        }
        assert any(expected.values()) == (login != "U0002")
        with logged_in(spark, login) as session:
            for table in catalog.tables:
                actual = collect_rows(session.table(catalog.view_name(table)))
                assert_same_rows(actual, expected.get(table, []))


def test_revocation_applies_immediately_to_open_sessions(spark, lake):
    catalog = lake.user_catalog()
    team_members = [make_row(GROUP_MEMBER, "lia", "team")]
    global_grant = make_row(
        ACCESS_GRANT, 1, "user", "lia", "gold_customers", None, False
    )
    regional_grant = make_row(
        ACCESS_GRANT, 2, "group", "team", "gold_customers", "Serra", True
    )
    query = f"""SELECT count(*) > 0, collect_set(nm_regiao) FILTER (WHERE nr_cpf IS NOT NULL)
                   FROM {catalog.view_name('gold_customers')}"""
    cases = [
        (team_members, [global_grant, regional_grant], (True, ["Serra"])),
        ([], [global_grant, regional_grant], (True, [])),
        (team_members, [], (False, [])),
    ]
    with logged_in(spark, "lia") as session:
        for members, grants, expected in cases:
            policy = create_df(spark, members, GROUP_MEMBER), create_df(
                spark, grants, ACCESS_GRANT
            )
            catalog.set_policy(*policy)
            assert session.sql(query).first() == expected


def test_grants_activate_and_expire_automatically_in_any_time_zone(spark, lake):
    catalog = lake.user_catalog()
    cutover = datetime.now(UTC) + timedelta(seconds=12)
    cutover_sql = f"TIMESTAMP_NTZ '{cutover.replace(tzinfo=None)}'"
    grants = spark.sql(f"""
        SELECT 'user' AS grantee_type, 'silver' AS table_name, string(NULL) AS nm_regiao,
               FALSE AS sees_sensitive, *
        FROM VALUES ('lia', {cutover_sql} - INTERVAL 1 HOUR, {cutover_sql}), ('rui', {cutover_sql}, NULL)
            AS periods (grantee, valid_from, valid_to)""")
    catalog.set_policy(create_df(spark, [], GROUP_MEMBER), grants)

    def has_visible_rows(login: str, time_zone: str) -> bool:
        with logged_in(spark, login) as session:
            session.conf.set("spark.sql.session.timeZone", time_zone)
            return not session.table(catalog.view_name("silver")).isEmpty()

    before = has_visible_rows("lia", "Asia/Tokyo"), has_visible_rows(
        "rui", "Asia/Tokyo"
    )
    if (remaining_seconds := (cutover - datetime.now(UTC)).total_seconds()) <= 0:
        pytest.skip(
            "the machine was too slow to read the views before the grants changed"
        )
    time.sleep(remaining_seconds)
    after = has_visible_rows("lia", "America/Lima"), has_visible_rows(
        "rui", "America/Lima"
    )
    assert (before, after) == ((True, False), (False, True))


def test_permissions_timeline_resolves_overlapping_periods(spark):
    rng = random.Random(0)
    days = [datetime(2025, 6, day) for day in range(1, 16)]

    def generate_periods(count: int, *choices: list) -> list[tuple]:
        bound_choices = [days, [*days, None]]
        return [
            tuple(map(rng.choice, [*choices, *bound_choices])) for _ in range(count)
        ]

    members = generate_periods(25, ["a", "b", "c"], ["a", "team"]) * 2
    grantee_types = ["user", "group"]
    regions = [None, "Serra", "Vale"]
    grants = generate_periods(
        50,
        grantee_types,
        ["a", "b", "team"],
        ["bronze", "silver"],
        regions,
        [False, True],
    )
    period_ddl = "valid_from timestamp_ntz, valid_to timestamp_ntz"
    grant_ddl = (
        "grantee_type string, grantee string, table_name string, nm_regiao string"
    )
    entitlements_df = resolve_entitlement_periods(
        spark.createDataFrame(
            members, f"user_name string, group_name string, {period_ddl}"
        ),
        spark.createDataFrame(
            grants, f"{grant_ddl}, sees_sensitive boolean, {period_ddl}"
        ),
    )
    timeline_df = build_permissions_timeline(entitlements_df)
    timeline = timeline_df.select(
        *timeline_df.drop(*PERIOD_COLUMNS).columns, *PERIOD_COLUMNS
    ).collect()
    assert len(timeline) > 20

    def filter_active_at(rows: list[tuple], day: datetime) -> list[tuple]:
        return [row[:-2] for row in rows if row[-2] <= day < (row[-1] or datetime.max)]

    def get_expected_permissions(user: str, table: str, day: datetime) -> list[tuple]:
        groups = [
            ("group", group)
            for name, group in filter_active_at(members, day)
            if name == user
        ]
        user_grants = [
            g
            for g in filter_active_at(grants, day)
            if g[:2] in [("user", user), *groups]
        ]
        visible = {region for *_, name, region, _ in user_grants if name == table}
        unmasked = {
            region
            for *_, name, region, sensitive in user_grants
            if name == table and sensitive
        }
        row = (
            user,
            table,
            None in visible,
            None in unmasked,
            visible - {None},
            unmasked - {None},
        )
        return [row] if visible else []

    user_table_pairs = list(product(["a", "b", "c", "team"], ["bronze", "silver"]))
    for day in days:
        actual = sorted(
            (*row[:4], set(row[4]), set(row[5]))
            for row in filter_active_at(timeline, day)
        )
        assert actual == [
            row
            for pair in user_table_pairs
            for row in get_expected_permissions(*pair, day)
        ]


def test_full_access_read_excludes_unpublished_rows_and_avoids_shuffle(spark, lake):
    catalog = lake.user_catalog()
    grants = [
        make_row(ACCESS_GRANT, 1, "user", "lia", table, None, True)
        for table in catalog.tables
    ]
    logins = spark.sql("SELECT current_user() AS login, 'lia' AS user_name")
    catalog.set_policy(
        create_df(spark, [], GROUP_MEMBER),
        create_df(spark, grants, ACCESS_GRANT),
        logins,
    )
    for table in ("bronze", "silver", "gold_customers"):
        view = spark.newSession().table(catalog.view_name(table))
        keys = {row.cod_cliente for row in view.collect()}
        assert (
            keys
            and 4711 not in keys
            and count_shuffled_rows(get_executed_plan_nodes(view)) == 0
        )
    assert lake.gold_customers.read().filter("cod_cliente = 4711").count() == 1
