"""Tests for bucketed replica tables and source schema evolution."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType

from lakeline.jobs.replication import Replica
from lakeline.queries.inputs import RUN_DATE, unique_table_name
from lakeline.schema import CITY, CUSTOMER_CHANGE, KEY, SOURCE_CUSTOMER, record
from lakeline.sources import bucketed, catalog, versioned
from lakeline.sources.bucketed import (
    get_required_bucket_count,
    publish_views_atomically,
)
from lakeline.sources.layouts import find_common_type
from lakeline.streaming.landing import ingest_files
from lakeline.streaming.refresh import Lake
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import CITIES, make_change, create_df, write_parquet_file
from tests.physical import (
    get_executed_plan_nodes,
    count_scanned_rows,
    count_shuffled_rows,
    count_rows_per_file,
    without_broadcasts,
)


def updates(spark, keys: range, change_id: int, *value_exprs: str):
    header_exprs = (
        f"{change_id}L AS change_id",
        "'U' AS op",
        "TIMESTAMP_NTZ '2025-06-01' AS change_ts",
    )
    keys_df = spark.range(keys.start, keys.stop, keys.step)
    return keys_df.selectExpr(*header_exprs, f"id AS {KEY}", *value_exprs)


@pytest.fixture
def replica(spark, tmp_path):
    """Create a replica with 10,000 base rows and two change batches that outnumber them."""
    replica = Replica(spark, str(tmp_path / "it's a {table}"), buckets=5)
    replica.load(spark.range(10_000).selectExpr(f"id AS {KEY}", "0 AS value"))
    replica.merge(updates(spark, range(5_000, 20_000), 1, "1 AS value"))
    replica.merge(updates(spark, range(0, 20_000, 2), 2, "2 AS value"))
    return replica


def test_read_scans_once_without_shuffle_despite_large_batches(spark, replica):
    view_name = unique_table_name("mirror")
    publish_views_atomically({view_name: replica.table}, f"{view_name}_published")
    replica.table.stage(replica.table.stored())
    for df in (replica.read(), spark.newSession().table(view_name)):
        plan_nodes = get_executed_plan_nodes(df)
        assert not any("Exchange" in node.nodeName() for node in plan_nodes)
        assert count_scanned_rows(plan_nodes) == 35_000
        assert dict(df.groupBy("value").count().collect()) == {
            0: 2_500,
            1: 7_500,
            2: 10_000,
        }


def test_lookup_shuffles_keys_but_not_stored_rows(spark, replica):
    with without_broadcasts(spark):
        matched_df = replica.table.of_keys(updates(spark, range(4_999, 5_002), 3))
        assert count_shuffled_rows(get_executed_plan_nodes(matched_df)) <= 6
    assert sorted(matched_df.select(KEY, "value").collect()) == [
        (4_999, 0),
        (5_000, 2),
        (5_001, 1),
    ]


def test_selective_lookup_skips_most_of_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "LARGE_BYTES", 1_000_000)
    replica = Replica(spark, str(tmp_path), buckets=2)
    replica.load(spark.range(2_000_000).selectExpr(f"id AS {KEY}"))
    matched_df = replica.table.of_keys(updates(spark, range(7, 2_000_000, 900_000), 1))
    assert (
        count_scanned_rows(get_executed_plan_nodes(matched_df)) <= 120_000
        and matched_df.count() == 3
    )


def test_each_write_adds_one_sorted_file_per_bucket(spark, tmp_path, replica):
    assert len(count_rows_per_file(tmp_path)) == 15
    file_keys_df = (
        replica.table.stored().groupBy(F.input_file_name()).agg(F.collect_list(KEY))
    )
    assert all(keys == sorted(keys) for _, keys in file_keys_df.collect())


def test_table_keeps_data_and_bucket_count_after_catalog_entry_is_dropped(
    spark, replica
):
    for table_name in replica.table._registered:
        spark.sql(f"DROP TABLE {table_name}")
    reopened = Replica(spark, replica.table.folder.path, buckets=7)
    reopened.merge(updates(spark, range(1, 2), 3, "3 AS value"))
    assert reopened.table.buckets == 5 and reopened.read().count() == 20_000


def test_incremental_read_scans_only_rows_written_after_revision(spark, replica):
    revision = replica.table.revision()
    replica.table.compact()
    assert replica.table.written_since(revision).count() == 0
    replica.merge(updates(spark, range(3), 3, "3 AS value"))
    assert (
        count_scanned_rows(
            get_executed_plan_nodes(replica.table.written_since(revision))
        )
        == 3
    )


def test_rebucketing_preserves_rows_tombstones_and_revision(spark, replica):
    replica.merge(updates(spark, range(10), 4).withColumn("op", F.lit("D")))
    rows_before = sorted(replica.read().collect())
    revision = replica.table.revision()
    staged = replica.table.stage(replica.table.stored().limit(1))
    replica.table.rebucket(7)
    assert (replica.table.buckets, replica.table.revision()) == (7, revision)
    with pytest.raises(ValueError, match="rebucketed"):
        replica.table.merge_combined(staged)

    replica.merge(updates(spark, range(10), 3, "3 AS value"))
    assert count_shuffled_rows(get_executed_plan_nodes(replica.read())) == 0
    assert sorted(replica.read().collect()) == rows_before


def test_required_bucket_count_increases_only_after_fourfold_growth(
    replica, monkeypatch
):
    for ideal_buckets, expected_buckets in ((1, 5), (19, 5), (20, 20), (33, 33)):
        monkeypatch.setattr(
            bucketed, "BUCKET_BYTES", replica.table.stored_bytes() // ideal_buckets
        )
        assert get_required_bucket_count([replica.table]) == expected_buckets


def test_view_returns_all_rows_while_rebucketed_table_is_published(
    spark, replica, monkeypatch
):
    view_name = unique_table_name("mirror")
    row_counts = []
    publish_views_atomically({view_name: replica.table}, f"{view_name}_published")
    replica.table.rebucket(3)
    replica.merge(updates(spark, range(19_990, 20_010), 3, "3 AS value"))
    assert replica.table.read_published().count() == 20_000

    def define_view_and_count(*args, original_define_view=catalog.define_view):
        original_define_view(*args)
        row_counts.append(spark.table(view_name).count())

    monkeypatch.setattr(catalog, "define_view", define_view_and_count)
    publish_views_atomically({view_name: replica.table}, f"{view_name}_published")
    assert row_counts == [20_000, 20_010, 20_010]
    with without_broadcasts(spark):
        assert (
            count_shuffled_rows(
                get_executed_plan_nodes(
                    spark.table(view_name).join(replica.read(), KEY, "semi")
                )
            )
            == 0
        )


def test_view_excludes_files_from_previously_published_versions(spark, replica):
    view_name = unique_table_name("mirror")
    for _ in range(4):
        replica.table.replace(replica.table.combined())
        publish_views_atomically({view_name: replica.table}, f"{view_name}_published")
    assert len(spark.table(view_name).inputFiles()) == replica.table.buckets


def test_stale_view_definition_returns_all_rows_or_raises(spark, replica):
    view_name = unique_table_name("mirror")
    publish_views_atomically({view_name: replica.table}, f"{view_name}_published")
    describe_df = spark.sql(f"DESCRIBE EXTENDED {view_name}").filter(
        "col_name = 'View Text'"
    )
    view_sql = describe_df.first().data_type
    replica.table.compact()
    publish_views_atomically({view_name: replica.table}, f"{view_name}_published")
    assert spark.sql(view_sql).count() == 20_000
    replica.table.rebucket(3)
    publish_views_atomically({view_name: replica.table}, f"{view_name}_published")
    with pytest.raises(Exception, match="rebucketed meanwhile"):
        spark.sql(view_sql).count()


@pytest.mark.parametrize(
    ("one", "other", "wider"),
    [
        ("int", "bigint", "bigint"),
        ("tinyint", "smallint", "smallint"),
        ("int", "float", "double"),
        ("decimal(9,2)", "decimal(5,4)", "decimal(11,4)"),
        ("decimal(38,0)", "decimal(5,4)", None),
        ("bigint", "double", None),
        ("date", "string", None),
    ],
)
def test_types_are_widened_only_when_lossless(spark, one, other, wider):
    one = DataType.fromDDL(one)
    other = DataType.fromDDL(other)
    assert (
        find_common_type(one, other)
        == find_common_type(other, one)
        == (wider and DataType.fromDDL(wider))
    )


def test_existing_files_are_read_with_widened_types(spark, tmp_path):
    replica = Replica(spark, str(tmp_path))
    literal_rows = [
        ("1Y", "float(0.5)", "1.25", "7"),
        ("3000000000L", "0.1D", "1000.125", "0.5D"),
    ]
    for key, literals in enumerate([*literal_rows, literal_rows[0]]):
        value_exprs = (
            f"{literal} AS {name}" for name, literal in zip("abcd", literals)
        )
        replica.merge(updates(spark, range(key, key + 1), key, *value_exprs))
    narrow_row = (1, 0.5, Decimal("1.25"), 7.0)
    wide_row = (3 * 10**9, 0.1, Decimal("1000.125"), 0.5)
    assert replica.read().orderBy(KEY).select(*"abcd").collect() == [
        narrow_row,
        wide_row,
        narrow_row,
    ]


def test_incompatible_key_type_is_rejected(spark, replica):
    with pytest.raises(TypeError, match=KEY):
        replica.merge(updates(spark, range(1), 3).withColumn(KEY, F.lit("C-1")))
    replica.merge(updates(spark, range(1), 3).withColumn(KEY, F.lit(7)))
    assert replica.read().count() == 20_000


def test_type_changes_within_one_ingestion_run_preserve_all_values(spark, tmp_path):
    prefix = unique_table_name("lake") + "_"
    input_dir = tmp_path / "inbox"
    lake = Lake(spark, str(tmp_path / "lake"), prefix)
    birth_date = date(1990, 5, 17)
    base_types = {field.name: field.dataType for field in CUSTOMER_CHANGE}

    def write_change_file(key: int, **values) -> None:
        type_overrides = {
            n: LongType() if isinstance(v, int) else StringType()
            for n, v in values.items()
        }
        write_parquet_file(
            input_dir,
            [make_change(key, key, **values)],
            record(**base_types | type_overrides),
        )

    def ingest_and_refresh() -> None:
        ingest_files(str(input_dir), lake.bronze["customer"]).awaitTermination()
        lake.refresh(
            create_df(spark, [], SOURCE_CUSTOMER),
            create_df(spark, CITIES, CITY),
            RUN_DATE,
        )

    write_change_file(1)
    ingest_and_refresh()
    user_catalog = lake.user_catalog()
    user_catalog.publish()
    write_change_file(2, num_casa_cliente=2**40)
    write_change_file(3)
    write_change_file(4, num_casa_cliente="S/N", dt_nascimento_cliente="N/D")
    write_change_file(5, dt_nascimento_cliente=19900517)
    ingest_and_refresh()

    expected = [
        (1, 7, None, birth_date, None),
        (2, 2**40, None, birth_date, None),
        (3, 7, None, birth_date, None),
        (4, None, '"S/N"', None, '"N/D"'),
        (5, 7, None, None, "19900517"),
    ]
    select_exprs = [
        f"{n}, to_json({n}__variant)"
        for n in ("num_casa_cliente", "dt_nascimento_cliente")
    ]

    def collect_values(table: str) -> list[tuple]:
        return collect_rows(
            spark.sql(f"SELECT {KEY}, {', '.join(select_exprs)} FROM {prefix}{table}")
        )

    assert_same_rows(collect_values("silver_customers"), expected)
    assert_same_rows(collect_values("bronze_customer"), expected)
    lake.bronze["customer"].compact()
    assert_same_rows(collect_values("bronze_customer"), expected)
    assert lake.gold_customers.read().agg(F.max("num_casa_cliente")).first()[0] == 2**40
    for table in ("bronze", "silver", "gold_customers"):
        view_dtypes = dict(spark.table(user_catalog.view_name(table)).dtypes)
        assert (
            view_dtypes["num_casa_cliente"] == "bigint"
            and "variant" not in view_dtypes.values()
        )
