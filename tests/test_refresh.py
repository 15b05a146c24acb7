"""Compare incremental refreshes with full rebuilds across no-op runs, failures and new batches."""

import shutil
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeline.jobs.operations import DailyOperations
from lakeline.jobs.replication import write_full_load
from lakeline.plans import gold
from lakeline.plans.changes import current_state, is_live, live_contacts, timeline
from lakeline.plans.layers import nullify_malformed_phone, normalise
from lakeline.plans.quality import quality_metrics, quality_report
from lakeline.queries import inputs
from lakeline.queries.gold import GOLD_CONTACT_DIRECTORY_SQL, GOLD_OPERATIONS_SQL
from lakeline.queries.inputs import RUN_DATE
from lakeline.schema import (
    BIRTH_DATE,
    CITY,
    CONTACT_CHANGE,
    CUSTOMER_CHANGE,
    KEY,
    SOURCE_CUSTOMER,
)
from lakeline.sources import bucketed, catalog
from lakeline.sources.change_log import ChangeLog, get_consistent_offsets
from lakeline.sources.folders import Folder, CommitLog
from lakeline.sources.layouts import variant_column_name
from lakeline.sources.versioned import MergeTable
from lakeline.streaming.landing import ingest_tables_atomically
from lakeline.streaming.refresh import Lake, QualityThresholdError
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.made_up import (
    CITIES,
    make_change,
    customer,
    create_df,
    generate_edge_case_tables,
)
from tests.physical import (
    get_executed_plan_nodes,
    count_scanned_rows,
    count_shuffled_rows,
    count_rows_per_file,
    without_broadcasts,
)

EDGE_CASE_TABLES = generate_edge_case_tables()


class FakeSourceDatabase:
    """Fake CDC source that feeds a lakehouse and checks its tables against a full rebuild."""

    def __init__(self, spark, base_dir, customers):
        self.spark, self.root = spark, base_dir / "lake"
        self.prefix = f"{inputs.unique_table_name('lake')}_"
        self.full_load = create_df(spark, customers, SOURCE_CUSTOMER)
        self.cities = create_df(spark, CITIES, CITY)
        self.as_of = RUN_DATE
        self.sent = {"customer": [], "contact": []}
        self.landings = 0

    @property
    def lake(self) -> Lake:
        """Return a new Lakehouse instance, simulating a job restart."""
        return Lake(self.spark, str(self.root), self.prefix)

    def feeds(self, rows: dict) -> dict:
        schemas = {"customer": CUSTOMER_CHANGE, "contact": CONTACT_CHANGE}
        return {
            name: create_df(self.spark, records, schemas[name])
            for name, records in rows.items()
        }

    def land(self, **rows) -> None:
        ingest_tables_atomically(self.feeds(rows), self.lake.bronze, self.landings)
        self.landings += 1
        for name, records in rows.items():
            self.sent[name] += records

    def refresh(self, min_valid_share: float = 0.0, **rows) -> None:
        if rows:
            self.land(**rows)
        self.lake.refresh(self.full_load, self.cities, self.as_of, min_valid_share)

    def published(self, name: str):
        return self.spark.table(self.prefix + name)

    def keys(self, name: str) -> list[int]:
        return sorted(row[KEY] for row in self.published(name).collect())

    def assert_equals_a_rebuild(self) -> None:
        changes, contacts = (feeds := self.feeds(self.sent)).values()
        silver = nullify_malformed_phone(
            normalise(current_state(self.full_load, changes))
        )
        versions = timeline(self.full_load, changes).filter(is_live())
        history = versions.dropDuplicates([KEY, "change_id"]).groupBy(KEY)
        history = history.agg(
            F.count("*"), F.min("dt_atualizacao"), F.max("dt_atualizacao")
        )
        contact_counts = live_contacts(contacts).groupBy(KEY).count()
        customers = gold.enrich_customers(silver, self.cities, self.as_of).join(
            history, KEY
        )
        expected_tables = {
            "silver_customers": silver,
            "gold_customers": customers.join(contact_counts, KEY, "left").fillna(
                {"count": 0}
            ),
            "gold_aggregates": gold.aggregate_customers(customers),
            "gold_operations": gold.operations(feeds),
            "quality_metrics": quality_metrics(quality_report(silver, self.as_of)),
        }
        if self.sent["contact"]:
            expected_tables["silver_contacts"] = live_contacts(contacts)
            expected_tables["gold_contacts"] = gold.build_contact_directory(
                silver, contacts
            )
        for name, expected_df in expected_tables.items():
            actual_df = self.published(name).drop(variant_column_name(BIRTH_DATE))
            assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def contact(change_id: int, contact_id: int, customer_id: int, op: str = "I") -> dict:
    fields = {"tp_contato": "EMAIL", "ds_contato": f"{contact_id}@mail.example"}
    return {
        **make_change(change_id, customer_id, op),
        "cod_contato": contact_id,
        **fields,
    }


@pytest.fixture
def source(spark, tmp_path):
    return FakeSourceDatabase(spark, tmp_path, [customer(1), customer(2)])


def test_refresh_matches_full_rebuild_across_compactions_and_restatements(
    spark, tmp_path, odd_dir
):
    source = FakeSourceDatabase(spark, tmp_path, EDGE_CASE_TABLES["customer_full_load"])
    source.refresh()
    assert len(source.keys("gold_customers")) == len(
        EDGE_CASE_TABLES["customer_full_load"]
    )
    for batch in range(3):
        source.refresh(
            customer=EDGE_CASE_TABLES["customer_cdc"][batch::3],
            contact=EDGE_CASE_TABLES["contact_cdc"][batch::3],
        )
        source.assert_equals_a_rebuild()
        if batch == 1:
            lake = source.lake
            for table in (
                *lake.gold_customers.sources.values(),
                *lake.tables().values(),
            ):
                table.compact()
            source.as_of, source.cities = date(2025, 3, 14), create_df(
                spark, CITIES[2:], CITY
            )
    assert_matches_sql(
        source.lake.gold_contacts.read(), GOLD_CONTACT_DIRECTORY_SQL, odd_dir
    )
    assert_matches_sql(source.lake.gold_operations.read(), GOLD_OPERATIONS_SQL, odd_dir)


def test_gold_does_not_scan_value_columns_of_older_silver_files(spark, tmp_path):
    source = FakeSourceDatabase(
        spark, tmp_path, [customer(key) for key in range(2_000)]
    )
    source.refresh(customer=[make_change(50, 1), make_change(51, 2, "D")])
    late_changes = [make_change(10, 1, nm_cliente="Outranked"), make_change(11, 2)]
    source.land(
        customer=[
            *late_changes,
            make_change(60, 3, nm_cliente="Ana"),
            make_change(61, 4, "D"),
        ]
    )
    source.lake.update_silver(source.full_load)
    source.land(customer=[make_change(20, 3, nm_cliente="Outranked")])
    source.lake.update_silver(source.full_load)
    plan = get_executed_plan_nodes(
        source.lake.gold_customers.changed_customers(source.cities, RUN_DATE)
    )
    nodes_with_name_column = [
        node for node in plan if "nm_cliente" in node.schema().fieldNames()
    ]
    # The limit allows for the gold rows and the new changes, but not the 2,000 silver rows too.
    assert 0 < count_scanned_rows(nodes_with_name_column) < 2_100
    source.refresh()
    source.assert_equals_a_rebuild()


def test_writes_and_shuffles_scale_with_batch_size_and_noop_run_writes_nothing(
    spark, tmp_path
):
    source = FakeSourceDatabase(
        spark, tmp_path, [customer(key) for key in range(20_000)]
    )
    source.refresh(
        customer=[], contact=[contact(key, key, key) for key in range(20_000)]
    )
    files = set(source.root.rglob("*"))
    source.refresh()
    assert set(source.root.rglob("*")) == files

    reassigned_contacts = [
        contact(10**6 + key, key, key + 1, "U") for key in range(7, 20_000, 200)
    ]
    source.land(
        customer=[make_change(key, key) for key in range(0, 20_000, 100)],
        contact=reassigned_contacts,
    )
    counts_before = count_rows_per_file(source.root)
    lake = source.lake
    lake.update_silver(source.full_load)
    with without_broadcasts(spark):
        plan = get_executed_plan_nodes(
            lake.gold_customers.changed_customers(source.cities, RUN_DATE)
        )
    assert 0 < count_shuffled_rows(plan) < 3_000
    source.refresh()
    # 1% of customers changed, so the stored row count should grow by about 1%.
    assert sum(count_rows_per_file(source.root).values()) < 1.015 * sum(
        counts_before.values()
    )
    assert lake.gold_customers.feed().count() == 200


def test_new_run_date_or_city_lookup_rewrites_only_affected_customers(spark, tmp_path):
    tomorrow = RUN_DATE + timedelta(days=1)
    first_birth_date = date(1990, 1, 1)
    daily_birthdays = [
        customer(n, dt_nascimento_cliente=first_birth_date + timedelta(n))
        for n in range(365)
    ]
    edge_cases = [
        customer(400, dt_atualizacao=tomorrow),
        customer(401, nm_cidade_cliente="Nova"),
    ]
    source = FakeSourceDatabase(
        spark,
        tmp_path,
        [*daily_birthdays, *edge_cases, customer(402, vl_renda=float("nan"))],
    )
    source.refresh()
    with without_broadcasts(spark):
        outdated_df = source.lake.gold_customers.outdated_keys(source.cities, tomorrow)
        assert count_shuffled_rows(get_executed_plan_nodes(outdated_df)) == 0

    def get_written_keys() -> list[int]:
        return sorted(
            row[KEY] for row in source.lake.gold_customers.newest_batch().collect()
        )

    source.as_of = tomorrow
    source.refresh(customer=[make_change(1, 7)])
    assert get_written_keys() == [7, 182, 400]

    new_city = {**CITIES[0], "cod_cidade": 99, "nm_pais": "Norte", "nm_cidade": "Nova"}
    source.cities = create_df(spark, [*CITIES, new_city], CITY)
    source.refresh()
    assert get_written_keys() == [401]
    source.assert_equals_a_rebuild()
    assert source.lake.gold_customers.feed().select("run_no", KEY).collect() == [(1, 7)]


def test_automatic_rebucketing_resumes_after_failure(source, monkeypatch):
    def get_bucket_counts() -> set[int]:
        tables = source.lake.tables() | source.lake.gold_customers.sources
        return {table.buckets for table in tables.values() if table.keys}

    source.refresh(
        customer=[make_change(1, 3, "I")], contact=[contact(1, 1, 1), contact(2, 2, 2)]
    )
    lake, [buckets_before] = source.lake, get_bucket_counts()
    max_table_bytes = max(
        table.stored_bytes() for table in lake.tables().values() if table.keys
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            bucketed,
            "BUCKET_BYTES",
            max_table_bytes // (bucketed.BUCKET_GROWTH_FACTOR * buckets_before),
        )
        patch.setattr(lake.silver.table, "rebucket", lambda _: 1 / 0)
        lake.refresh(source.full_load, source.cities, RUN_DATE)
    assert min(get_bucket_counts()) == buckets_before and source.keys(
        "gold_customers"
    ) == [1, 2, 3]

    source.refresh(customer=[make_change(2, 1, "D")], contact=[contact(3, 2, 3, "U")])
    [buckets_after] = get_bucket_counts()
    assert buckets_after >= bucketed.BUCKET_GROWTH_FACTOR * buckets_before
    source.assert_equals_a_rebuild()
    assert source.lake.gold_customers.feed().select(KEY, "net_op").collect() == [
        (1, "D")
    ]


def test_rebucketing_after_partial_run_does_not_duplicate_feed_or_aggregates(
    source, monkeypatch
):
    source.refresh()
    source.refresh(customer=[make_change(1, 3, "I")])
    source.land(customer=[make_change(2, 1, "D")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "hidden_draft", lambda self: 1 / 0)
        source.refresh()
    assert source.lake.gold_customers.note["run"] == 2

    source.lake.rebucket(3)
    source.refresh()
    feed = source.lake.gold_customers.feed().select("run_no", KEY, "net_op")
    assert_same_rows(collect_rows(feed), [(1, 3, "I"), (2, 1, "D")])
    source.assert_equals_a_rebuild()


def test_change_feed_contains_net_changes_per_run(source):
    source.refresh()
    insert_then_delete = [make_change(3, 4, "I"), make_change(4, 4, "D", 1)]
    source.refresh(
        customer=[
            make_change(1, 1, minute=5),
            make_change(2, 3, "I"),
            *insert_then_delete,
        ]
    )
    late_or_replayed = [
        make_change(0, 1, minute=1, nm_cliente="older"),
        make_change(2, 3, "I"),
    ]
    source.refresh(
        customer=[*late_or_replayed, make_change(5, 2, "D", nm_cliente="gone")]
    )
    feed = source.lake.gold_customers.feed()
    assert_same_rows(
        collect_rows(
            feed.select(
                "run_no", KEY, "net_op", "last_change_id", "nm_cliente", "nm_regiao"
            )
        ),
        [
            (1, 1, "U", 1, "LIA PRADO", "Serra"),
            (1, 3, "I", 2, "LIA PRADO", "Serra"),
            (2, 2, "D", 5, None, None),
        ],
    )


def test_published_feed_returns_net_changes_since_run_and_excludes_unpublished(source):
    def read_changes_since(after_run: int, net: bool = True) -> list[tuple]:
        feed = source.lake.gold_customers.published_feed(after_run, net)
        return sorted(feed.select("run_no", KEY, "net_op", "last_change_id").collect())

    source.refresh()
    source.refresh(
        customer=[
            make_change(1, 1, "D"),
            make_change(2, 2),
            make_change(3, 3),
            make_change(4, 4),
        ]
    )
    first_run_feed = [(1, 1, "D", 1), (1, 2, "U", 2), (1, 3, "I", 3), (1, 4, "I", 4)]
    second_batch = [
        make_change(5, 1),
        make_change(6, 2, "D"),
        make_change(7, 3, "D"),
        make_change(8, 4, nm_cliente=None),
    ]
    with pytest.raises(QualityThresholdError):
        source.refresh(1.0, customer=second_batch)
    assert (
        read_changes_since(0) == read_changes_since(0, net=False) == first_run_feed
        and read_changes_since(1) == []
    )

    source.refresh()
    assert read_changes_since(0) == [(2, 1, "U", 5), (2, 2, "D", 6), (2, 4, "I", 8)]
    shutil.rmtree(source.root / "gold" / "feed" / "run_no=1")
    assert read_changes_since(1) == [
        (2, 1, "I", 5),
        (2, 2, "D", 6),
        (2, 3, "D", 7),
        (2, 4, "U", 8),
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_changes_since(0)


def test_column_conversion_restores_gold_after_source_type_change(spark, source):
    def ingest_with_string_dates(rows: list[dict]) -> None:
        date_string = F.coalesce(F.date_format(BIRTH_DATE, "dd/MM/yyyy"), F.lit("N/D"))
        retyped_df = create_df(spark, rows, CUSTOMER_CHANGE).withColumn(
            BIRTH_DATE, date_string
        )
        source.lake.bronze["customer"].append(retyped_df, source.landings)
        source.landings += 1
        source.sent["customer"] += rows

    ingest_with_string_dates(
        [make_change(1, 1), make_change(2, 3, dt_nascimento_cliente=None)]
    )
    with pytest.raises(QualityThresholdError, match="1 of 3"):
        source.refresh(0.6)
    source.lake.silver.convert(BIRTH_DATE, "try_to_date(string(value), 'dd/MM/yyyy')")
    ingest_with_string_dates(
        [make_change(3, 4, dt_nascimento_cliente=date(2001, 2, 3))]
    )
    source.refresh(0.6)
    source.assert_equals_a_rebuild()
    last_run_df = source.lake.gold_customers.last_run().select(KEY, "net_op")
    assert sorted(last_run_df.collect()) == [(1, "U"), (4, "I")]


def test_gold_customers_counts_each_version_once(spark, tmp_path):
    old_date = date(2020, 1, 1)
    new_date = date(2025, 6, 2)
    source = FakeSourceDatabase(
        spark, tmp_path, [customer(key, dt_atualizacao=old_date) for key in (1, 2, 4)]
    )
    first_batch = [
        make_change(1, 1, dt_atualizacao=new_date),
        make_change(2, 2, "D"),
        make_change(3, 3, dt_atualizacao=None),
    ]
    second_batch = [
        *first_batch,
        make_change(4, 2, "I", 5, dt_atualizacao=new_date),
        make_change(0, 1, dt_atualizacao=None),
    ]
    for rows in (first_batch, second_batch, []):
        source.refresh(customer=rows)
    history_columns = ["cod_cliente", "num_atualizacoes", "first_update", "last_update"]
    assert_same_rows(
        collect_rows(source.lake.gold_customers.read().select(history_columns)),
        [
            (1, 3, old_date, new_date),
            (2, 2, old_date, new_date),
            (3, 1, None, None),
            (4, 1, old_date, old_date),
        ],
    )


def test_retracting_extreme_incomes_preserves_average_precision(spark, tmp_path):
    incomes = [0.1, 1e300, -3e17, 5e-324, float("nan")]
    source = FakeSourceDatabase(
        spark, tmp_path, [customer(n, vl_renda=x) for n, x in enumerate(incomes)]
    )
    source.refresh()
    source.refresh(customer=[make_change(1, 1, vl_renda=0.2), make_change(2, 2, "D")])
    assert source.published("gold_aggregates").first().renda_media == pytest.approx(
        0.1, rel=1e-15
    )


def test_refresh_is_exactly_once_across_repeated_failures(source, monkeypatch):
    source.refresh(customer=[], contact=[contact(1, 1, 1), contact(2, 2, 2)])
    source.land(
        customer=[make_change(1, 1, "D"), make_change(2, 3, "I")],
        contact=[contact(3, 2, 3, "U")],
    )
    failed_paths = set()

    def fail_once_per_path(commit, get_path):
        def wrapper(self, *args):
            if get_path(self) not in failed_paths and not get_path(self).endswith(
                "_published"
            ):
                failed_paths.add(get_path(self))
                raise InterruptedError
            return commit(self, *args)

        return wrapper

    def get_parent_path(staging_dir: Folder) -> str:
        return staging_dir.path.rpartition("/")[0]

    monkeypatch.setattr(
        CommitLog,
        "add",
        fail_once_per_path(CommitLog.add, lambda log: log._folder.path),
    )
    monkeypatch.setattr(
        Folder, "rename_to", fail_once_per_path(Folder.rename_to, get_parent_path)
    )
    while True:
        try:
            source.refresh()
            break
        except InterruptedError:
            assert (
                source.keys("silver_customers")
                == source.keys("gold_customers")
                == [1, 2]
            )
    assert len(failed_paths) >= 11
    source.assert_equals_a_rebuild()
    feed = source.lake.gold_customers.feed().select("run_no", KEY, "net_op")
    assert_same_rows(collect_rows(feed), [(1, 1, "D"), (1, 3, "I")])


def test_gold_update_requires_successful_silver_update(source, monkeypatch):
    source.refresh()
    tables = [
        table for name, table in source.lake.tables().items() if "silver" not in name
    ]
    versions_before = [table.version() for table in tables]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MergeTable, "merge", lambda *_: 1 / 0)
        source.refresh(customer=[make_change(1, 3, "I")])
    with pytest.raises(RuntimeError, match="silver"):
        source.lake.update_gold(source.cities, RUN_DATE)
    with pytest.raises(RuntimeError, match="gold"):
        source.lake.publish()
    assert [table.version() for table in tables] == versions_before
    source.refresh(customer=[make_change(2, 1, "D")])
    source.assert_equals_a_rebuild()


def test_publish_is_atomic_across_tables(source, monkeypatch):
    def get_published_state() -> list:
        record_count = source.published("quality_metrics").first().total_registros
        return [
            source.keys("silver_customers"),
            source.keys("gold_customers"),
            record_count,
        ]

    source.refresh(customer=[make_change(1, 3, "I")])
    assert get_published_state() == [[1, 2, 3], [1, 2, 3], 3]

    def fail_before_view_swap(session, name, query, define_view=catalog.define_view):
        define_view(session, name, 1 / 0 if name.endswith("published") else query)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catalog, "define_view", fail_before_view_swap)
        source.refresh(customer=[make_change(2, 1, "D"), make_change(3, 3)])
    for table in source.lake.tables().values():
        if table.exists():
            table.compact()
        for folder in table.unused_folders():
            shutil.rmtree(folder)
    assert get_published_state() == [[1, 2, 3], [1, 2, 3], 3]
    granted_tables = source.lake.granted_tables(source.cities)
    assert [
        granted_tables[name].count() for name in ("bronze", "silver", "gold_customers")
    ] == [1, 3, 3]
    source.lake.publish()
    assert get_published_state() == [[2, 3], [2, 3], 2]


def test_batch_ingested_during_refresh_is_deferred_to_next_run(source, monkeypatch):
    source.land(customer=[make_change(1, 1)], contact=[contact(1, 1, 1)])
    concurrent_batch = {
        "customer": [make_change(2, 1), make_change(3, 3, "I")],
        "contact": [contact(2, 2, 1)],
    }

    def ingest_after_offset_snapshot(lake, snapshot_offsets=Lake.take_cut):
        snapshot_offsets(lake)
        ingest_tables_atomically(source.feeds(concurrent_batch), lake.bronze, 1)

    with monkeypatch.context() as patch:
        patch.setattr(Lake, "take_cut", ingest_after_offset_snapshot)
        source.refresh()
    source.assert_equals_a_rebuild()
    source.refresh(**concurrent_batch)
    source.assert_equals_a_rebuild()


def test_new_files_trigger_refresh_and_compaction_skips_unpublished_batches(source):
    lake = source.lake
    log = source.lake.bronze["customer"]
    source.land(customer=[make_change(1, 3, "I")] * 2)
    lake.on_arrival(source.refresh).awaitTermination()
    lake.on_arrival(lambda: 1 / 0).awaitTermination()
    assert source.keys("gold_customers") == [1, 2, 3]

    source.land(customer=[make_change(2, 4, "I")] * 2)
    log.compact(lake.published_landings("customer"))
    assert (
        log.read().count(),
        lake.granted_tables(source.cities)["bronze"].count(),
    ) == (3, 1)


def test_consistent_offsets_exclude_partially_ingested_batch(source):
    source.land(customer=[make_change(1, 1)], contact=[])
    logs = source.lake.bronze
    feeds = source.feeds({"customer": [], "contact": [contact(1, 1, 1)]})
    logs["contact"].append(feeds["contact"], 1, companions=["customer"])
    assert get_consistent_offsets(logs, {}) == {"customer": 1, "contact": 1}
    ingest_tables_atomically(feeds, logs, 1)
    assert get_consistent_offsets(logs, {"customer": 1, "contact": 1}) == {
        "customer": 2,
        "contact": 2,
    }


def test_publish_is_blocked_until_quality_threshold_is_met(source):
    source.refresh(0.5, customer=[make_change(1, 1, nm_cliente=None)])
    for rows in ({"customer": [make_change(2, 3, "I", telefone_cliente="1")]}, {}):
        with pytest.raises(QualityThresholdError, match="1 of 3"):
            source.refresh(0.5, **rows)
    assert source.keys("gold_customers") == [1, 2]
    source.refresh(0.5, customer=[make_change(3, 1, minute=1)])
    source.assert_equals_a_rebuild()


def test_full_reload_repairs_cdc_gap_and_preserves_newer_changes(
    spark, source, monkeypatch
):
    snapshot_time = datetime(2025, 6, 2)
    next_day_minute = 24 * 60
    source.refresh(
        customer=[
            make_change(1, 5, "I", next_day_minute),
            make_change(2, 4, "D", next_day_minute + 1),
        ]
    )
    snapshot_df = create_df(
        spark, [customer(1, vl_renda=1.0), customer(3), customer(4)], SOURCE_CUSTOMER
    )
    write_full_load(snapshot_df, source.lake.full_loads, snapshot_time.date())
    lake = source.lake
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lake.silver.table, "_commit", lambda *_, **__: 1 / 0)
        lake.reload(snapshot_time)
    assert sorted(row[KEY] for row in lake.silver.read().collect()) == [1, 2, 5]

    lake.reload(snapshot_time)
    version = lake.silver.table.version()
    lake.reload(snapshot_time)
    assert lake.silver.table.version() == version
    source.refresh(
        customer=[make_change(3, key, "I", next_day_minute - 1) for key in (1, 2, 9)]
    )
    customers = source.published("gold_customers").select(
        KEY, "last_change_id", "vl_renda"
    )
    assert_same_rows(
        collect_rows(customers), [(1, None, 1.0), (3, None, 2500.0), (5, 1, 2500.0)]
    )
    with pytest.raises(FileNotFoundError):
        lake.reload(date(2025, 6, 3))


def test_late_batch_is_counted_without_rereading_earlier_files(
    spark, tmp_path, monkeypatch
):
    log = ChangeLog(spark, str(tmp_path / "bronze"), "customer")
    ingested_rows = []
    table = DailyOperations(spark, str(tmp_path / "operations"))
    boundary_ids = [-(2**63), -32_769, -32_768, -1, 0, 1, 32_768, 32_769, 2**63 - 1]
    first_day_changes = [make_change(n, n) for n in boundary_ids]
    next_day_delete = make_change(2, 1, "D", minute=24 * 60)
    batches = [
        [*first_day_changes, first_day_changes[0], next_day_delete],
        [next_day_delete, make_change(3, 2, "?")],
        first_day_changes[2:],
        [make_change(4, 1)],
    ]

    for batch_id, rows in enumerate(batches):
        ingested_rows += rows
        log.append(create_df(spark, rows, CUSTOMER_CHANGE), batch_id)
        with monkeypatch.context() as patch:
            if batch_id == 1:
                patch.setattr(table, "replace", lambda *_, **__: None)
            table.update([log])
        for path in (tmp_path / "bronze").rglob("*.parquet"):
            path.write_bytes(b"made unreadable for the test")
    expected_df = gold.operations(
        {"customer": create_df(spark, ingested_rows, CUSTOMER_CHANGE)}
    )
    assert_same_rows(collect_rows(table.read()), collect_rows(expected_df))
    version = table.version()
    table.update([log])
    assert table.version() == version
