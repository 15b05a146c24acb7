"""Compare streaming and batch results under late data, replays, restarts and failures."""

import itertools
import os
import random
import shutil
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lakeline.jobs.repair import run_repair
from lakeline.jobs.replication import run_compaction
from lakeline.operators.skew import find_hot_keys
from lakeline.plans.changes import current_state, is_live
from lakeline.plans.geography import with_region
from lakeline.plans.layers import (
    nullify_malformed_phone,
    normalise,
    rename_phone,
    to_bronze,
    to_silver,
)
from lakeline.plans.quality import quality_metrics, quality_report
from lakeline.queries import inputs
from lakeline.queries.inputs import RUN_DATE
from lakeline.schema import (
    CITY,
    CUSTOMER,
    CUSTOMER_CHANGE,
    CUSTOMER_VERSION,
    SOURCE_CUSTOMER,
)
from lakeline.sources.change_log import ChangeLog
from lakeline.sources.folders import CommitLog
from lakeline.sources.streams import read_file_stream
from lakeline.sources.versioned import MergeTable, VersionedTable
from lakeline.streaming.bursts import EditBursts
from lakeline.streaming.landing import land, ingest_files
from lakeline.streaming.metrics import DailyQuality, HourlyOperations, RunningRanking
from lakeline.streaming.refresh import Lake
from lakeline.streaming.regional_totals import RegionalTotals
from lakeline.streaming.runner import for_each_batch
from lakeline.streaming.silver import IncrementalSilver, StreamingEtl
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import (
    CITIES,
    make_change,
    customer,
    create_df,
    generate_edge_case_tables,
    write_csv,
    write_parquet_file,
)

CHANGES = generate_edge_case_tables()["customer_cdc"]
DISTINCT_CHANGES = list({row["change_id"]: row for row in CHANGES}.values())


@pytest.fixture
def feed(spark, tmp_path):
    """Run a stream after each input file, simulating a crash before the second run's commit."""

    def run(start_query, batches, schema=CUSTOMER_CHANGE):
        for batch_id, rows in enumerate(batches):
            write_parquet_file(tmp_path / "inbox", rows, schema)
            start_query(
                read_file_stream(spark, str(tmp_path / "inbox"), schema)
            ).awaitTermination()
            if batch_id == 1:
                delete_last_checkpoint_commits(tmp_path)
        start_query(
            read_file_stream(spark, str(tmp_path / "inbox"), schema)
        ).awaitTermination()

    return run


def delete_last_checkpoint_commits(root: Path) -> None:
    """Simulate a crash between the sink commit and Spark's checkpoint commit."""
    commit_dirs = list(root.rglob("_checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(path.name) for path in commit_dir.iterdir() if path.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def split_into_three_batches(rows: list) -> list[list]:
    """Split rows into three out-of-order batches; the last replays some rows from the first."""
    return [rows[0::3], rows[1::3], rows[2::3] + rows[0:30:3]]


def source(spark, data_dir):
    return inputs.full_load(spark, data_dir), inputs.load_customer_changes(
        spark, data_dir
    )


def test_landing_partitions_all_rows_by_change_date(spark, tmp_path, feed):
    log = ChangeLog(spark, str(tmp_path / "bronze"), "customer")
    batches = split_into_three_batches(CHANGES)
    feed(lambda stream: land(stream, log), batches)
    input_rows = collect_rows(
        create_df(spark, list(itertools.chain(*batches)), CUSTOMER_CHANGE)
    )
    assert_same_rows(
        collect_rows(log.read()), [(*row, row[2].date()) for row in input_rows]
    )


def test_ingests_files_with_old_modification_times(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "bronze"), "customer")
    input_dir = tmp_path / "inbox"
    for i in range(3):
        write_parquet_file(input_dir, [make_change(i, 1)], CUSTOMER_CHANGE)
        if i == 2:
            os.utime(input_dir / "2.parquet", (1e9, 1e9))
        land(
            read_file_stream(spark, str(input_dir), CUSTOMER_CHANGE), log
        ).awaitTermination()
    assert log.read().count() == 3


def test_compaction_deduplicates_without_losing_changes(spark, tmp_path, monkeypatch):
    table_name = inputs.unique_table_name("bronze")
    input_dir = tmp_path / "inbox"
    log = ChangeLog(spark, str(tmp_path / "bronze"), "customer", table_name)

    def ingest(rows):
        write_parquet_file(input_dir, rows, CUSTOMER_CHANGE)
        ingest_files(str(input_dir), log).awaitTermination()

    def count_rows_and_files() -> tuple[int, int]:
        return spark.table(table_name).count(), len(
            spark.table(table_name).inputFiles()
        )

    for rows in split_into_three_batches(CHANGES):
        ingest(rows)
    counts_before = count_rows_and_files()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "add", lambda *_: 1 / 0)
        log.compact()
    assert (
        count_rows_and_files() == counts_before
        and log.read().count() == counts_before[0]
    )

    report = run_compaction(log).toPandas()
    assert counts_before == (report.rows_before.sum(), report.files_before.sum())
    assert count_rows_and_files() == (report.rows_after.sum(), report.files_after.sum())
    assert (report.files_after == 1).all() and (report.files_before > 1).all()
    distinct_rows = collect_rows(create_df(spark, DISTINCT_CHANGES, CUSTOMER_CHANGE))
    assert_same_rows(collect_rows(log.read().drop("change_date")), distinct_rows)
    assert_same_rows(
        collect_rows(spark.table(table_name).drop("change_date", "part")), distinct_rows
    )
    assert log.compact() == []

    # A retention job can safely delete superseded folders, even if late changes arrive afterwards.
    for folder in log.superseded_folders():
        shutil.rmtree(folder)
    ingest([make_change(5000, 1), {**make_change(5001, 1), "change_ts": None}])
    assert count_rows_and_files() == (len(distinct_rows) + 2, len(report) + 2)
    assert log.compact()[0] == "2025-06-01"
    assert count_rows_and_files() == (len(distinct_rows) + 2, len(report) + 1)


def test_stream_reads_each_row_exactly_once_across_compactions(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "bronze"), "customer")
    consumed_ids = []

    def collect_ids(batch_df, _):
        consumed_ids.extend(row.change_id for row in batch_df.collect())

    for batch_id, rows in enumerate(batches := split_into_three_batches(CHANGES)):
        log.append(create_df(spark, rows, CUSTOMER_CHANGE), batch_id)
        log.compact()
        for_each_batch(
            log.stream(), collect_ids, str(tmp_path / "reader")
        ).awaitTermination()
    assert sorted(consumed_ids) == sorted(
        row["change_id"] for rows in batches for row in rows
    )


def test_compaction_handles_skewed_change_id(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "bronze"), "customer")
    write_parquet_file(
        tmp_path / "inbox",
        [make_change(1, 1)] * 200_000 + [make_change(2, 1)],
        CUSTOMER_CHANGE,
    )
    land(
        read_file_stream(spark, str(tmp_path / "inbox"), CUSTOMER_CHANGE), log
    ).awaitTermination()
    assert find_hot_keys(log.read(), ["change_id"], ["change_id"]) is not None
    log.compact()
    assert sorted(row.change_id for row in log.read().collect()) == [1, 2]


def test_incremental_silver_matches_batch_result(spark, tmp_path, odd_dir, feed):
    silver = IncrementalSilver(spark, str(tmp_path / "silver"))
    silver.load(inputs.full_load(spark, odd_dir))
    feed(silver.start, split_into_three_batches(CHANGES))
    expected = nullify_malformed_phone(
        normalise(current_state(*source(spark, odd_dir)))
    )
    assert_same_rows(collect_rows(silver.read()), collect_rows(expected))


def test_incremental_run_reads_only_new_files(spark, tmp_path):
    silver = IncrementalSilver(spark, str(tmp_path / "silver"))
    input_dir = tmp_path / "inbox"
    silver.load(create_df(spark, [], SOURCE_CUSTOMER))
    for rows in (CHANGES[:50], CHANGES[50:60]):
        write_parquet_file(input_dir, rows, CUSTOMER_CHANGE)
        query = silver.start(read_file_stream(spark, str(input_dir), CUSTOMER_CHANGE))
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            rows
        )


def test_csv_files_load_into_bronze_and_silver_exactly_once(spark, tmp_path):
    etl = StreamingEtl(spark, str(tmp_path / "bronze"), str(tmp_path / "silver"))
    batches = [
        [customer(1, telefone_cliente="9"), customer(2), customer(None)],
        [customer(1), customer(2, dt_atualizacao=date(2025, 2, 2), vl_renda=None)],
        [customer(2), customer(None, dt_atualizacao=None)],
    ]
    for rows in batches:
        write_csv(tmp_path / "csv", rows)
        etl.catch_up(str(tmp_path / "csv"), RUN_DATE)
        delete_last_checkpoint_commits(tmp_path)
    etl.catch_up(str(tmp_path / "csv"), RUN_DATE)
    bronze_df = to_bronze(
        create_df(spark, list(itertools.chain(*batches)), CUSTOMER), RUN_DATE
    )
    assert_same_rows(collect_rows(etl.bronze.read()), collect_rows(bronze_df))
    counts = {1: 2, 2: 3, None: 2}
    assert_same_rows(
        collect_rows(etl.read()),
        [(*r, counts[r[0]]) for r in collect_rows(to_silver(bronze_df))],
    )


def test_hourly_counts_deduplicate_changes(spark, tmp_path, feed):
    counts = HourlyOperations(spark, str(tmp_path / "hourly"))
    feed(
        lambda stream: counts.start({"customer": stream}),
        split_into_three_batches(CHANGES),
    )
    ops_by_hour = defaultdict(Counter)
    for row in DISTINCT_CHANGES:
        ops_by_hour[row["change_ts"].replace(minute=0)][row["op"]] += 1
    expected = [
        ("customer", hour, n.total(), n["I"], n["U"], n["D"])
        for hour, n in ops_by_hour.items()
    ]
    assert_same_rows(collect_rows(counts.read()), expected)


def test_daily_quality_matches_batch_metrics(spark, tmp_path, feed):
    metrics = DailyQuality(spark, str(tmp_path / "quality"))
    feed(
        lambda stream: metrics.start(stream, RUN_DATE),
        split_into_three_batches(CHANGES),
    )
    live_df = rename_phone(
        create_df(spark, DISTINCT_CHANGES, CUSTOMER_CHANGE).where(is_live())
    )
    report = quality_report(live_df.selectExpr("*", "date(change_ts) AS day"), RUN_DATE)
    assert_same_rows(
        collect_rows(metrics.read()), collect_rows(quality_metrics(report, ["day"]))
    )


def test_ranking_accumulates_counts_outside_per_batch_top_n(spark, tmp_path, feed):
    ranking = RunningRanking(spark, str(tmp_path / "ranking"), n=2)
    key_batches = [[7, 7, *[key] * 3, *[key + 1] * 3] for key in (10, 20, 30)] + [
        [None] * 3
    ]
    batches = [[customer(key) for key in keys] for keys in key_batches]
    feed(ranking.start, batches, CUSTOMER_VERSION)
    assert_same_rows(
        collect_rows(ranking.read().drop("last_update")), [(1, 7, 6), (2, 10, 3)]
    )


def test_regional_totals_match_batch_aggregation(spark, tmp_path, odd_dir, feed):
    cities = inputs.cities(spark, odd_dir)
    totals = RegionalTotals(spark, str(tmp_path / "totals"), cities)
    totals.load(inputs.full_load(spark, odd_dir))
    feed(totals.start, split_into_three_batches(CHANGES))
    customers = with_region(
        current_state(*source(spark, odd_dir)), cities, with_state=True
    )
    nullify_malformed_phone(rename_phone(customers)).createOrReplaceTempView("recount")
    expected = spark.sql(
        """SELECT nm_regiao, nm_estado, count(*), count(num_telefone_cliente),
                  sum(IF(abs(vl_renda) < 1e308, vl_renda, 0D))
           FROM recount GROUP BY ALL"""
    )
    assert_same_rows(collect_rows(totals.read()), collect_rows(expected))


def test_regional_totals_handle_mid_batch_failure_and_extreme_incomes(
    spark, tmp_path, monkeypatch
):
    totals = RegionalTotals(
        spark, str(tmp_path / "totals"), create_df(spark, CITIES, CITY)
    )
    other_city_customer = customer(3, nm_cidade_cliente="Vila Alba")
    initial_rows = [
        customer(1, vl_renda=0.1),
        customer(2, vl_renda=1e300),
        other_city_customer,
    ]
    totals.load(create_df(spark, initial_rows, SOURCE_CUSTOMER))
    write_parquet_file(
        tmp_path / "inbox",
        [make_change(1, 2, vl_renda=0.2), make_change(2, 3, "D")],
        CUSTOMER_CHANGE,
    )
    stream = read_file_stream(spark, str(tmp_path / "inbox"), CUSTOMER_CHANGE)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(totals.shares, "merge_combined", lambda *_: 1 / 0)
        totals.start(stream).awaitTermination()
    totals.start(stream).awaitTermination()
    assert totals.read().collect() == [("Serra", "Monte", 2, 2, 0.3)]


def test_late_changes_merge_adjacent_bursts(spark, tmp_path, feed):
    rng = random.Random(8)
    events = [(1, 0), (1, 60), (1, 30), (1, 90.02), (1, 90.02)]
    events += [
        (rng.randrange(2, 6), rng.randrange(-3000, 3000, 10)) for _ in range(500)
    ]
    changes = [
        make_change(i, key, rng.choice("UUUD"), minute)
        for i, (key, minute) in enumerate(events)
    ]
    bursts = EditBursts(spark, str(tmp_path / "bursts"))
    feed(bursts.start, split_into_three_batches(changes))
    expected = []
    for key, ts, op in sorted(
        (c["cod_cliente"], c["change_ts"], c["op"]) for c in changes
    ):
        if (
            not expected
            or expected[-1][0] != key
            or ts - expected[-1][2] > timedelta(minutes=30)
        ):
            expected.append((key, ts, ts, 0, False))
        _, start, _, count, has_delete = expected[-1]
        expected[-1] = (key, start, ts, count + 1, has_delete or op == "D")
    assert [burst[3] for burst in expected[:2]] == [3, 2]
    assert_same_rows(collect_rows(bursts.read()), expected)


def test_schema_evolution_during_merge_preserves_new_column(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "lake"))
    log = lake.bronze["customer"]
    old_schema_stream = lake.bronze["customer"].stream()
    log.append(
        create_df(spark, [make_change(1, 1)], CUSTOMER_CHANGE).selectExpr(
            "*", "'x' AS added"
        ),
        0,
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="added"
    ):
        patch.setattr(log, "stream", lambda: old_schema_stream)
        lake.silver.follow(log).awaitTermination()
    lake.silver.follow(log).awaitTermination()
    assert lake.silver.read().first().added == "x"
    log.append(
        create_df(spark, [make_change(2, 1)], CUSTOMER_CHANGE).selectExpr(
            "*", "1 AS added"
        ),
        1,
    )
    lake.silver.follow(log).awaitTermination()
    assert lake.silver.read().selectExpr("added", "int(added__variant)").first() == (
        None,
        1,
    )


def test_repair_reconciles_silver_after_lost_batch(spark, tmp_path, odd_dir):
    silver = IncrementalSilver(spark, str(tmp_path / "silver"))
    audit_table = VersionedTable(spark, str(tmp_path / "audit"))
    full_load, changes = source(spark, odd_dir)
    silver.load(full_load)
    silver.merge(changes.where("change_id % 2 = 0"))
    finding_types = {
        row.finding
        for row in run_repair(silver, full_load, changes, audit_table).collect()
    }
    assert finding_types == {"missing", "stale", "undeleted"}
    expected = nullify_malformed_phone(normalise(current_state(full_load, changes)))
    assert_same_rows(collect_rows(silver.read()), collect_rows(expected))
    assert run_repair(silver, full_load, changes, audit_table).count() == 0


def test_changes_are_counted_exactly_once_after_mid_batch_failure(
    spark, tmp_path, monkeypatch
):
    counts = HourlyOperations(spark, str(tmp_path / "hourly"))
    input_dir = tmp_path / "inbox"
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]

    def write_and_process(change_ids):
        write_parquet_file(
            input_dir,
            [make_change(change_id, 1) for change_id in change_ids],
            CUSTOMER_CHANGE,
        )
        stream = read_file_stream(spark, str(input_dir), CUSTOMER_CHANGE)
        contacts = stream.withColumnRenamed("cod_cliente", "cod_contato")
        counts.start({"customer": stream, "contact": contacts}).awaitTermination()

    write_and_process(ids[::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergeTable, "merge", lambda *_: 1 / 0)
        write_and_process(ids[:6])
    write_and_process(ids)
    write_and_process([])
    assert [row.num_changes for row in counts.read().collect()] == [8, 8]


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, tmp_path):
    write_parquet_file(tmp_path / "inbox", [customer()], CUSTOMER_VERSION)
    conf_before = spark.conf.getAll
    stream = read_file_stream(spark, str(tmp_path / "inbox"), CUSTOMER_VERSION)
    query = RunningRanking(spark, str(tmp_path / "ranking")).start(stream)
    query.awaitTermination()
    assert spark.conf.getAll == conf_before
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
