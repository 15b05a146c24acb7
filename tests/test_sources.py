"""Tests for CSV, database and stored-table sources."""

import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeline import session
from lakeline.operators.ranges import build_range_filter
from lakeline.operators.ranking import latest_per_key
from lakeline.schema import CUSTOMER
from lakeline.sources import versioned
from lakeline.sources.csv_files import read_csv, read_lines
from lakeline.sources.folders import Folder, CommitLog
from lakeline.sources.partitioned import PartitionedTable
from lakeline.sources.versioned import MergeTable, VersionedTable
from tests.comparison import assert_same_rows, collect_rows

HEADER = ",".join(CUSTOMER.names)


def test_malformed_field_is_nulled_without_affecting_other_fields(spark, tmp_path):
    # The lines are deliberately malformed. The header's column names are ignored.
    lines = [
        "a,b,c",
        '007,"Prado, Lia", Norte,"",Rua Um,S/N,119,02/01/2020,2025-01-10,PF,12.50,extra',
        "",
        "7.0,Rui",
        HEADER,
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    records = collect_rows(read_csv(spark, str(tmp_path), CUSTOMER))
    assert records[0][:7] == (7, "Prado, Lia", " Norte", None, "Rua Um", None, "119")
    assert records[0][7:] == (None, date(2025, 1, 10), "PF", 12.5)
    assert records[1] == (None, "Rui", *[None] * 9)
    assert len(records) == 3 and records[2][:2] == (None, "nm_cliente")


def test_read_csv_forwards_reader_options(spark, tmp_path):
    (tmp_path / "export.csv").write_text("a;b\n1;Rui\n")
    assert read_csv(spark, str(tmp_path), CUSTOMER, sep=";").first()[:2] == (1, "Rui")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_csv(spark, str(tmp_path), CUSTOMER, sep=";", mode="FAILFAST").collect()


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        name: [f"{name} {n}" if n % 7 else "" for n in range(1, 400)] for name in "ab"
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 300)
    try:
        actual = collect_rows(read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        [(Path(file).name, line_number, line) for file, line_number, line in actual],
        [
            (name, n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines, start=1)
        ],
    )


@pytest.fixture
def partitioned(spark, tmp_path):
    schema = spark.sql("SELECT 1L AS id, '' AS day").schema.toNullable()
    return PartitionedTable(
        spark, str(tmp_path / "it's"), schema, ["day"], f"t_{uuid.uuid4().hex}"
    )


def make_day_df(spark, day: str, num_rows: int):
    return spark.range(num_rows).withColumn("day", F.lit(day))


def test_append_duplicates_rows_and_partition_overwrite_is_idempotent(
    spark, partitioned
):
    for _ in range(2):
        partitioned.append(make_day_df(spark, "20250101", 3))
    files = partitioned.read(day="20250101").inputFiles()
    for _ in range(2):
        partitioned.replace_partitions(make_day_df(spark, "20250102", 2))
    row_counts = dict(partitioned.read().groupBy("day").count().collect())
    assert row_counts == {"20250101": 6, "20250102": 2}
    assert set(files) < set(partitioned.read().inputFiles())


def test_read_as_of_returns_latest_partition_on_or_before_date(spark, partitioned):
    partitioned.append(
        make_day_df(spark, "20250101", 1).union(make_day_df(spark, "20250201", 2))
    )
    row_counts = [
        partitioned.read_as_of(date(2025, m, d)).count()
        for m, d in [(1, 31), (2, 1), (9, 9)]
    ]
    assert (
        row_counts == [1, 2, 2]
        and partitioned.read_as_of(date(2024, 12, 31)).count() == 0
    )


def test_partition_is_not_visible_in_catalog_until_registered(spark, partitioned):
    partitioned.create_in_catalog()
    partitioned.append(make_day_df(spark, "20250101", 3))
    assert partitioned.read_through_catalog().count() == 0
    partitioned.register([("20250101",)])
    partitioned.register([("20250101",)])
    assert partitioned.read_through_catalog().count() == 3
    assert partitioned.registered_partitions() == ["20250101"]


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="out of disk"):
        table.replace(
            spark.range(3).select(F.raise_error(F.lit("out of disk")).cast("bigint"))
        )
    assert table.read().count() == 3
    table.replace(table.read().filter("id > 0"))
    assert (table.read().count(), snapshot_df.count(), len(table.unused_folders())) == (
        2,
        3,
        2,
    )


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    commit_log = CommitLog(Folder(spark, str(tmp_path)))
    commit_log.add(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        commit_log.add(1, {"by": "second"})
    assert commit_log.newest() == (1, {"by": "first"})


def test_new_and_existing_readers_find_latest_commit(spark, tmp_path):
    writer, reader = (CommitLog(Folder(spark, str(tmp_path))) for _ in range(2))
    assert reader.newest() == (0, None)
    for version in range(1, 20):
        writer.add(version, {"number": version})
        assert CommitLog(Folder(spark, str(tmp_path))).newest() == (
            version,
            {"number": version},
        )
        if version % 6 == 0:
            assert reader.newest() == writer.newest()


def make_versions_df(spark, keys: range, version: int):
    key = F.when(F.col("id") > 0, F.col("id")).alias("key")
    return spark.range(keys.start, keys.stop, 1, 1).select(
        key, F.lit(version).alias("version")
    )


def create_latest_version_table(spark, path, **options) -> MergeTable:
    deduplicate = lambda df: latest_per_key(df, ["key"], ["version"])
    return MergeTable(spark, str(path), ["key"], deduplicate, **options)


@pytest.mark.parametrize("base_rows", [20, 50_000], ids=["small base", "large base"])
def test_merge_results_are_preserved_across_compactions(
    spark, tmp_path, monkeypatch, base_rows
):
    monkeypatch.setattr(versioned, "LARGE_BYTES", 20_000)
    table = create_latest_version_table(spark, tmp_path, max_folders=3)
    expected = {}
    for keys, version in [
        (range(base_rows), 5),
        *[(range(n, 3 * n + 2), n + 3) for n in range(6)],
    ]:
        table.merge(make_versions_df(spark, keys, version))
        expected.update(
            {key or None: max(version, expected.get(key or None, 0)) for key in keys}
        )
        assert len(table.version().folders) <= 3
    assert_same_rows(collect_rows(table.read()), list(expected.items()))
    table.merge(make_versions_df(spark, range(2), 9))
    assert_same_rows(
        collect_rows(table.read()), list({**expected, None: 9, 1: 9}.items())
    )
    candidates_df = table.candidates(make_versions_df(spark, range(2), 0)).filter(
        "version = 9"
    )
    assert_same_rows(collect_rows(candidates_df), [(None, 9), (1, 9)])


def test_unchanged_rows_of_large_table_are_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "LARGE_BYTES", 20_000)
    table = create_latest_version_table(spark, tmp_path)
    combined_row_counts = []
    table.merge(make_versions_df(spark, range(50_000), 1))
    table.merge(make_versions_df(spark, range(10), 2))
    table.combine = lambda df: combined_row_counts.append(df.count()) or df
    table.read()
    assert combined_row_counts == [20]


def test_small_batch_lookup_prunes_scan_of_large_sorted_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "LARGE_BYTES", 20_000)
    monkeypatch.setattr(versioned, "KEY_FILTER_BITS", 0)
    table = create_latest_version_table(spark, tmp_path, sorted_by_key=True)
    table.merge_combined(
        make_versions_df(spark, range(2_000_000), 1).repartition(4, "key")
    )
    keys = [None, 7, 600_000, 600_001, 1_999_999]
    candidates_df = table.candidates(
        spark.createDataFrame([(key,) for key in keys], "key bigint")
    )
    assert sorted((row.key for row in candidates_df.collect()), key=str) == sorted(
        keys, key=str
    )
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 100_000


def test_range_filter_covers_all_keys_per_group_and_excludes_wide_gaps(spark):
    keys = [("a", n * 10**15 + k) for n in range(-100, 100) for k in (0, 3)]
    keys += [("b", 5), ("b", None), (None, -(2**63)), (None, 2**63 - 1)]
    batch_df = spark.createDataFrame(keys, "source string, key bigint")
    out_of_range_df = spark.createDataFrame(
        [("a", 10**18), ("b", 0), ("c", 5), ("a", None)], batch_df.schema
    )
    filtered_df = batch_df.union(out_of_range_df).filter(
        build_range_filter(batch_df, "key", per=["source"])
    )
    assert_same_rows(collect_rows(filtered_df), keys)


def test_merge_is_idempotent_per_batch_id(spark, tmp_path):
    table = create_latest_version_table(spark, tmp_path)
    table.merge(make_versions_df(spark, range(1, 2), 1), batch=0)
    table.merge(make_versions_df(spark, range(1, 2), 2), batch=0)
    assert (
        collect_rows(table.read()) == [(1, 1)]
        and table.has_batch(0)
        and not table.has_batch(1)
    )


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = create_latest_version_table(spark, tmp_path)
    table.merge(make_versions_df(spark, range(1, 3), 1))
    table.merge(
        make_versions_df(spark, range(2, 3), 2).withColumn("note", F.lit("new"))
    )
    assert_same_rows(collect_rows(table.read()), [(1, 1, None), (2, 2, "new")])
    with pytest.raises(TypeError, match="note"):
        table.merge(
            make_versions_df(spark, range(1, 2), 3).withColumn("note", F.lit(0))
        )


def test_work_dirs_are_unique_and_under_configured_dir(spark):
    base_dir = spark.conf.get(
        session.CHECKPOINT_DIR_KEY, None
    ) or session.get_shared_dir(spark)
    first_dir, second_dir = (session.unique_work_dir(spark, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(base_dir)
