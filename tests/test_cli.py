"""End-to-end CLI tests, from CSV and JDBC sources through to user views."""

import os
import shlex
import uuid
from datetime import date

import pytest
from pyspark.sql.streaming import StreamingQueryManager
from pyspark.sql.types import StringType

from lakeline import cli
from lakeline.jobs.replication import write_full_load
from lakeline.schema import CUSTOMER_CHANGE, CUSTOMER_VERSION, SOURCE_CUSTOMER, record
from lakeline.sources.versioned import VersionedTable
from lakeline.streaming.refresh import Lake
from lakeline.streaming.silver import StreamingEtl
from tests.made_up import (
    make_change,
    customer,
    create_df,
    write_csv,
    write_parquet_file,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the captured stdout."""
    monkeypatch.setattr(cli, "job_session", lambda name: spark)

    def run_command(command_line: str) -> str:
        cli.main(shlex.split(command_line.replace("~", str(tmp_path))))
        return capsys.readouterr().out

    return run_command


def test_csv_exports_run_through_etl_analysis_and_quality_checks(
    spark, tmp_path, run, caplog
):
    write_csv(
        tmp_path / "csv",
        [customer(1), customer(1), customer("C-2", telefone_cliente="1")],
    )
    layer_args = "--bronze ~/bronze --silver ~/silver"
    run(f"etl --job-name nightly --csv ~/csv {layer_args} --run-date 2025-07-01")
    assert spark.read.parquet(str(tmp_path / "silver")).count() == 2
    run("analysis --csv ~/csv --run-date 2025-07-01 --top 1")
    assert "customer 1: 2 updates" in caplog.text
    metrics_args = "--metrics ~/dq --metrics-table measured"
    stdout = run(
        f"quality --silver ~/silver {metrics_args} --run-time 2025-07-01T03:00Z"
    )
    assert "pct_com_contato" in stdout and spark.table("measured").first()[:3] == (
        2,
        1,
        1,
    )
    assert VersionedTable(spark, str(tmp_path / "dq")).read().first()[:3] == (2, 1, 1)
    assert "bad_key" in run(
        "check-csv --csv ~/csv --accepted ~/accepted --quarantine ~/rejected"
    )
    run("stream-etl --csv ~/csv --bronze ~/live_bronze --silver ~/live_silver")
    assert spark.read.parquet(str(tmp_path / "live_bronze")).count() == 3
    run("stream-ranking --bronze ~/live_bronze --ranking ~/top --top 1")
    assert VersionedTable(spark, str(tmp_path / "top")).read().first()[:3] == (1, 1, 2)
    output_args = "--accepted ~/trusted --quarantine ~/held"
    assert "[has_contato]" in run(
        f"check-silver --silver ~/silver {output_args} --run-date 2025-07-02"
    )
    assert (
        VersionedTable(spark, str(tmp_path / "trusted")).read().first().cod_cliente == 1
    )


def test_stream_etl_ingests_new_files_with_interval_trigger(
    spark, tmp_path, run, monkeypatch
):
    def process_two_files_and_stop(streams):
        try:
            for key in (1, 2):
                write_csv(tmp_path / "staged", [customer(key)])
                os.link(
                    tmp_path / "staged" / f"{key - 1}.csv",
                    tmp_path / "csv" / f"{key}.csv",
                )
                for query in 2 * streams.active:
                    query.processAllAvailable()
        finally:
            for query in streams.active:
                query.stop()

    (tmp_path / "csv").mkdir()
    monkeypatch.setattr(
        StreamingQueryManager, "awaitAnyTermination", process_two_files_and_stop
    )
    run(
        "stream-etl --csv ~/csv --bronze ~/bronze --silver ~/silver --every '0 seconds'"
    )
    silver_df = StreamingEtl(
        spark, str(tmp_path / "bronze"), str(tmp_path / "silver")
    ).read()
    assert sorted(row.cod_cliente for row in silver_df.collect()) == [1, 2]


def test_jdbc_table_is_replicated_through_to_user_view(spark, tmp_path, run, odd_dir):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    create_df(spark, [customer(1), customer(2)], SOURCE_CUSTOMER).write.jdbc(
        url, "customer"
    )
    write_parquet_file(
        tmp_path / "feed",
        [make_change(1, 2, "D"), make_change(2, 3, "I")] * 2,
        CUSTOMER_CHANGE,
    )
    lake_args = f"--lake ~/lake --cities {odd_dir}/city_regions.parquet"
    policy_args = f"--members {odd_dir}/group_members.parquet --grants {odd_dir}/access_grants.parquet"

    run(
        f"""full-load --lake ~/lake --url {url} --table customer --key '"cod_cliente"'"""
    )
    run("land-changes --lake ~/lake --changes ~/feed")
    assert "|4          |2 " in run("compact --lake ~/lake")
    run(f"refresh {lake_args} --run-date 2025-07-01")
    run("repair --lake ~/lake --findings ~/findings --output ~/found")
    assert spark.read.parquet(str(tmp_path / "found")).count() == 0
    for metric in cli.OPTIONS["figure"]["choices"]:
        assert run(f"monitor {lake_args} --figure {metric}").count("\n|") > 1
    run(f"views {lake_args} {policy_args} --user u0002 --output ~/view")
    view_df = spark.read.parquet(str(tmp_path / "view"))
    assert sorted(row.cod_cliente for row in view_df.collect()) == [1, 3]
    with pytest.raises(PermissionError):
        run(f"views {lake_args} {policy_args} --user nobody")


def test_new_source_column_is_stored_but_hidden_from_views(
    spark, tmp_path, run, odd_dir
):
    lake = Lake(spark, str(tmp_path / "lake"))
    full_load_df = create_df(spark, [customer(1), customer(2)], SOURCE_CUSTOMER)
    partition_exprs = "'customer' AS source_table", "DATE '2025-06-01' AS load_date"
    lake.full_loads.append(full_load_df.selectExpr("*", *partition_exprs))
    lake_args = f"--lake ~/lake --cities {odd_dir}/city_regions.parquet"
    policy_args = f"--members {odd_dir}/group_members.parquet --grants {odd_dir}/access_grants.parquet"

    evolved_schema = record(CUSTOMER_CHANGE, passport=StringType())
    batches = [
        [([make_change(1, 1)], CUSTOMER_CHANGE)],
        [
            ([make_change(2, 3)], CUSTOMER_CHANGE),
            ([make_change(3, 2, passport="made up")], evolved_schema),
        ],
    ]
    for files in batches:
        for rows, file_schema in files:
            write_parquet_file(tmp_path / "feed", rows, file_schema)
        run("land-changes --lake ~/lake --catalog wider_ --changes ~/feed")
        run("compact --lake ~/lake --catalog wider_")
        run(f"refresh {lake_args} --catalog wider_")

    for table in ("wider_bronze_customer", "wider_silver_customers"):
        passports = dict(spark.table(table).select("cod_cliente", "passport").collect())
        assert passports == {1: None, 2: "made up", 3: None}
    stdout = run(f"views {lake_args} {policy_args} --user u0002")
    assert "cod_cliente" in stdout and "passport" not in stdout


def test_lake_is_ingested_reloaded_and_published_end_to_end(
    spark, tmp_path, run, odd_dir
):
    lake = Lake(spark, str(tmp_path / "lake"))
    keys_by_day = {1: [1, 2], 2: [1, 3]}
    for day, keys in keys_by_day.items():
        full_load_df = create_df(spark, list(map(customer, keys)), SOURCE_CUSTOMER)
        write_full_load(full_load_df, lake.full_loads, date(2025, 6, day))
    write_parquet_file(
        tmp_path / "inbox" / "customer", [make_change(1, 3, "I")], CUSTOMER_CHANGE
    )
    spark.sql("SELECT current_user() login, 'u0002' user_name").write.parquet(
        f"{tmp_path}/logins"
    )
    lake_args = "--lake ~/lake --catalog opened_"
    refresh_command = (
        f"refresh {lake_args} --cities {odd_dir}/city_regions.parquet --min-valid 0.9"
    )
    policy_args = f"--members {odd_dir}/group_members.parquet --grants {odd_dir}/access_grants.parquet"

    run(f"land-all {lake_args} --inbox ~/inbox")
    run(refresh_command)
    run(f"publish-views {lake_args}")
    run(f"set-policy {lake_args} {policy_args} --logins ~/logins")
    run("reload --lake ~/lake --taken-at 2025-06-02T00:00Z")
    run("rebucket --lake ~/lake --buckets 3")
    run(refresh_command)
    assert lake.gold_customers.buckets == 3
    assert sorted(
        row[0] for row in spark.table("opened_my_gold_customers").collect()
    ) == [1, 3]
    run("feed --lake ~/lake --output ~/feed")
    feed_df = spark.read.parquet(f"{tmp_path}/feed").select("cod_cliente", "net_op")
    assert sorted(feed_df.collect()) == [(2, "D"), (3, "U")]
    assert run("feed --lake ~/lake --net").count("\n|") == 3
    assert "num_unread" in run(
        "convert --lake ~/lake --column vl_renda --expression value"
    )
    assert lake.silver.conversions() == {"vl_renda": "value"}
    run("repair --lake ~/lake --findings ~/findings --output ~/found")
    assert spark.read.parquet(str(tmp_path / "found")).count() == 0


def test_batch_passes_quality_gate_and_history_is_queryable(tmp_path, run):
    write_parquet_file(tmp_path / "versions", [customer(4711, seq=1)], CUSTOMER_VERSION)
    assert "|true" in run(
        "gate --versions ~/versions --silver ~/silver --run-date 2025-07-01"
    )
    run("store-history --versions ~/versions --history ~/history")
    for filter_args in ("--customer 4711", "--month 2025-01"):
        assert "|4711" in run(f"look-up --history ~/history {filter_args}")


def test_every_command_with_a_result_accepts_output_option():
    subparsers = cli.build_parser()._subparsers._group_actions[0].choices
    without_output = {
        name
        for name, parser in subparsers.items()
        if "--output" not in parser.format_help()
    }
    load_commands = {
        "etl",
        "stream-etl",
        "full-load",
        "land-changes",
        "land-all",
        "store-history",
    }
    assert without_output == load_commands | {
        "refresh",
        "rebucket",
        "reload",
        "publish-views",
        "set-policy",
    }


def test_runs_query_by_name(run, sample_dir):
    assert "num_atualizacoes" in run(
        f"query --name most_updated_customers --data {sample_dir}"
    )
    with pytest.raises(SystemExit, match="choose from"):
        run(f"query --name silver --data {sample_dir}")


def test_missing_required_option_exits(run):
    with pytest.raises(SystemExit):
        run("etl --csv ~/csv")
