"""Command-line interface. Run as ``python -m lakeline JOB ...`` or through ``spark-submit``."""

import importlib
import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakeline import queries, schema
from lakeline.functions.dates import utc_today
from lakeline.jobs.analysis import run_analysis
from lakeline.jobs.audit_history import AuditHistory
from lakeline.jobs.etl import Layers, layer_table, run_etl
from lakeline.jobs.gate import GatedSilver
from lakeline.jobs.quality import quarantine_customers, quarantine_lines, run_quality
from lakeline.jobs.repair import run_repair
from lakeline.jobs.replication import run_compaction, run_full_load
from lakeline.jobs.views import RoleViews
from lakeline.plans.analytics import RANKING_SIZE
from lakeline.session import job_session
from lakeline.sources.catalog import publish
from lakeline.sources.csv_files import read_lines
from lakeline.sources.database import DatabaseTable
from lakeline.sources.versioned import VersionedTable
from lakeline.streaming.bursts import EditBursts
from lakeline.streaming.landing import ingest_database, ingest_files
from lakeline.streaming.metrics import DailyQuality, HourlyOperations, RunningRanking
from lakeline.streaming.refresh import Lake
from lakeline.streaming.regional_totals import RegionalTotals
from lakeline.streaming.silver import StreamingEtl

# Limits console output only; ``--output`` writes the full result.
MAX_DISPLAY_ROWS = 50

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_TABLE_OPTION = {"choices": sorted(schema.CHANGE_SCHEMAS), "default": "customer"}

# Shared option definitions. Options without a default are required by the jobs that use them.
OPTIONS = {
    "csv": {"help": "file or folder of customer CSV exports"},
    "bronze": {"help": "folder of the bronze table"},
    "silver": {"help": "folder of the silver table"},
    "bronze-table": {
        "default": None,
        "help": "existing catalog table over the bronze folder",
    },
    "silver-table": {
        "default": None,
        "help": "existing catalog table over the silver folder",
    },
    "append": {
        "action": "store_true",
        "default": False,
        "help": "add to the date's rows",
    },
    "run-date": {
        **_DATE_OPTION,
        "default": None,
        "help": "processing date; today in UTC by default",
    },
    "run-time": {
        "type": datetime.fromisoformat,
        "default": None,
        "help": "now by default",
    },
    "top": {"type": int, "default": RANKING_SIZE, "help": "length of the ranking"},
    "ranking": {"help": "folder of the ranking table"},
    "metrics": {"help": "folder of the quality metrics table"},
    "metrics-table": {
        "default": None,
        "help": "catalog name under which to publish the metrics",
    },
    "all-dates": {
        "action": "store_true",
        "default": False,
        "help": "measure every snapshot",
    },
    "accepted": {"help": "folder of the table of accepted records"},
    "quarantine": {"help": "folder of the table of rejected lines or records"},
    "lake": {"help": "root folder of the lake"},
    "catalog": {
        "default": None,
        "help": "prefix of the lake's catalog names, such as 'lake.'",
    },
    "buckets": {
        "type": int,
        "default": None,
        "help": "by default, as many as the sizes call for",
    },
    "findings": {"help": "folder of the table of findings"},
    "url": {"help": "JDBC URL of the source database"},
    "table": {"help": "the customer table in the source database"},
    "key": {
        "default": schema.KEY,
        "help": "its integer primary key, quoted if need be",
    },
    "properties": {
        "type": Path,
        "default": None,
        "help": "JSON file of connection settings",
    },
    "connections": {
        "type": int,
        "default": 8,
        "help": "parallel reads of the database",
    },
    "source-table": {**_TABLE_OPTION, "help": "the replicated table"},
    "changes": {"help": "folder in which the change files of that table arrive"},
    "every": {
        "default": None,
        "help": "keep running at this interval, such as '1 minute'",
    },
    "figure": {
        "choices": [
            "hourly-operations",
            "daily-quality",
            "regional-totals",
            "edit-bursts",
        ]
    },
    "cities": {"help": "Parquet list of cities with their states and regions"},
    "members": {"help": "Parquet list of users and their groups"},
    "grants": {"help": "Parquet list of grants"},
    "user": {
        "default": None,
        "help": "whose view to give; without it, report on all users",
    },
    "view": {
        "default": "gold_customers",
        "help": "the table of which to give the view",
    },
    "logins": {
        "default": None,
        "help": "Parquet list of logins and the users they stand for",
    },
    "inbox": {
        "help": "folder in which change files arrive, in a subfolder per source table"
    },
    "min-valid": {
        "type": float,
        "default": None,
        "help": "share of records that must be valid",
    },
    "taken-at": {
        "type": datetime.fromisoformat,
        "help": "the moment that the full load reflects",
    },
    "after-run": {
        "type": int,
        "default": 0,
        "help": "the last run that has been consumed",
    },
    "net": {
        "action": "store_true",
        "default": False,
        "help": "one row per customer for all runs",
    },
    "column": {
        "help": "a customer column whose type has changed, by its name in the source"
    },
    "expression": {
        "help": "SQL that reads it from the variant 'value', or NULL to undo that"
    },
    "versions": {"help": "Parquet file or folder of numbered customer versions"},
    "history": {"help": "folder of the audit history"},
    "customer": {"type": int, "default": None, "help": "the customer to look up"},
    "month": {"default": None, "metavar": "YYYY-MM", "help": "the month to look up"},
    "name": {"help": "one of the functions in lakeline.queries"},
    "data": {"help": "folder of the registry's tables"},
    "output": {
        "default": None,
        "help": "new folder for the result, which is otherwise shown",
    },
}


def etl(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into bronze and silver."""
    bronze = layer_table(spark, args.bronze, args.bronze_table)
    silver = layer_table(spark, args.silver, args.silver_table)
    run_etl(spark, args.csv, Layers(bronze, silver), args.run_date, args.append)


def analysis(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the most updated customers and the mean age."""
    return run_analysis(spark, args.csv, args.run_date, args.top)


def quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and publish data quality metrics for silver."""
    metrics = VersionedTable(spark, args.metrics)
    result = run_quality(
        layer_table(spark, args.silver), metrics, args.run_time, args.all_dates
    )
    if args.metrics_table:
        publish(args.metrics_table, metrics)
    return result


def check_silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split the latest silver snapshot into valid and quarantined customers."""
    run_date = args.run_date or utc_today()
    quarantine = VersionedTable(spark, args.quarantine)
    customers = layer_table(spark, args.silver).read_as_of(run_date)
    quarantine_customers(
        customers, run_date, VersionedTable(spark, args.accepted), quarantine
    )
    return quarantine.read().groupBy("failed_rules").count()


def check_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse CSV lines into typed records and quarantine the invalid lines."""
    quarantine = VersionedTable(spark, args.quarantine)
    quarantine_lines(
        read_lines(spark, args.csv), VersionedTable(spark, args.accepted), quarantine
    )
    return quarantine.read().groupBy("reason").count()


def stream_etl(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming CSV exports into bronze and silver."""
    job = StreamingEtl(spark, args.bronze, args.silver)
    if args.every is None:
        job.catch_up(args.csv, args.run_date)
    else:
        job.start_bronze(args.csv, args.run_date, args.every)
        job.start_silver(args.every)
        spark.streams.awaitAnyTermination()


def stream_ranking(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain the ranking of the most updated customers from the bronze stream."""
    ranking = RunningRanking(spark, args.ranking, args.top)
    ranking.start(
        layer_table(spark, args.bronze).stream(), args.every
    ).awaitTermination()
    return ranking.read()


def full_load(spark: SparkSession, args: Namespace) -> None:
    """Copy the source database's customer table into the lake."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    source = DatabaseTable(args.url, args.table, args.key, properties)
    bronze = Lake(spark, args.lake).full_loads
    run_full_load(source, bronze, args.run_date or utc_today(), args.connections)


def land_changes(spark: SparkSession, args: Namespace) -> None:
    """Ingest a source table's CDC files into bronze."""
    change_log = Lake(spark, args.lake, args.catalog).bronze[args.source_table]
    ingest_files(args.changes, change_log, args.every).awaitTermination()


def land_all(spark: SparkSession, args: Namespace) -> None:
    """Ingest CDC files for all source tables together, so no refresh sees a partial batch."""
    change_logs = Lake(spark, args.lake, args.catalog).bronze
    ingest_database(args.inbox, change_logs, args.every).awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a source table's bronze change log into fewer files."""
    lake = Lake(spark, args.lake, args.catalog)
    table_name = args.source_table
    return run_compaction(lake.bronze[table_name], lake.published_landings(table_name))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge new changes into silver, propagate them to gold and publish both."""
    lake = Lake(spark, args.lake, args.catalog)

    def run_refresh() -> None:
        cities = spark.read.parquet(args.cities)
        lake.refresh(lake.base_load(), cities, args.run_date, args.min_valid or 0.0)

    run_refresh()
    if args.every is not None:
        lake.on_arrival(run_refresh, args.every).awaitTermination()


def rebucket(spark: SparkSession, args: Namespace) -> None:
    """Rewrite silver and gold with a new bucket count; the next refresh publishes them."""
    Lake(spark, args.lake).rebucket(args.buckets)


def feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the change feed of customer inserts, updates and deletes from published refreshes."""
    return Lake(spark, args.lake).gold_customers.published_feed(
        args.after_run, args.net
    )


def other_types(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count customer values whose source type is incompatible with the column type."""
    return Lake(spark, args.lake).silver.other_types()


def convert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register a conversion for type-mismatched values; the next refresh applies it to gold."""
    Lake(spark, args.lake).silver.convert(args.column, args.expression)
    return other_types(spark, args)


def reload(spark: SparkSession, args: Namespace) -> None:
    """Resync silver from a new full load after a CDC gap."""
    Lake(spark, args.lake).reload(args.taken_at)


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile silver against all of bronze and repair mismatched customers."""
    lake = Lake(spark, args.lake)
    findings = VersionedTable(spark, args.findings)
    return run_repair(
        lake.silver, lake.base_load(), lake.bronze["customer"].read(), findings
    )


def monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain one streaming metric from the bronze change logs."""
    lake = Lake(spark, args.lake)
    path = f"{args.lake}/gold/{args.figure}"
    changes = lake.bronze["customer"].stream()
    match args.figure:
        case "hourly-operations":
            job = HourlyOperations(spark, path)
            query = job.start(
                {name: log.stream() for name, log in lake.bronze.items()}, args.every
            )
        case "daily-quality":
            job = DailyQuality(spark, path)
            query = job.start(changes, args.run_date or utc_today(), args.every)
        case "regional-totals":
            job = RegionalTotals(spark, path, spark.read.parquet(args.cities))
            job.load(lake.base_load())
            query = job.start(lake.silver.since_reload(changes), args.every)
        case _:
            job = EditBursts(spark, path)
            query = job.start(changes, args.every)
    query.awaitTermination()
    return job.read()


def views(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return a user's authorized view of a table, or an access report for all users."""
    tables = Lake(spark, args.lake).granted_tables(spark.read.parquet(args.cities))
    policy = RoleViews(
        tables, spark.read.parquet(args.members), spark.read.parquet(args.grants)
    )
    if args.user is None:
        return policy.run()
    user_views = policy.views_of(args.user)
    if args.view not in user_views:
        raise PermissionError(f"{args.user} holds no grant on {args.view}")
    return user_views[args.view]


def publish_views(spark: SparkSession, args: Namespace) -> None:
    """Publish the catalog views that enforce each user's grants."""
    Lake(spark, args.lake, args.catalog).user_catalog().publish()


def set_policy(spark: SparkSession, args: Namespace) -> None:
    """Replace the group memberships and grants that the catalog views enforce."""
    members = spark.read.parquet(args.members)
    grants = spark.read.parquet(args.grants)
    logins = spark.read.parquet(args.logins) if args.logins else None
    Lake(spark, args.lake, args.catalog).user_catalog().set_policy(
        members, grants, logins
    )


def gate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a batch into silver if it passes the quality gate, and report the run history."""
    gate_kwargs = {} if args.min_valid is None else {"min_valid_share": args.min_valid}
    silver = GatedSilver(spark, args.silver, args.silver_table, **gate_kwargs)
    silver.offer(spark.read.parquet(args.versions), args.run_date or utc_today())
    return silver.runs.read()


def store_history(spark: SparkSession, args: Namespace) -> None:
    """Write all customer versions, Z-ordered for fast lookups by customer or month."""
    AuditHistory(spark, args.history).store(spark.read.parquet(args.versions))


def look_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch the audit history for one customer or one month."""
    history = AuditHistory(spark, args.history)
    if (args.customer is None) == (args.month is None):
        raise SystemExit("give either --customer or --month")
    if args.month is None:
        return history.of_customer(args.customer)
    return history.of_month(*map(int, args.month.split("-")))


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query by name."""
    queries_by_name = discover_queries()
    if args.name not in queries_by_name:
        raise SystemExit(
            f"no query is called {args.name}; choose from: {', '.join(sorted(queries_by_name))}"
        )
    return queries_by_name[args.name](spark, args.data)


JOBS = {
    etl: "csv bronze silver bronze-table silver-table run-date append",
    analysis: "csv run-date top",
    quality: "silver metrics metrics-table run-time all-dates",
    check_silver: "silver accepted quarantine run-date",
    check_csv: "csv accepted quarantine",
    stream_etl: "csv bronze silver run-date every",
    stream_ranking: "bronze ranking top every",
    full_load: "lake url table key properties connections run-date",
    land_changes: "lake catalog source-table changes every",
    land_all: "lake catalog inbox every",
    compact: "lake catalog source-table",
    refresh: "lake catalog cities run-date min-valid every",
    rebucket: "lake buckets",
    feed: "lake after-run net",
    other_types: "lake",
    convert: "lake column expression",
    reload: "lake taken-at",
    repair: "lake findings",
    monitor: "lake figure cities run-date every",
    views: "lake cities members grants user view",
    publish_views: "lake catalog",
    set_policy: "lake catalog members grants logins",
    gate: "versions silver silver-table run-date min-valid",
    store_history: "versions history",
    look_up: "history customer month",
    query: "name data",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in ``lakeline.queries``, keyed by name."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{name}")
        for name in queries.QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> ArgumentParser:
    """Build one subcommand per entry in ``JOBS``, adding ``--output`` if it returns a result."""
    parser = ArgumentParser(
        prog="lakeline", description="Jobs of the customer data lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for job, options in JOBS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, output=None)
        subparser.add_argument(
            "--job-name", default=f"lakeline-{name}", help="name of the Spark job"
        )
        has_result = inspect.signature(job).return_annotation is DataFrame
        for option in options.split() + ["output"] * has_result:
            subparser.add_argument(
                f"--{option}",
                required="default" not in OPTIONS[option],
                **OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and display or write its result, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lakeline").setLevel(logging.INFO)
    result = args.job(job_session(args.job_name), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
