"""End-to-end lakehouse refresh: update silver from new bronze batches, update gold, then publish.

A run first records its offset range (the "cut"): the bronze batches it will consume from each
source table. All tables then process that range, regardless of what arrives in the meantime, and
are published atomically. Each table commits its progress with its rows, so the next run completes
an interrupted one, and a run that finds nothing new writes no data.
"""

from collections.abc import Callable
from datetime import date, datetime, time
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeline.functions.dates import to_naive_utc, utc_today
from lakeline.jobs.contacts import ContactDirectory, ContactReplica
from lakeline.jobs.customer_view import CustomerView, RunningAggregates
from lakeline.jobs.operations import DailyOperations
from lakeline.jobs.replication import full_load_table
from lakeline.jobs.user_catalog import UserCatalog
from lakeline.plans.geography import places, with_region
from lakeline.plans.quality import (
    meets_validity_threshold,
    metrics_from_observed_counts,
)
from lakeline.schema import (
    CHANGE_SCHEMAS,
    CITY,
    CITY_NAME,
    COUNTRY,
    REGION,
    SOURCE_CUSTOMER,
)
from lakeline.session import run_concurrently
from lakeline.sources.bucketed import (
    BucketedTable,
    get_required_bucket_count,
    publish_views_atomically,
    get_revisions,
)
from lakeline.sources.change_log import PART, ChangeLog, get_consistent_offsets
from lakeline.sources.folders import Folder
from lakeline.sources.streams import read_file_name_stream
from lakeline.streaming.history import UpdateHistory
from lakeline.streaming.runner import for_each_batch
from lakeline.streaming.silver import IncrementalSilver


class QualityThresholdError(RuntimeError):
    """Raised when too few customers pass the quality rules for a run to be published."""


class OffsetRange(NamedTuple):
    """The bronze batches a run consumes per source table: ``since`` to ``until`` (exclusive)."""

    number: int
    since: dict[str, int]
    until: dict[str, int]


class Lake:
    """The ``bronze``, ``silver`` and ``gold`` layers under one root path.

    With a ``prefix``, such as ``lake.`` for a database, the tables are also registered in the
    catalog as ``<prefix>bronze_customer``, ``<prefix>gold_customers`` and so on.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None):
        self.spark = spark
        self.root = root
        self.prefix = prefix
        self.full_loads = full_load_table(spark, f"{root}/bronze/full_loads")
        self.bronze = {
            name: ChangeLog(
                spark, f"{root}/bronze/changes", name, self._name(f"bronze_{name}")
            )
            for name in CHANGE_SCHEMAS
        }
        self.silver = IncrementalSilver(spark, f"{root}/silver/customers")
        self.silver_history = UpdateHistory(
            spark, f"{root}/silver/history", self.silver.table
        )
        self.silver_contacts = ContactReplica(
            spark, f"{root}/silver/contacts", self.silver.table
        )

        gold_path = f"{root}/gold"
        sources = (
            self.silver.table,
            self.silver_history.table,
            self.silver_contacts.counts,
        )
        self.gold_customers = CustomerView(
            spark, f"{gold_path}/customers", f"{gold_path}/feed", *sources
        )
        self.gold_aggregates = RunningAggregates(
            spark, f"{gold_path}/aggregates", self.gold_customers
        )
        self.gold_contacts = ContactDirectory(
            spark, f"{gold_path}/contacts", self.silver, self.silver_contacts
        )
        self.gold_operations = DailyOperations(spark, f"{gold_path}/operations")
        self.quality_metrics = BucketedTable(spark, f"{gold_path}/quality")
        self.places = BucketedTable(spark, f"{gold_path}/places")

    def refresh(
        self,
        full_load_df: DataFrame,
        cities: DataFrame,
        as_of: date | None = None,
        min_valid_share: float = 0.0,
    ) -> None:
        """Merge new bronze batches into silver, propagate the changes to gold, and publish both.

        ``full_load_df`` is read on the first run only. The run aborts if a step fails or the
        fraction of valid customers is below ``min_valid_share``; readers then keep seeing the last
        successful run. Tables that have outgrown their buckets are rebucketed before publishing.
        """
        self.update_silver(full_load_df)
        self.update_gold(cities, as_of or utc_today())
        counts = self.gold_customers.quality_counts()
        if not meets_validity_threshold(counts, min_valid_share):
            raise QualityThresholdError(
                f"only {counts['valid_rows']} of {counts['rows']} are valid"
            )
        self.rebucket()
        self.publish()

    def on_arrival(
        self, callback: Callable[[], None], every: str | None = None
    ) -> StreamingQuery:
        """Invoke ``callback``, which should call :meth:`refresh`, when new files reach bronze."""
        (changes_dir := Folder(self.spark, f"{self.root}/bronze/changes")).create()
        new_files_df = read_file_name_stream(self.spark, changes_dir.path)
        return for_each_batch(
            new_files_df, lambda *_: callback(), f"{self.root}/gold", every
        )

    def update_silver(self, full_load_df: DataFrame) -> None:
        """Finish the previous offset range if needed, then record and process a new one."""
        self.silver.load(full_load_df)
        self.silver_history.load(full_load_df)
        run_concurrently(self.spark, *self._outstanding_merges())
        self.take_cut()
        run_concurrently(self.spark, *self._outstanding_merges())

    def cut(self) -> OffsetRange:
        """Return the last recorded offset range."""
        zero_offsets = dict.fromkeys(self.bronze, 0)
        return OffsetRange(
            *self.silver.table.note.get("cut", (0, zero_offsets, zero_offsets))
        )

    def take_cut(self) -> None:
        """Record the bronze batches completed since the last offset range, if any, as the next."""
        last_range = self.cut()
        if (
            end_offsets := get_consistent_offsets(self.bronze, last_range.until)
        ) != last_range.until:
            self.silver.table.annotate(
                cut=OffsetRange(last_range.number + 1, last_range.until, end_offsets)
            )

    def update_gold(self, cities: DataFrame, as_of: date) -> None:
        """Update gold to reflect changes in silver, ``cities`` or ``as_of``."""
        if self._outstanding_merges():
            raise RuntimeError("silver has not taken all of its cut; update it first")
        cities_hash = _hash_cities(cities)

        def update_customers() -> None:
            self.gold_customers.update(cities, as_of, cities_hash)
            run_concurrently(self.spark, self.gold_aggregates.update, update_quality)

        def update_quality() -> None:
            counts = self.gold_customers.quality_counts()
            if counts != self.quality_metrics.note.get("counts"):
                self.quality_metrics.replace(
                    metrics_from_observed_counts(self.spark, counts), counts=counts
                )

        def update_places() -> None:
            if cities_hash != self.places.note.get("listed"):
                self.places.replace(places(cities), listed=cities_hash)

        update_operations = partial(
            self.gold_operations.update, list(self.bronze.values()), self.cut().until
        )
        run_concurrently(
            self.spark,
            update_customers,
            self.gold_contacts.update,
            update_operations,
            update_places,
        )
        if self.gold_customers.note.get("complete") != self._state():
            self.gold_customers.annotate(complete=self._state())

    def rebucket(self, num_buckets: int | None = None) -> None:
        """Rebucket all bucketed tables to ``num_buckets``, or to the count their sizes require.

        Readers keep using the old files until :meth:`publish`. If this is interrupted, results
        remain correct and the next call realigns the bucket counts.
        """
        all_tables = {*self.tables().values(), *self.gold_customers.sources.values()}
        if tables := [table for table in all_tables if table.keys and table.exists()]:
            num_buckets = (
                get_required_bucket_count(tables)
                if num_buckets is None
                else num_buckets
            )
            run_concurrently(
                self.spark, *(partial(table.rebucket, num_buckets) for table in tables)
            )

    def tables(self) -> dict[str, BucketedTable]:
        """Return the tables to publish, keyed by name without the catalog prefix."""
        return {
            "silver_customers": self.silver.table,
            "silver_contacts": self.silver_contacts.table,
            "gold_customers": self.gold_customers,
            "gold_aggregates": self.gold_aggregates,
            "gold_contacts": self.gold_contacts,
            "gold_operations": self.gold_operations,
            "quality_metrics": self.quality_metrics,
            "places": self.places,
        }

    def publish(self) -> None:
        """Publish the current table versions. The ``published`` view identifies the run."""
        if self.gold_customers.note.get("complete") != self._state():
            raise RuntimeError("gold has not taken all of silver; update it first")
        tables = {
            name: table for name, table in self.tables().items() if table.exists()
        }
        if self.prefix is None:
            for table in tables.values():
                table.mark_published(table.version())
        else:
            catalog_tables = {self._name(name): table for name, table in tables.items()}
            end_offsets = {
                f"{name}_landings": end for name, end in self.cut().until.items()
            }
            run_number = self.gold_customers.note["run"]
            publish_views_atomically(
                catalog_tables,
                self._name("published"),
                run_no=run_number,
                **end_offsets,
            )

    def published_landings(self, source_table: str) -> int | None:
        """Return a table's number of published bronze batches, or None if no run is published.

        Compaction should stop at this offset, or it would expose later batches in the users' views
        of bronze.
        """
        return self.gold_operations.published().note.get("until", {}).get(source_table)

    def base_load(self) -> DataFrame:
        """Return the full load the change log continues from: the last reload or the earliest."""
        if reloaded_at := self.silver.reloaded_at():
            return self._full_load(reloaded_at.date())
        load_dates = self.full_loads.stored_partitions(source_table="customer")
        if not load_dates:
            raise FileNotFoundError(
                f"{self.full_loads.path} holds no full load of the customers"
            )
        return self._full_load(date.fromisoformat(load_dates[0]))

    def reload(self, snapshot_time: date | datetime) -> None:
        """Reload silver from that UTC day's bronze full load to repair a gap in the change log.

        A date is treated as midnight. The next refresh propagates the differences to gold.
        """
        if not isinstance(snapshot_time, datetime):
            snapshot_time = datetime.combine(snapshot_time, time())
        last_reloaded_at = self.silver.reloaded_at()
        if last_reloaded_at is None or last_reloaded_at < to_naive_utc(snapshot_time):
            full_load_df = self._full_load(to_naive_utc(snapshot_time).date())
            self.silver_history.reload(full_load_df)
            self.silver.reload(full_load_df, snapshot_time)

    def granted_tables(self, cities: DataFrame) -> dict[str, DataFrame]:
        """Return the published tables, each with a region column, keyed by their names in grants."""
        silver_df = self.silver.table.read_published()
        end_offset = self.published_landings("customer")
        return {
            "bronze": with_region(
                self.bronze["customer"].read_until(end_offset), cities
            ),
            "silver": with_region(silver_df, cities),
            "gold_customers": self.gold_customers.read_published(),
            "gold_aggregates": self.gold_aggregates.read_published(),
        }

    def user_catalog(self) -> UserCatalog:
        """Expose :meth:`granted_tables` to SQL users. The lake must be published to the catalog."""
        if self.prefix is None:
            raise ValueError(
                "only a lake with a catalog prefix can have lasting user views"
            )

        def build_region_query(table: str) -> str:
            return (
                f"SELECT own.*, place.{REGION} FROM {self._name(table)} own "
                f"LEFT JOIN {self._name('places')} place "
                f"ON own.{COUNTRY} = place.{COUNTRY} AND own.{CITY_NAME} = place.{CITY_NAME}"
            )

        self.bronze["customer"].publish()
        offset_subquery = f"(SELECT customer_landings FROM {self._name('published')})"
        is_published = f"(try_cast({PART} AS BIGINT) >= {offset_subquery}) IS NOT TRUE"
        queries = {
            "bronze": f"{build_region_query('bronze_customer')} WHERE {is_published}",
            "silver": build_region_query("silver_customers"),
            "gold_customers": f"SELECT * FROM {self._name('gold_customers')}",
            "gold_aggregates": f"SELECT * FROM {self._name('gold_aggregates')}",
        }
        return UserCatalog(self.spark, f"{self.root}/policy", self.prefix, queries)

    def _state(self) -> dict[str, int]:
        """Return the current offset range number and each table's revision."""
        return {
            "cut": self.cut().number,
            **get_revisions(self.tables() | self.gold_customers.sources),
        }

    def _outstanding_merges(self) -> list[partial]:
        """Return a merge task for each silver table yet to process the last offset range."""
        offset_range = self.cut()
        customer_targets = [
            ("customer", self.silver),
            ("customer", self.silver_history),
        ]
        tasks = []
        for source, table in [*customer_targets, ("contact", self.silver_contacts)]:
            start = offset_range.since[source]
            end = offset_range.until[source]
            if start < end and not table.has_batch(offset_range.number):
                changes_df = self.bronze[source].read_landings(start, end)
                tasks.append(partial(table.merge, changes_df, offset_range.number))
        return tasks

    def _full_load(self, load_date: date) -> DataFrame:
        if str(load_date) not in self.full_loads.stored_partitions(
            source_table="customer"
        ):
            raise FileNotFoundError(
                f"{self.full_loads.path} holds no full load of {load_date}"
            )
        df = self.full_loads.read(source_table="customer", load_date=str(load_date))
        return df.select(SOURCE_CUSTOMER.names)

    def _name(self, table: str) -> str | None:
        return None if self.prefix is None else self.prefix + table


def _hash_cities(cities: DataFrame) -> str:
    """Return an order-independent hash of the rows in ``cities``."""
    return str(
        cities.agg(F.sum(F.xxhash64(*CITY.names).cast("decimal(20, 0)"))).first()[0]
    )
