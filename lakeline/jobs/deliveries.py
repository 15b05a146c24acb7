"""Load customer history from dated deliveries, with one processing date per delivery."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeline.functions.dates import day, format_partition_date
from lakeline.jobs.etl import Layers
from lakeline.plans.layers import (
    delivery_dates,
    nullify_malformed_phone,
    latest_versions,
    normalise,
    silver_snapshots,
    to_bronze,
    to_silver,
)
from lakeline.schema import (
    CUSTOMER_VERSION,
    DELIVERY_DATE,
    KEY,
    PHONE,
    PROCESSING_DATE,
    VERSION_DATE,
    VERSION_ORDER,
    record,
)
from lakeline.session import materialize, unique_work_dir
from lakeline.sources.partitioned import PartitionedTable
from lakeline.sources.versioned import MergeTable

UPSERT_OUTCOMES = ("inserted", "updated", "ignored")


def filter_by_delivery_dates(versions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the versions delivered on any of ``dates``."""
    return versions.filter(F.col(DELIVERY_DATE).isin([day(value) for value in dates]))


def build_bronze_by_delivery(versions: DataFrame) -> DataFrame:
    """Build bronze rows, using each row's delivery date as its processing date."""
    return to_bronze(versions, F.col(DELIVERY_DATE))


def append_deliveries(
    versions: DataFrame, dates: Sequence[date], layers: Layers
) -> None:
    """Append the deliveries for ``dates`` to bronze and silver, one new partition per delivery.

    Each layer is written once, regardless of the number of deliveries. A delivery is considered
    loaded, and is skipped, once its silver partition is registered in the catalog. Files left by an
    interrupted load are overwritten rather than appended to.
    """
    loaded_partitions = layers.silver.registered_partitions()
    pending_dates = [
        value
        for value in dates
        if format_partition_date(value) not in loaded_partitions
    ]
    partition_values = [format_partition_date(value) for value in pending_dates]
    if not pending_dates:
        return

    def write_partitions(table: PartitionedTable, df: DataFrame) -> None:
        if set(partition_values).isdisjoint(table.stored_partitions()):
            table.append(df)
        else:
            table.replace_partitions(df)

    write_partitions(
        layers.bronze,
        build_bronze_by_delivery(filter_by_delivery_dates(versions, pending_dates)),
    )
    bronze_df = layers.bronze.read().filter(
        F.col(PROCESSING_DATE).isin(partition_values)
    )
    write_partitions(layers.silver, to_silver(bronze_df, per=[PROCESSING_DATE]))
    layers.register(partition_values)


def summarize_loads(layers: Layers) -> DataFrame:
    """Count the rows visible through the catalog in each layer, per processing date."""
    bronze = layers.bronze.read_through_catalog().groupBy(PROCESSING_DATE)
    silver = layers.silver.read_through_catalog().groupBy(PROCESSING_DATE)
    return bronze.agg(F.count("*").alias("bronze_rows")).join(
        silver.agg(
            F.count("*").alias("silver_rows"), F.count(PHONE).alias("silver_phones")
        ),
        PROCESSING_DATE,
        "full",
    )


def reprocess_delivery(
    versions: DataFrame, delivery_date: date, bronze: PartitionedTable
) -> None:
    """Overwrite one bronze partition with the deduplicated records of its delivery."""
    deduplicated_df = filter_by_delivery_dates(
        versions, [delivery_date]
    ).dropDuplicates(["seq"])
    bronze.replace_partitions(to_bronze(deduplicated_df, delivery_date))


def summarize_partitions(bronze: PartitionedTable) -> DataFrame:
    """Count rows, distinct records and distinct customers per processing date."""
    return (
        bronze.read()
        .groupBy(PROCESSING_DATE)
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("seq").alias("num_records"),
            F.count_distinct(KEY).alias("num_customers"),
        )
    )


def backfill_snapshots(versions: DataFrame, silver: PartitionedTable) -> None:
    """Write a point-in-time silver snapshot as of each delivery, one partition per delivery."""
    silver.replace_partitions(silver_snapshots(versions, delivery_dates(versions)))


class UpsertedSilver:
    """A single silver table maintained by upserting deliveries, instead of a snapshot per date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(spark, path, [KEY], latest_versions, sorted_by_key=True)

    def read(self) -> DataFrame:
        """Return the latest version of each customer."""
        return self.table.read()

    def upsert(self, delivery: DataFrame) -> DataFrame:
        """Upsert one delivery and return the ``outcome`` for each of its customers.

        The outcome is ``inserted`` for a new customer, ``updated`` if the incoming version is newer
        than the stored one, and ``ignored`` otherwise, so late or replayed versions have no effect.
        Only the key and ordering columns of the stored table are read.
        """
        self.table.create(normalise(delivery).schema)
        version_position = F.struct(*VERSION_ORDER)
        existing_df = self.table.candidates(delivery).select(
            KEY, version_position.alias("old")
        )
        incoming_df = delivery.select(
            KEY, version_position.alias("new"), F.struct("*").alias("row")
        )
        customers = (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(KEY)
            .agg(
                F.max("old").alias("old"),
                F.max("new").alias("new"),
                F.max_by("row", "new").alias("row"),
            )
            .filter(F.col("new").isNotNull())
        )
        old, new = F.col("old"), F.col("new")
        outcome = (
            F.when(old.isNull(), "inserted")
            .when(new > old, "updated")
            .otherwise("ignored")
        )
        classified_df = materialize(customers.select("row.*", outcome.alias("outcome")))
        upserts_df = classified_df.filter(F.col("outcome") != "ignored").drop("outcome")
        self.table.merge_combined(nullify_malformed_phone(normalise(upserts_df)))
        return classified_df.select(KEY, DELIVERY_DATE, "outcome")

    def backfill(self, versions: DataFrame) -> DataFrame:
        """Upsert all deliveries in order into a new table and return outcome counts for each."""
        if self.table.exists():
            raise FileExistsError(f"{self.table.folder.path} already holds a table")
        # Partition by delivery date up front so that each merge reads only its own files.
        spark = versions.sparkSession
        staging_table = PartitionedTable(
            spark,
            unique_work_dir(spark, "deliveries"),
            versions.schema,
            [DELIVERY_DATE],
        )
        staging_table.append(versions)
        deliveries = [
            staging_table.read(dt_arquivo=value)
            for value in staging_table.stored_partitions()
        ]
        outcomes = reduce(
            DataFrame.unionByName, map(self.upsert, deliveries or [versions])
        )
        counts = [
            F.count_if(F.col("outcome") == name).alias(name) for name in UPSERT_OUTCOMES
        ]
        cumulative_rows = F.sum("inserted").over(Window.orderBy(DELIVERY_DATE))
        return (
            outcomes.groupBy(DELIVERY_DATE)
            .agg(*counts)
            .withColumn("silver_rows", cumulative_rows)
        )


class HistoryByMonth:
    """The full version history, partitioned by the month of the version date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = record(CUSTOMER_VERSION, update_month=StringType())
        self.table = PartitionedTable(spark, path, schema, ["update_month"])

    def store(self, versions: DataFrame) -> None:
        """Write the full history. Versions with a null date go to a separate partition."""
        df = versions.withColumn("update_month", F.date_format(VERSION_DATE, "yyyyMM"))
        self.table.replace_partitions(self.table.clustered(df))

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return versions from ``start_date`` to ``end_date`` inclusive, using partition pruning."""
        partition_filter = F.col("update_month").between(
            format_partition_date(start_date)[:6], format_partition_date(end_date)[:6]
        )
        date_filter = F.col(VERSION_DATE).between(day(start_date), day(end_date))
        return self.table.read().filter(partition_filter & date_filter)
