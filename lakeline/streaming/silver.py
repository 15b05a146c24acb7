"""Incrementally update the silver layer as files arrive, reading each file once."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from lakeline.jobs.etl import layer_table
from lakeline.jobs.replication import Replica
from lakeline.operators.ranking import latest_value
from lakeline.plans.analytics import UPDATE_COUNT
from lakeline.plans.changes import payload
from lakeline.plans.layers import (
    nullify_malformed_phone,
    normalise,
    to_bronze,
    version_order,
)
from lakeline.schema import CUSTOMER, KEY, PHONE, PROCESSING_DATE, SOURCE_PHONE, record
from lakeline.sources.change_log import ChangeLog
from lakeline.sources.csv_files import stream_csv
from lakeline.sources.layouts import (
    apply_variant_conversions,
    variant_column_name,
    summarize_variant_usage,
)
from lakeline.sources.versioned import MergeTable
from lakeline.streaming.runner import write_batches, write_files


class StreamedReplica(Replica):
    """A replica of a source table, updated by streaming CDC files from bronze."""

    def start(
        self, changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Merge the ``changes`` stream into the table. Any full load must be applied first."""
        return write_batches(changes, self.table, self.merge, trigger_interval)

    def follow(
        self, change_log: ChangeLog, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Like :meth:`start`, but stream new files from ``change_log`` using its current schema.

        If a column is added or widened while the query is running, it fails to avoid losing that
        column's values. The next run reprocesses the same files with the new schema.
        """
        changes = change_log.stream()

        def check_schema_and_merge(rows: DataFrame, batch_id: int) -> None:
            current_dtypes = {
                (field.name, field.dataType.simpleString())
                for field in change_log.change_schema
            }
            if changed_columns := dict(current_dtypes - set(changes.dtypes)):
                raise RuntimeError(
                    f"{', '.join(sorted(changed_columns))} landed meanwhile; run again"
                )
            self.merge(rows, batch_id)

        return write_batches(
            changes, self.table, check_schema_and_merge, trigger_interval
        )


class IncrementalSilver(StreamedReplica):
    """Current customer records, normalised and with malformed phone numbers set to null."""

    def prepare(self, changes: DataFrame) -> DataFrame:
        """Normalise changes to the lake's conventions and nullify malformed phone numbers."""
        return nullify_malformed_phone(normalise(super().prepare(changes)))

    def fitted(self, changes: DataFrame) -> DataFrame:
        """Conform changes to the stored schema and apply the :meth:`conversions`."""
        rows = super().fitted(changes)
        conversions = self.conversions()
        return (
            self.prepare(
                apply_variant_conversions(_to_source_columns(rows), conversions)
            )
            if conversions
            else rows
        )

    def conversions(self) -> Mapping[str, str]:
        """Return the SQL expressions that convert type-mismatched values, by source column."""
        return self.table.note.get("conversions", {})

    def convert(self, column: str, expression: str) -> None:
        """Register a SQL ``expression`` over ``value`` for a source ``column`` whose type changed.

        For example, ``try_to_date(string(value), 'dd/MM/yyyy')``. The expression should return null
        rather than fail on invalid input. Results are normalised like any other value. Existing
        rows are rewritten once, atomically, and later batches are converted as they arrive. This
        replaces any previous conversion for the column; use the expression ``NULL`` to undo one.
        """
        stored_df = _to_source_columns(self.table.combined())
        conversions = self.conversions()
        if column not in payload(stored_df.drop(self.key)):
            raise ValueError(
                f"{column} is not a source column that can change its type"
            )
        if conversions.get(column) == expression:
            return
        conversions = {**conversions, column: expression}
        if variant_column_name(column) in stored_df.columns:
            rows = self.prepare(apply_variant_conversions(stored_df, conversions))
            self.table.replace(rows, conversions=conversions)
        else:
            # Nothing to convert yet. Resolve the expression now so a typo can't fail a later merge.
            stored_df.select(F.lit(None).cast("variant").alias("value")).selectExpr(
                expression
            )
            self.table.annotate(conversions=conversions)

    def other_types(self) -> DataFrame:
        """Count current customers' type-mismatched values, and how many remain unconverted."""
        return summarize_variant_usage(_to_source_columns(self.read()))


class StreamingEtl:
    """Load incoming CSV exports into bronze and silver using two chained streaming queries."""

    def __init__(self, spark: SparkSession, bronze_path: str, silver_path: str):
        self.spark = spark
        self.bronze = layer_table(spark, bronze_path)
        self.silver = MergeTable(
            spark, silver_path, [KEY], _get_latest_with_update_count
        )

    def start_bronze(
        self,
        csv_path: str,
        run_date: date | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Append records from new files to bronze, partitioned by ``run_date`` or the batch date."""
        records = stream_csv(self.spark, csv_path, CUSTOMER)
        bronze_df = to_bronze(records, run_date or F.current_date())
        return write_files(
            bronze_df, self.bronze.path, PROCESSING_DATE, trigger_interval
        )

    def start_silver(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Upsert new bronze rows into silver."""
        self.silver.create(record(self.bronze.schema, num_atualizacoes=LongType()))
        updates_df = self.bronze.stream().withColumn(
            UPDATE_COUNT, F.lit(1).cast("bigint")
        )
        return write_batches(
            updates_df, self.silver, self.silver.merge, trigger_interval
        )

    def catch_up(self, csv_path: str, run_date: date | None = None) -> None:
        """Bring both layers up to date with the files under ``csv_path``."""
        self.start_bronze(csv_path, run_date).awaitTermination()
        self.start_silver().awaitTermination()

    def read(self) -> DataFrame:
        """Return the latest record and cumulative record count for each customer.

        The table stores the raw phone number because it is needed to break ties with later versions.
        """
        return nullify_malformed_phone(self.silver.read())


def _to_source_columns(rows: DataFrame) -> DataFrame:
    """Rename silver columns back to their source names."""
    return rows.withColumnRenamed(PHONE, SOURCE_PHONE)


def _get_latest_with_update_count(rows: DataFrame) -> DataFrame:
    records = rows.drop(UPDATE_COUNT)
    latest_record = latest_value(
        F.struct(*records.drop(KEY).columns), version_order(records)
    )
    customers = rows.groupBy(KEY).agg(
        latest_record.alias("record"), F.sum(UPDATE_COUNT).alias(UPDATE_COUNT)
    )
    return customers.select(KEY, "record.*", UPDATE_COUNT)
