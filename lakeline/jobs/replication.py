"""Replicate a source table with an initial full load followed by CDC batches."""

from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from lakeline.functions.dates import day, to_naive_utc, timestamp_ntz_lit
from lakeline.plans.changes import full_load_to_changes, last_changes, payload
from lakeline.schema import (
    CHANGE_DATE,
    CHANGE_ORDER,
    DELETE,
    KEY,
    SOURCE_CUSTOMER,
    SOURCE_TABLE,
    record,
)
from lakeline.sources.bucketed import BucketedTable, latest_rows_view
from lakeline.sources.catalog import quote_identifiers
from lakeline.sources.change_log import ChangeLog
from lakeline.sources.database import DatabaseTable
from lakeline.sources.folders import Folder
from lakeline.sources.layouts import conform_to_schema
from lakeline.sources.partitioned import PartitionedTable

# CDC metadata columns that a replica stores alongside the payload.
CHANGE_HEADER_COLUMNS = (*CHANGE_ORDER, "op")


def full_load_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the bronze table of customer full loads, partitioned by source table and load date."""
    schema = record(SOURCE_CUSTOMER, source_table=StringType(), load_date=DateType())
    return PartitionedTable(spark, path, schema, [SOURCE_TABLE, "load_date"])


def run_full_load(
    source: DatabaseTable,
    bronze: PartitionedTable,
    load_date: date,
    connections: int = 8,
    source_table: str = "customer",
) -> None:
    """Copy ``source`` into its ``bronze`` partition, overwriting any earlier load for that date.

    ``connections`` sets the number of parallel reads, and therefore the load on the database.
    """
    write_full_load(
        source.read(bronze.spark, connections), bronze, load_date, source_table
    )


def write_full_load(
    df: DataFrame,
    bronze: PartitionedTable,
    load_date: date,
    source_table: str = "customer",
) -> None:
    """Write ``df`` as the full load for ``load_date``, leaving other partitions untouched."""
    df = df.withColumns(
        {SOURCE_TABLE: F.lit(source_table), "load_date": day(load_date)}
    )
    typed_columns = [
        F.col(field.name).cast(field.dataType).alias(field.name)
        for field in bronze.schema
    ]
    bronze.replace_partitions(df.select(typed_columns))
    # Spark writes no partition folder for an empty table, which would look like a missing load.
    folder = Folder(bronze.spark, bronze.path) / f"{SOURCE_TABLE}={source_table}"
    (folder / f"load_date={load_date}").create()


class Replica:
    """A persisted replica of a source table.

    Stores the latest change per key with its timestamp and id. Deletes are kept as tombstones and
    filtered out on read, so a late-arriving older change cannot restore a deleted row. Batches can
    therefore arrive out of order or be replayed, and may add columns or change column types.
    The table is bucketed by its key, so neither merges nor reads shuffle stored rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str = KEY,
        buckets: int | BucketedTable | None = None,
    ):
        self.key = key
        self.table = BucketedTable(
            spark,
            path,
            [key],
            lambda df: last_changes(df, key),
            self._live_rows,
            buckets,
        )

    def load(self, full_load: DataFrame) -> None:
        """Initialize the replica from ``full_load`` (one row per key), unless it already exists."""
        if not self.table.exists():
            self.table.replace(self.prepare(full_load_to_changes(full_load)))

    def reload(self, full_load: DataFrame, snapshot_ts: datetime) -> None:
        """Resync from a newer ``full_load`` that reflects all changes made before ``snapshot_ts``.

        Use this to recover from a gap in the change log. Rows missing from the load are deleted, and
        earlier changes are ignored from now on, however late they arrive. Later changes take
        precedence, even if already merged. A load that is not newer than the last one is a no-op.
        """
        snapshot_ts = to_naive_utc(snapshot_ts)
        last_reload_ts = self.reloaded_at()
        if last_reload_ts is not None and snapshot_ts <= last_reload_ts:
            return
        snapshot_df = self.fitted(full_load_to_changes(full_load)).repartition(
            self.table.buckets, self.key
        )
        joined_df = snapshot_df.join(
            self.table.stored().select(self.key).distinct(), self.key, "full"
        )
        # A row with a timestamp but no change id sorts after all earlier changes and before the rest.
        header_columns = {
            "change_ts": timestamp_ntz_lit(snapshot_ts),
            "op": F.coalesce("op", F.lit(DELETE)),
        }
        self.table.merge_combined(
            joined_df.withColumns(header_columns), reloaded_at=snapshot_ts.isoformat()
        )
        self.table.compact()

    def reloaded_at(self) -> datetime | None:
        """Return the UTC snapshot timestamp of the last :meth:`reload`, if any."""
        iso_timestamp = self.table.note.get("reloaded_at")
        return iso_timestamp and datetime.fromisoformat(iso_timestamp)

    def since_reload(self, changes: DataFrame) -> DataFrame:
        """Filter out the ``changes`` superseded by the last reload."""
        last_reload_ts = self.reloaded_at()
        return (
            changes.filter(F.col("change_ts") >= timestamp_ntz_lit(last_reload_ts))
            if last_reload_ts
            else changes
        )

    def has_batch(self, batch: int) -> bool:
        """Return whether the given batch number has been merged."""
        return self.table.has_batch(batch)

    def merge(self, changes: DataFrame, batch: int | None = None) -> None:
        """Atomically apply a batch of inserts, updates and deletes."""
        # Only the latest change per key is stored, so deduplicate before preparing the rows.
        latest_df = last_changes(self.since_reload(changes), self.key)
        self.table.merge_combined(self.fitted(latest_df), batch)

    def read(self) -> DataFrame:
        """Return the live rows, with ``last_change_id``."""
        return self.table.read()

    def prepare(self, changes: DataFrame) -> DataFrame:
        """Select the header and payload columns to store for each change."""
        return changes.select(*CHANGE_HEADER_COLUMNS, *payload(changes))

    def fitted(self, changes: DataFrame) -> DataFrame:
        """Apply :meth:`prepare` and conform the column types to the stored schema."""
        return conform_to_schema(
            self.prepare(changes),
            self.table.version().schema,
            [*CHANGE_HEADER_COLUMNS, self.key],
        )

    def _live_rows(self, stored: str, columns: Sequence[str]) -> str:
        select_list = quote_identifiers(
            name for name in columns if name not in CHANGE_HEADER_COLUMNS
        )
        latest_sql = latest_rows_view([self.key], CHANGE_ORDER)(stored, columns)
        return f"SELECT {select_list}, change_id AS last_change_id FROM ({latest_sql}) WHERE op <> '{DELETE}'"


def split_capture_batches(changes: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split ``changes`` into ``num_batches`` equal intervals of capture time, yielded in order."""
    captured_ts = F.col("captured_ts")
    min_ts, max_ts = changes.agg(F.min(captured_ts), F.max(captured_ts)).first()
    if min_ts is None:
        yield changes
        return
    remaining_df = changes
    for batch_number in range(1, num_batches):
        is_before_cutoff = captured_ts < timestamp_ntz_lit(
            min_ts + (max_ts - min_ts) * batch_number / num_batches
        )
        yield remaining_df.filter(is_before_cutoff)
        remaining_df = changes.filter(~is_before_cutoff)
    yield remaining_df


def run_compaction(log: ChangeLog, end_offset: int | None = None) -> DataFrame:
    """Compact ``log`` up to ``end_offset`` and return daily row and file counts before and after."""

    def get_file_stats(suffix: str) -> DataFrame:
        return log.rows_and_files().toDF(
            CHANGE_DATE, f"rows_{suffix}", f"files_{suffix}"
        )

    before_df = get_file_stats("before")
    log.compact(end_offset)
    return before_df.join(get_file_stats("after"), CHANGE_DATE, "full").select(
        CHANGE_DATE, "rows_before", "rows_after", "files_before", "files_after"
    )
