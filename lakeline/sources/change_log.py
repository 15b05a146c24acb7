"""Bronze change log of one replicated table, partitioned by source table and change date.

Under ``source_table=<name>``, ingested batches are stored separately from compacted data:

- ``arrivals/part=<number>/change_date=<day>`` holds one ingested batch (a "landing"). Streams
  read these directories, which are committed atomically and are immutable.
- ``compacted/part=<id>/change_date=<day>`` holds one day in a few files, deduplicated by change.

The table consists of the latest compacted directory for each day plus all later batches. Exactly
those directories are registered as catalog partitions, so every reader sees the same files.
"""

import itertools
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from lakeline.operators.skew import find_hot_keys
from lakeline.plans.changes import change_date
from lakeline.schema import (
    CHANGE_DATE,
    CHANGE_HEADER,
    CHANGE_SCHEMAS,
    DELIVERY_COUNT,
    PRIMARY_KEYS,
    record,
)
from lakeline.sources.catalog import identifier, quote_literal
from lakeline.sources.folders import Folder, CommitLog
from lakeline.sources.layouts import conform_and_union, widen_schema
from lakeline.sources.streams import read_file_stream

# Target output file size for compaction.
TARGET_FILE_BYTES = 128 * 2**20

ARRIVALS = "arrivals"
COMPACTED = "compacted"
PART = "part"

# Per-batch metadata file listing the other tables that are part of the same numbered batch.
COMPANIONS = "_companions"

# Partition value that Spark uses for changes with a null timestamp.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DayPartition(NamedTuple):
    """One date partition of an ingested batch or compaction run."""

    area: str
    name: str
    day: str

    @property
    def partition(self) -> str:
        """The partition name in the catalog table."""
        return f"{CHANGE_DATE}={self.day}/{PART}={self.name}"

    def folder(self, log_dir: Folder) -> Folder:
        return log_dir / self.area / f"{PART}={self.name}" / f"{CHANGE_DATE}={self.day}"


class ChangeLog:
    """The bronze change log of one source table. ``name`` is its optional catalog table.

    One ingestion job and one compaction job may run concurrently. The file system must support
    atomic directory renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        bronze: str,
        source_table: str,
        name: str | None = None,
    ):
        self.spark = spark
        self.source_table = source_table
        self.name = name
        self.folder = Folder(spark, bronze) / f"source_table={source_table}"
        self._arrivals = self.folder / ARRIVALS
        self._layouts = CommitLog(self.folder / "_layouts")
        self._compactions = CommitLog(self.folder / "_compactions")

    @property
    def change_schema(self) -> StructType:
        """The source's declared schema, including any schema evolution since."""
        schema_json = self._layouts.newest()[1]
        return (
            StructType.fromJson(schema_json)
            if schema_json
            else CHANGE_SCHEMAS[self.source_table]
        )

    def append(
        self, changes_df: DataFrame, batch_id: int, companions: Collection[str] = ()
    ) -> None:
        """Write ``changes_df`` as the next batch (numbered from 0), unless it is already stored.

        Values are preserved regardless of type; see :mod:`lakeline.sources.layouts`.
        :func:`get_consistent_offsets` includes the batch only once every table in ``companions``
        has committed it too.
        """
        target_dir = self._landing(batch_id)
        if batch_id < self._compacted()[0]:
            return self.publish()
        if not target_dir.exists():
            schema_version = self._layouts.newest()[0]
            current_schema = self.change_schema
            changes_df = self.fitted(changes_df)
            # Commit the schema before the data so that readers never encounter an unknown column.
            if (
                widened_schema := widen_schema(current_schema, changes_df.schema)
            ) != current_schema:
                self._layouts.add(schema_version + 1, widened_schema.jsonValue())
            staging_dir = self._arrivals.hidden_draft()
            changes_df.select("*", change_date()).write.partitionBy(
                CHANGE_DATE
            ).parquet(staging_dir.path)
            if companions:
                staging_dir.create_file(COMPANIONS, " ".join(companions).encode())
            staging_dir.rename_to(target_dir)
        if self.name is not None:
            table_created = self._declare_columns()
            self._add_partitions(
                self.parts() if table_created else self._landed(batch_id, batch_id + 1)
            )

    def fitted(self, *dfs: DataFrame) -> DataFrame:
        """Conform ``dfs``, whose schemas may differ, to the stored types and union them."""
        protected_columns = [*CHANGE_HEADER.names, PRIMARY_KEYS[self.source_table]]
        return conform_and_union(dfs, self.change_schema, protected_columns)

    def stream(self, **options: object) -> DataFrame:
        """Stream ingested batches with the current schema. Can start before any batch exists."""
        self._arrivals.create()
        schema = record(self.change_schema, part=StringType(), change_date=DateType())
        return read_file_stream(
            self.spark, self._arrivals.path, schema, **options
        ).drop(PART)

    def read(self) -> DataFrame:
        """Read all stored changes, including duplicates not yet removed by compaction."""
        return self._scan(self.parts()).drop(DELIVERY_COUNT, "_file")

    def read_landings(self, start: int, end: int) -> DataFrame:
        """Read the batches in the range ``[start, end)``, including duplicates."""
        return self._scan(self._landed(start, end)).drop(DELIVERY_COUNT, "_file")

    def read_until(self, end: int) -> DataFrame:
        """Like :meth:`read`, but exclude uncompacted batches numbered ``end`` or higher."""
        partitions = [
            p for p in self.parts() if p.area != ARRIVALS or int(p.name) < end
        ]
        return self._scan(partitions).drop(DELIVERY_COUNT, "_file")

    def rows_and_files(self) -> DataFrame:
        """Return the current row and file counts for each change date."""
        by_date = self._scan(self.parts()).groupBy(CHANGE_DATE)
        return by_date.agg(
            F.count("*").alias("rows"), F.count_distinct("_file").alias("files")
        )

    def landings(self, min_count: int = 0) -> int:
        """Count the committed batches, without rechecking the first ``min_count``."""
        batch_ids = itertools.count(max(min_count, self._compacted()[0]))
        return next(
            batch_id for batch_id in batch_ids if not self._landing(batch_id).exists()
        )

    def companions(self, batch_id: int) -> list[str]:
        """Return the other tables that are part of the same batch."""
        batch_dir = self._landing(batch_id)
        return (
            batch_dir.read_bytes(COMPANIONS).decode().split()
            if batch_dir.exists(COMPANIONS)
            else []
        )

    def parts(self) -> list[DayPartition]:
        """Return the table's active partitions."""
        return self._contents()[1]

    def compact(self, end: int | None = None) -> list[str]:
        """Deduplicate and compact the days that have new data since the last compaction.

        Batches numbered ``end`` or higher are skipped. The new files are committed atomically
        once all are written. Returns the compacted days.
        """
        version = self._compactions.newest()[0]
        batch_count, partitions = self._contents(end)
        days = sorted({p.day for p in partitions if p.area == ARRIVALS})
        if batch_count > self._compacted()[0]:
            run_id_by_day = self._compacted()[1] | dict.fromkeys(
                days, run_id := uuid.uuid4().hex
            )
            if days:
                compacted_df = self._once_each_in_files(
                    [p for p in partitions if p.day in days]
                )
                target_dir = self.folder / COMPACTED / f"{PART}={run_id}"
                compacted_df.write.partitionBy(CHANGE_DATE).parquet(target_dir.path)
            self._compactions.add(
                version + 1, {"landings": batch_count, "runs": run_id_by_day}
            )
        self.publish()
        return days

    def superseded_folders(self) -> list[str]:
        """List the paths a retention job may delete once every stream and refresh has read them."""
        compacted_count, run_id_by_day = self._compacted()
        batch_ids = (name.partition("=")[2] for name in self._arrivals.names())
        folders = [
            self._arrivals / f"{PART}={n}"
            for n in batch_ids
            if int(n) < compacted_count
        ]
        for run_dir_name in (compacted_dir := self.folder / COMPACTED).names():
            for day_dir_name in (compacted_dir / run_dir_name).names():
                if (
                    run_id_by_day.get(day_dir_name.partition("=")[2])
                    != run_dir_name.partition("=")[2]
                ):
                    folders.append(compacted_dir / run_dir_name / day_dir_name)
        return [folder.path for folder in folders]

    def publish(self) -> None:
        """Sync the catalog table with the current schema and active partitions.

        New partitions are added before stale ones are dropped, so a concurrent reader may see
        duplicates but never misses a change.
        """
        if self.name is None:
            return
        self._declare_columns()
        registered = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        # List storage after the catalog so that a concurrent batch is not mistaken for a stale one.
        active = {p.partition: p for p in self.parts()}
        self._add_partitions([p for key, p in active.items() if key not in registered])
        if stale_specs := [
            _path_to_partition_spec(key) for key in registered if key not in active
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(stale_specs)}"
            )
        self.spark.catalog.refreshTable(self.name)

    def _add_partitions(self, partitions: list[DayPartition]) -> None:
        clauses = [
            f"{_path_to_partition_spec(p.partition)} LOCATION {quote_literal(p.folder(self.folder).path)}"
            for p in partitions
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _declare_columns(self) -> bool:
        """Sync the catalog table's schema. Returns whether the table was created or recreated."""
        schema = self.change_schema
        if self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)
            catalog_types = dict(self.spark.table(self.name).dtypes)
            target_types = {
                field.name: field.dataType.simpleString() for field in schema
            }
            if all(
                catalog_types.get(name, dtype) == dtype
                for name, dtype in target_types.items()
            ):
                for name in (
                    name for name in target_types if name not in catalog_types
                ):
                    column_ddl = f"{identifier(name)} {target_types[name]}"
                    self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMN {column_ddl}")
                return False
            # Spark cannot alter a Parquet column's type, so recreate the table. Dropping an
            # external table does not delete its files.
            if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
                raise TypeError(
                    f"{self.name} is not the external table of {self.folder.path}"
                )
            self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} "
            f"({schema.toDDL()}, {CHANGE_DATE} DATE, {PART} STRING) USING parquet "
            f"PARTITIONED BY ({CHANGE_DATE}, {PART}) LOCATION {quote_literal(self.folder.path)}"
        )
        return True

    def _landing(self, batch_id: int) -> Folder:
        return self._arrivals / f"{PART}={batch_id}"

    def _landed(self, start: int, end: int) -> list[DayPartition]:
        partitions = []
        for batch_id in range(start, end):
            if not (batch_dir := self._landing(batch_id)).exists():
                raise FileNotFoundError(
                    f"{batch_dir.path} was removed before it had been taken"
                )
            partitions += [
                DayPartition(ARRIVALS, str(batch_id), n.partition("=")[2])
                for n in batch_dir.names()
            ]
        return partitions

    def _compacted(self) -> tuple[int, dict[str, str]]:
        """Return the number of compacted batches and the compaction run ID for each day."""
        state = self._compactions.newest()[1]
        return (state["landings"], state["runs"]) if state else (0, {})

    def _contents(
        self, requested_end: int | None = None
    ) -> tuple[int, list[DayPartition]]:
        """Return the batch count, or ``requested_end``, and the active partitions at that offset.

        The offset is never lower than the number of compacted batches.
        """
        start, run_id_by_day = self._compacted()
        end = (
            self.landings(start) if requested_end is None else max(requested_end, start)
        )
        compacted_partitions = [
            DayPartition(COMPACTED, run_id, day)
            for day, run_id in run_id_by_day.items()
        ]
        return end, compacted_partitions + self._landed(start, end)

    def _scan(self, partitions: Iterable[DayPartition]) -> DataFrame:
        schema = record(
            self.change_schema, change_date=DateType(), **{DELIVERY_COUNT: LongType()}
        )
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        dfs = [self.spark.range(0).select(*null_columns, F.lit("").alias("_file"))]
        for area, area_partitions in itertools.groupby(partitions, lambda p: p.area):
            reader = self.spark.read.schema(schema).option(
                "basePath", (self.folder / area).path
            )
            df = reader.parquet(*(p.folder(self.folder).path for p in area_partitions))
            dfs.append(
                df.select(*schema.names, F.col("_metadata.file_path").alias("_file"))
            )
        return reduce(DataFrame.unionByName, dfs[1:] or dfs).fillna({DELIVERY_COUNT: 1})

    def _once_each_in_files(self, partitions: list[DayPartition]) -> DataFrame:
        """Deduplicate changes and repartition each day by size, never increasing its file count.

        Duplicates of a change hash to the same file, so a single shuffle does both.
        """
        bytes_by_day = Counter()
        input_files_by_day = Counter()
        for partition in partitions:
            size, file_count = partition.folder(self.folder).usage()
            bytes_by_day[partition.day] += size
            input_files_by_day[partition.day] += file_count
        output_files_by_day = {
            day: min(size // TARGET_FILE_BYTES + 1, input_files_by_day[day])
            for day, size in bytes_by_day.items()
        }

        def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
            return df.groupBy(*keys, "change_id").agg(
                F.max_by("row", F.struct("row.captured_ts")).alias("row"),
                F.sum(DELIVERY_COUNT).alias(DELIVERY_COUNT),
            )

        row_struct = F.struct(*self.change_schema.names).alias("row")
        changes_df = self._scan(partitions).select(
            CHANGE_DATE, "change_id", row_struct, DELIVERY_COUNT
        )
        if find_hot_keys(changes_df, ["change_id"], ["change_id"]) is not None:
            # A hot key has too many duplicates for one task, so pre-aggregate them map-side.
            changes_df = deduplicate(changes_df, CHANGE_DATE)
        file_count_map = F.create_map(
            *[F.lit(x) for pair in output_files_by_day.items() for x in pair]
        )
        bucketed_df = changes_df.withColumn(
            "file",
            F.pmod(F.xxhash64("change_id"), file_count_map[_day_partition_value()]),
        )
        bucketed_df = bucketed_df.repartition(
            sum(output_files_by_day.values()), CHANGE_DATE, "file"
        )
        return deduplicate(bucketed_df, CHANGE_DATE, "file").select(
            "row.*", DELIVERY_COUNT, CHANGE_DATE
        )


def get_consistent_offsets(
    logs: Mapping[str, ChangeLog], start_offsets: Mapping[str, int]
) -> dict[str, int]:
    """Return how many batches of each log can be read without splitting a multi-table batch.

    ``start_offsets`` is a previous result, or empty. Ingestion may continue concurrently.
    """
    end_offsets = {
        name: log.landings(start_offsets.get(name, 0)) for name, log in logs.items()
    }

    def is_ahead(name: str) -> bool:
        companions = (
            logs[name].companions(end_offsets[name] - 1)
            if end_offsets[name] > start_offsets.get(name, 0)
            else []
        )
        return any(
            end_offsets.get(other, end_offsets[name]) < end_offsets[name]
            for other in companions
        )

    while leading_table := next(filter(is_ahead, logs), None):
        end_offsets[leading_table] -= 1
    return end_offsets


def _day_partition_value() -> Column:
    return F.coalesce(F.col(CHANGE_DATE).cast("string"), F.lit(NULL_DAY_PARTITION))


def _path_to_partition_spec(path: str) -> str:
    """Convert a ``column=value/column=value`` path to a SQL ``PARTITION`` clause."""
    pairs = (segment.split("=") for segment in path.split("/"))
    assignments = (
        f"{name} = {'NULL' if value == NULL_DAY_PARTITION else quote_literal(value)}"
        for name, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"
