"""Partitioned Parquet tables, optionally registered in the catalog."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeline.functions.dates import format_partition_date
from lakeline.sources.catalog import quote_literal
from lakeline.sources.folders import Folder
from lakeline.sources.streams import read_file_stream


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table. ``name`` is the optional catalog table that points at ``path``.

    ``schema`` includes the partition columns, so a partition value such as ``20250701`` is read
    as a string instead of being inferred as a number.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    name: str | None = None

    def read(self, **partition_filters: object) -> DataFrame:
        """Read the table, pruning to the partitions that match any given filters."""
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )
        for column, value in partition_filters.items():
            df = df.filter(F.col(column) == value)
        return df

    def read_as_of(self, day: date) -> DataFrame:
        """Read the latest ``yyyyMMdd`` partition on or before ``day``; empty if there is none."""
        candidates = [
            value
            for value in self.stored_partitions()
            if value <= format_partition_date(day)
        ]
        return self.read(**{self.partition_by[0]: max(candidates, default=None)})

    def stream(self) -> DataFrame:
        """Read the table as a stream. Intended for append-only tables."""
        return read_file_stream(self.spark, self.path, self.schema)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table. Not idempotent: repeating the call writes duplicates."""
        self._writer(df).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        The old files are kept until the new ones are complete, so this is safe to retry.
        """
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that a write produces a few large files per partition.

        This adds a shuffle, in which Spark splits large partitions across tasks. It is worthwhile
        when every task would otherwise write small files to many partitions.
        """
        return df.hint("rebalance", *self.partition_by)

    def stored_partitions(self, **parent_partitions: object) -> list[str]:
        """Return the sorted stored values of the partition column below ``parent_partitions``."""
        folder = Folder(self.spark, self.path)
        for column in self.partition_by[: len(parent_partitions)]:
            folder /= f"{column}={parent_partitions[column]}"
        prefix = f"{self.partition_by[len(parent_partitions)]}="
        return [
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        ]

    def create_in_catalog(self) -> None:
        """Create the catalog table if it does not exist. No partitions are registered."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.partition_by)}) LOCATION {quote_literal(self.path)}"
        )

    def register(self, partitions: Iterable[Sequence[object]]) -> None:
        """Register ``partitions``, each a tuple of partition values, in the catalog table."""
        clauses = [
            "PARTITION ({})".format(
                ", ".join(
                    f"{c} = {quote_literal(v)}"
                    for c, v in zip(self.partition_by, values)
                )
            )
            for values in partitions
        ]
        if self.name is not None and clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
            self.spark.catalog.refreshTable(self.name)

    def registered_partitions(self) -> list[str]:
        """Return the sorted values of the first partition column registered in the catalog."""
        paths = [
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]
        return sorted({path.split("/")[0].partition("=")[2] for path in paths})

    def read_through_catalog(self) -> DataFrame:
        """Read only the partitions registered in the catalog."""
        return self.spark.table(self.name).select(self.schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(self.schema.names).write.partitionBy(*self.partition_by)
