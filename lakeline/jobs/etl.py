"""Load customer CSV exports into the bronze and silver layers."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructType

from lakeline.functions.dates import format_partition_date, utc_today
from lakeline.plans.layers import to_bronze, to_silver
from lakeline.schema import CUSTOMER, PHONE, PROCESSING_DATE, SOURCE_PHONE, record
from lakeline.sources.csv_files import read_csv
from lakeline.sources.partitioned import PartitionedTable


def layer_table(
    spark: SparkSession,
    path: str,
    name: str | None = None,
    source: StructType = CUSTOMER,
) -> PartitionedTable:
    """Return a bronze or silver table for the ``source`` schema, partitioned by run date."""
    columns = {PHONE if f.name == SOURCE_PHONE else f.name: f.dataType for f in source}
    schema = record(**columns, anomesdia=StringType())
    return PartitionedTable(spark, path, schema, [PROCESSING_DATE], name)


@dataclass(frozen=True)
class Layers:
    """The bronze and silver tables of one feed."""

    bronze: PartitionedTable
    silver: PartitionedTable

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, prefix: str, source: StructType = CUSTOMER
    ) -> "Layers":
        """Create both tables under ``root``, registered in the catalog as ``<prefix>_<layer>``."""
        tables = [
            layer_table(spark, f"{root}/{layer}", f"{prefix}_{layer}", source)
            for layer in ("bronze", "silver")
        ]
        for table in tables:
            table.create_in_catalog()
        return cls(*tables)

    def register(self, partition_values: list[str]) -> None:
        """Register completed processing date partitions in the catalog, silver last."""
        for table in (self.bronze, self.silver):
            table.register([(value,) for value in partition_values])


def run_etl(
    spark: SparkSession,
    csv_path: str,
    layers: Layers,
    run_date: date | None = None,
    append: bool = False,
) -> None:
    """Load the CSV files under ``csv_path`` into the ``run_date`` partition of both layers.

    By default the partition is overwritten, so reruns are idempotent. With ``append``, rows are
    appended to the bronze partition instead, for feeds that deliver several times a day. In both
    modes silver is built from the stored bronze partition: the CSV is parsed once, and silver keeps
    one row per customer and date.

    Input with no records is treated as a failed export: the load raises an error rather than
    overwrite an existing partition with no data.
    """
    run_date = run_date or utc_today()
    bronze_df = to_bronze(read_csv(spark, csv_path, CUSTOMER), run_date)
    if append:
        layers.bronze.append(bronze_df)
    else:
        if (
            format_partition_date(run_date) in layers.bronze.stored_partitions()
            and bronze_df.isEmpty()
        ):
            raise ValueError(
                f"{csv_path} has no records to replace those of {run_date} with"
            )
        layers.bronze.replace_partitions(bronze_df)
    layers.silver.replace_partitions(
        to_silver(layers.bronze.read(anomesdia=format_partition_date(run_date)))
    )
    layers.register([format_partition_date(run_date)])
