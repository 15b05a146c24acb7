"""Customer version history in a single table, optimized for lookups by customer or month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.dates import day
from lakeline.operators.zorder import sort_by_z_order
from lakeline.schema import KEY, VERSION_DATE
from lakeline.sources.versioned import VersionedTable

# The row group size sets the granularity of data skipping for lookups.
ROW_GROUP_BYTES = 32 * 2**20


class AuditHistory:
    """All customer versions, stored as plain Parquet and Z-ordered by customer key and date.

    Each row group covers a narrow range of keys and dates, so min/max statistics prune N row
    groups to about sqrt(N) for either kind of lookup. For customer lookups, a bloom filter also
    skips row groups that do not contain the key. Any Parquet reader benefits from this layout.
    """

    def __init__(
        self, spark: SparkSession, path: str, row_group_bytes: int = ROW_GROUP_BYTES
    ):
        options = {
            "parquet.block.size": row_group_bytes,
            f"parquet.bloom.filter.enabled#{KEY}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        self.table = VersionedTable(spark, path, options)

    def store(self, versions: DataFrame, files: int | None = None) -> None:
        """Overwrite the table with ``versions``, keeping null dates, null keys and duplicates."""
        self.table.replace(
            sort_by_z_order(versions, [F.unix_date(VERSION_DATE), F.col(KEY)], files)
        )

    def of_customer(self, key: int | None) -> DataFrame:
        """Return all versions of one customer. A null key matches no rows."""
        return self.table.read().filter(F.col(KEY) == F.lit(key))

    def of_month(self, year: int, month: int) -> DataFrame:
        """Return all versions dated in the given month, regardless of when they arrived."""
        month_start = day(date(year, month, 1))
        return self.table.read().filter(
            F.col(VERSION_DATE).between(month_start, F.last_day(month_start))
        )
