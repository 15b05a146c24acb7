"""Per-customer update counts and dates, maintained incrementally from incoming changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.plans.analytics import UPDATE_COUNT
from lakeline.plans.changes import is_live
from lakeline.schema import KEY, VERSION_DATE
from lakeline.sources.bucketed import BucketedTable
from lakeline.streaming.replays import NUM_CHANGES, SeenChanges


class UpdateHistory:
    """Each customer's version count and earliest and latest version dates.

    A version is a full load row or any change other than a delete. Each is counted exactly once,
    even if it is redelivered, arrives late or changes no values.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: BucketedTable | None = None
    ):
        self.table = BucketedTable(
            spark, path, [KEY], _aggregate_history, buckets=buckets
        )
        self._seen = SeenChanges(spark, f"{path}/_seen")

    def load(self, full_load_df: DataFrame) -> None:
        """Initialize the table from a full load with one row per customer, unless it exists."""
        if not self.table.exists():
            self.table.replace(
                _versions_to_history(full_load_df.withColumn(NUM_CHANGES, F.lit(1)))
            )

    def reload(self, full_load_df: DataFrame) -> None:
        """Add one version for each customer in a later full load that has no history yet."""
        new_customers_df = full_load_df.join(self.table.stored(), KEY, "left_anti")
        self.table.merge_combined(
            _versions_to_history(new_customers_df.withColumn(NUM_CHANGES, F.lit(1)))
        )

    def has_batch(self, batch: int) -> bool:
        """Return whether a batch has been fully processed."""
        return self._seen.has_batch(batch)

    def merge(self, changes_df: DataFrame, batch: int) -> None:
        """Add the versions in ``changes_df`` to the history. :meth:`load` must be called first."""
        versions_df = changes_df.filter(is_live()).select(
            "change_id", KEY, VERSION_DATE
        )
        self._seen.take(self._absorb, versions_df, batch)

    def _absorb(self, versions_df: DataFrame, batch: int) -> None:
        self.table.merge(_versions_to_history(versions_df), batch)


def _versions_to_history(versions_df: DataFrame) -> DataFrame:
    return versions_df.select(
        KEY,
        F.col(NUM_CHANGES).cast("bigint").alias(UPDATE_COUNT),
        F.col(VERSION_DATE).alias("first_update"),
        F.col(VERSION_DATE).alias("last_update"),
    )


def _aggregate_history(history: DataFrame) -> DataFrame:
    return history.groupBy(KEY).agg(
        F.sum(UPDATE_COUNT).alias(UPDATE_COUNT),
        F.min("first_update").alias("first_update"),
        F.max("last_update").alias("last_update"),
    )
