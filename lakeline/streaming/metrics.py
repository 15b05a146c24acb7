"""Streaming metrics over the change feeds and version history. Late rows are never dropped."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeline.functions.dates import hour_start
from lakeline.operators.ranking import ranking_order, latest_per_key, top_n
from lakeline.operators.rules import SCORE_COLUMN, VERDICT_COLUMN
from lakeline.operators.totals import sum_by_key
from lakeline.plans.analytics import RANKING_SIZE, UPDATE_COUNT
from lakeline.plans.changes import change_date, headers, is_live, operation_counts
from lakeline.plans.layers import rename_phone
from lakeline.plans.quality import (
    PASS_RATES,
    metrics_from_aggregates,
    quality_report,
    aggregate_quality_counts,
)
from lakeline.schema import CHANGE_DATE, KEY, SOURCE_TABLE, VERSION_DATE
from lakeline.sources.versioned import MergeTable, VersionedTable
from lakeline.streaming.replays import NUM_CHANGES, write_deduplicated_changes
from lakeline.streaming.runner import write_batches


def create_totals_table(spark: SparkSession, path: str, keys: list[str]) -> MergeTable:
    """Create a table that accumulates sums by ``keys`` across batches."""
    return MergeTable(spark, path, keys, lambda df: sum_by_key(df, keys))


class HourlyOperations:
    """Counts of distinct changes, inserts, updates and deletes per source table and clock hour."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = create_totals_table(spark, path, [SOURCE_TABLE, "hour_start"])

    def start(
        self, feeds: Mapping[str, DataFrame], every: str | None = None
    ) -> StreamingQuery:
        """Start counting operations in ``feeds``, which maps source tables to change streams."""
        hour = hour_start(F.col("change_ts")).alias("hour_start")
        changes_df = headers(feeds).select(SOURCE_TABLE, "change_id", hour, "op")
        return write_deduplicated_changes(
            changes_df, self.table, self._absorb, every, [SOURCE_TABLE]
        )

    def read(self) -> DataFrame:
        """Return the current counts for each hour that has changes."""
        return self.table.read()

    def _absorb(self, changes_df: DataFrame, batch_id: int) -> None:
        weight = F.col(NUM_CHANGES)
        counts_df = changes_df.groupBy(self.table.keys).agg(
            F.sum(weight).alias(NUM_CHANGES), *operation_counts(weight)
        )
        self.table.merge_combined(counts_df, batch_id)


class DailyQuality:
    """Data quality metrics for incoming customer changes, per change date. Deletes are skipped."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = create_totals_table(spark, path, [CHANGE_DATE])

    def start(
        self, changes_df: DataFrame, as_of: date, every: str | None = None
    ) -> StreamingQuery:
        """Start validating the raw change stream against the quality rules for ``as_of``."""
        report_df = quality_report(rename_phone(changes_df.filter(is_live())), as_of)
        results_df = report_df.select(
            "change_id",
            change_date(),
            SCORE_COLUMN,
            VERDICT_COLUMN,
            *PASS_RATES.values()
        )
        return write_deduplicated_changes(results_df, self.table, self._absorb, every)

    def read(self) -> DataFrame:
        """Return the current metrics for each day that has checked rows."""
        return metrics_from_aggregates(self.table.read(), [CHANGE_DATE])

    def _absorb(self, results_df: DataFrame, batch_id: int) -> None:
        self.table.merge_combined(
            aggregate_quality_counts(results_df, [CHANGE_DATE], F.col(NUM_CHANGES)),
            batch_id,
        )


class RunningRanking:
    """The top ``n`` customers by update count, rewritten after every micro-batch.

    Spark's state store holds each customer's count. Counts only increase, so the new top ``n`` can
    be computed from the previous top ``n`` and the customers updated in the batch.
    """

    def __init__(self, spark: SparkSession, path: str, n: int = RANKING_SIZE):
        self.table = VersionedTable(spark, path)
        self.n = n

    def start(self, versions_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start ranking customers from the ``versions_df`` stream, where each row is one update."""
        counts_df = versions_df.groupBy(KEY).agg(
            F.count("*").alias(UPDATE_COUNT), F.max(VERSION_DATE).alias("last_update")
        )
        return write_batches(counts_df, self.table, self._absorb, every)

    def read(self) -> DataFrame:
        """Return the ranking as of the last batch."""
        return self.table.read()

    def _absorb(self, updated_counts_df: DataFrame, batch_id: int) -> None:
        top_df = top_n(updated_counts_df, UPDATE_COUNT, self.n, [KEY])
        if self.table.exists():
            candidates_df = top_df.unionByName(self.table.read().drop("position"))
            top_df = top_n(
                latest_per_key(candidates_df, [KEY], [UPDATE_COUNT]),
                UPDATE_COUNT,
                self.n,
                [KEY],
            )
        position = F.row_number().over(
            Window.orderBy(*ranking_order(UPDATE_COUNT, [KEY]))
        )
        self.table.replace(top_df.select(position.alias("position"), "*"), batch_id)
