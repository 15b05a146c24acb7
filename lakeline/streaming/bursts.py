"""Sessionization of each customer's changes into edit bursts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeline.functions.dates import timestamp_ntz_lit, seconds_between
from lakeline.plans.changes import is_live
from lakeline.schema import KEY
from lakeline.sources.versioned import MergeTable
from lakeline.streaming.replays import write_deduplicated_changes

BURST_GAP = timedelta(minutes=30)


class EditBursts:
    """Per-customer edit sessions (bursts) whose consecutive changes are at most ``gap`` apart.

    Spark's session windows require a watermark, which would drop late changes. Here a late change
    is always counted, and may merge two existing bursts.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = BURST_GAP):
        self.table = MergeTable(
            spark, path, [KEY], lambda bursts_df: merge_bursts(bursts_df, gap)
        )

    def start(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that merges each new change into the table as a single-change burst."""
        single_change_bursts_df = changes_df.select(
            "change_id",
            KEY,
            F.col("change_ts").alias("burst_start"),
            F.col("change_ts").alias("burst_end"),
            (~is_live()).alias("has_delete"),
        )
        return write_deduplicated_changes(
            single_change_bursts_df, self.table, self.table.merge, every
        )

    def read(self) -> DataFrame:
        """Return all bursts so far, including those that are still open."""
        return self.table.read()


def merge_bursts(bursts_df: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Merge each customer's bursts that overlap or are at most ``gap`` apart.

    Bursts that start in the same time bucket of length ``gap`` always merge. Pre-aggregating them
    map-side limits the window's input to one row per bucket, however many changes a customer has.
    """
    start = F.col("burst_start")
    time_bucket = F.floor(
        seconds_between(timestamp_ntz_lit(datetime(1970, 1, 1)), start)
        / gap.total_seconds()
    )
    window = Window.partitionBy(KEY).orderBy(start)
    max_previous_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = seconds_between(max_previous_end, start) > gap.total_seconds()
    flagged_df = _merge_bursts_by_group(bursts_df, time_bucket).withColumn(
        "_opens", is_new_burst
    )
    return _merge_bursts_by_group(flagged_df, F.count_if("_opens").over(window))


def _merge_bursts_by_group(bursts_df: DataFrame, group_key: Column) -> DataFrame:
    return (
        bursts_df.withColumn("_group", group_key)
        .groupBy(KEY, "_group")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("num_changes").alias("num_changes"),
            F.bool_or("has_delete").alias("has_delete"),
        )
        .drop("_group")
    )
