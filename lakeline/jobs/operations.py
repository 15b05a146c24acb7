"""Incrementally maintain exact gold operational metrics, reading each bronze file only once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.values import explode_rows
from lakeline.operators.joins import join_null_safe
from lakeline.operators.totals import sum_where
from lakeline.plans.changes import change_date, headers, operation_counts
from lakeline.schema import CHANGE_DATE, DELIVERY_COUNT, SOURCE_TABLE
from lakeline.sources.bucketed import BucketedTable
from lakeline.sources.change_log import ChangeLog, get_consistent_offsets
from lakeline.sources.versioned import MergeTable

DAILY_KEY = [SOURCE_TABLE, CHANGE_DATE]

# Each bitmap covers a block of 32,768 values: one operation's change ids, or all changed keys.
_BITMAP_KEY = [*DAILY_KEY, "of_keys", "op", "block"]


class DailyOperations(BucketedTable):
    """Counts of inserts, updates, deletes, distinct keys and replays per source table and day.

    Distinct counts are not additive, so each day's change ids and keys are stored as bitmaps, which
    can be unioned. Every landed batch, however late, merges in its own bitmaps, and the affected
    days are recomputed from the bitmaps rather than from bronze.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.bitmaps = MergeTable(
            spark, f"{path}/_bitmaps", _BITMAP_KEY, _merge_bitmaps
        )

    def update(
        self, logs: Sequence[ChangeLog], end_offsets: Mapping[str, int] | None = None
    ) -> None:
        """Process newly landed batches in ``logs``, stopping before ``end_offsets`` if given."""
        if not logs:
            return
        logs_by_table = {log.source_table: log for log in logs}
        start_offsets = self.bitmaps.note.get("until", {})
        end_offsets = {
            **start_offsets,
            **(
                get_consistent_offsets(logs_by_table, start_offsets)
                if end_offsets is None
                else end_offsets
            ),
        }
        if end_offsets != start_offsets:
            new_changes = {
                n: log.read_landings(start_offsets.get(n, 0), end_offsets[n])
                for n, log in logs_by_table.items()
            }
            self.bitmaps.merge_combined(
                _build_bitmaps(new_changes), since=start_offsets, until=end_offsets
            )
        processed_offsets = self.note.get("until")
        bitmap_metadata = self.bitmaps.note
        if processed_offsets == bitmap_metadata["since"]:
            affected_days = self.bitmaps.newest_batch().select(DAILY_KEY).distinct()
            recomputed_df = _compute_daily_counts(
                join_null_safe(
                    self.bitmaps.stored(), affected_days, DAILY_KEY, "left_semi"
                )
            )
            unchanged_df = join_null_safe(
                self.read(), affected_days, DAILY_KEY, "left_anti"
            )
            self.replace(
                recomputed_df.unionByName(unchanged_df).repartition(1),
                until=end_offsets,
            )
        elif processed_offsets != end_offsets:
            self.replace(
                _compute_daily_counts(self.bitmaps.stored()), until=end_offsets
            )

    def rolling_keys(self, days: int) -> DataFrame:
        """Count distinct keys in a trailing ``days``-day window per source table and day with changes.

        A key that changed on several days in the window counts once. Reads bitmaps, not bronze.
        """
        daily_bitmaps = _merge_bitmaps(self.bitmaps.stored().filter("of_keys"))
        window_end_dates = F.sequence(
            F.col(CHANGE_DATE), F.date_add(CHANGE_DATE, days - 1)
        )
        rolling_counts = _compute_daily_counts(
            daily_bitmaps.withColumn(CHANGE_DATE, F.explode(window_end_dates))
        )
        return rolling_counts.join(self.read(), DAILY_KEY, "left_semi").select(
            *DAILY_KEY, "keys_touched"
        )


def _build_bitmaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    bitmap_entries = [
        {"of_keys": F.lit(False), "op": F.col("op"), "number": F.col("change_id")},
        {
            "of_keys": F.lit(True),
            "op": F.lit(None).cast("string"),
            "number": F.col("primary_key"),
        },
    ]
    return (
        headers(feeds)
        .select(SOURCE_TABLE, change_date(), explode_rows(bitmap_entries))
        .filter(F.col("number").isNotNull())
        .withColumn("block", F.bitmap_bucket_number("number"))
        # Bitmap aggregation is sort-based, and sorts fastest when the first key distinguishes groups.
        .groupBy(F.xxhash64(*_BITMAP_KEY), *_BITMAP_KEY)
        .agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap"),
            F.count("*").alias(DELIVERY_COUNT),
        )
        .select(*_BITMAP_KEY, "bitmap", DELIVERY_COUNT)
    )


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(_BITMAP_KEY).agg(
        F.bitmap_or_agg("bitmap").alias("bitmap"),
        F.sum(DELIVERY_COUNT).alias(DELIVERY_COUNT),
    )


def _compute_daily_counts(bitmaps: DataFrame) -> DataFrame:
    distinct_count = F.bitmap_count("bitmap")
    is_key_bitmap = F.col("of_keys")
    return (
        _merge_bitmaps(bitmaps)
        .groupBy(DAILY_KEY)
        .agg(
            *operation_counts(distinct_count),
            sum_where(is_key_bitmap, distinct_count).alias("keys_touched"),
            sum_where(~is_key_bitmap, F.col(DELIVERY_COUNT) - distinct_count).alias(
                "num_replays"
            ),
        )
    )
