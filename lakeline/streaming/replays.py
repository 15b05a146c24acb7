"""Deduplicate a change stream by change ID, regardless of how late duplicates arrive.

IDs cannot be expired by a watermark, so all of them must be retained. They are densely packed log
positions, so they are stored in a table as bitmaps, with 64 consecutive IDs per row. This takes a
small fraction of the space that Spark's state store would need at one entry per change, and it
allows map-side aggregation of changes, including duplicates, before the shuffle.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeline.sources.versioned import MergeTable, VersionedTable
from lakeline.streaming.runner import write_batches

NUM_CHANGES = "num_changes"


class SeenChanges(MergeTable):
    """Bitmap table of processed change IDs, which are unique within ``id_scope_cols``."""

    def __init__(
        self, spark: SparkSession, path: str, id_scope_cols: Sequence[str] = ()
    ):
        keys = [*id_scope_cols, "_word"]

        def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
            return bitmaps.groupBy(*keys).agg(F.bit_or("_bits").alias("_bits"))

        super().__init__(spark, path, keys, merge_bitmaps, sorted_by_key=True)

    def take(
        self,
        process_batch: Callable[[DataFrame, int], None],
        changes: DataFrame,
        batch_id: int,
    ) -> None:
        """Pass unseen ``changes`` to ``process_batch``; see :func:`write_deduplicated_changes`."""
        bitmaps = _to_id_bitmaps(changes).persist()
        try:
            # Record the IDs last, so a retry after an earlier failure finds the same new changes.
            process_batch(_filter_unseen(bitmaps, self), batch_id)
            self.merge(bitmaps, batch_id)
        finally:
            bitmaps.unpersist()


def write_deduplicated_changes(
    stream: DataFrame,
    table: VersionedTable,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    id_scope_cols: Sequence[str] = (),
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's changes, deduplicated across all batches.

    ``stream`` contains ``change_id``, which is unique within ``id_scope_cols``, and the few columns
    that ``process_batch`` needs. The callback receives those columns plus ``num_changes``, the
    number of new changes aggregated into each row. It must commit to ``table`` with the batch ID.
    """
    seen_changes = SeenChanges(table.spark, f"{table.folder.path}/_seen", id_scope_cols)
    return write_batches(
        stream,
        seen_changes,
        partial(seen_changes.take, process_batch),
        trigger_interval,
    )


def _to_id_bitmaps(changes: DataFrame) -> DataFrame:
    """Return one bitmap row per block of 64 IDs and combination of the other columns."""
    word_index = F.shiftright("change_id", 6).alias("_word")
    bit_mask = F.expr("shiftleft(1L, int(change_id & 63))")
    return changes.groupBy(*changes.drop("change_id").columns, word_index).agg(
        F.bit_or(bit_mask).alias("_bits")
    )


def _filter_unseen(bitmaps: DataFrame, seen_changes: MergeTable) -> DataFrame:
    unseen_bits = F.col("_bits")
    if seen_changes.exists():
        seen_bitmaps = seen_changes.combine(
            seen_changes.candidates(bitmaps)
        ).withColumnRenamed("_bits", "_known")
        bitmaps = bitmaps.join(seen_bitmaps, seen_changes.keys, "left")
        unseen_bits = unseen_bits.bitwiseAND(
            F.bitwise_not(F.coalesce("_known", F.lit(0)))
        )
    counts_df = bitmaps.withColumn(NUM_CHANGES, F.bit_count(unseen_bits).cast("bigint"))
    return counts_df.filter(F.col(NUM_CHANGES) > 0).drop("_word", "_bits", "_known")
