"""Quality gate that publishes a delivery to silver only if enough of its rows are valid."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.dates import day
from lakeline.plans.layers import latest_versions, normalise, to_silver
from lakeline.plans.quality import (
    meets_validity_threshold,
    metrics_from_observed_counts,
    quality_count_terms,
)
from lakeline.schema import DELIVERY_DATE, KEY, VERSION_ORDER
from lakeline.sources.bucketed import (
    BucketedTable,
    latest_rows_view,
    publish_views_atomically,
)
from lakeline.sources.versioned import MergeTable


class GatedSilver:
    """The latest version of each customer across accepted deliveries, with a ``runs`` audit log.

    Uses write-audit-publish: a delivery is written once to a staging folder hidden from readers, and
    its metrics are collected during that write. Publishing only adds the folder to the table.
    ``runs`` has one row per delivery with its metrics, a ``published`` flag, and the ``folder``
    where a rejected delivery can be inspected. ``name`` is the optional catalog name of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        min_valid_share: float = 0.5,
    ):
        self.name = name
        self.min_valid_share = min_valid_share
        view = latest_rows_view([KEY], VERSION_ORDER)
        self.table = BucketedTable(
            spark, f"{path}/customers", [KEY], latest_versions, view
        )
        self.runs = MergeTable(spark, f"{path}/runs", [DELIVERY_DATE], lambda df: df)

    def offer(self, delivery: DataFrame, delivery_date: date) -> bool:
        """Validate the latest version of each customer in ``delivery``, and merge all or none.

        Returns whether the delivery was accepted into silver. Each date is validated only once:
        resubmitting it returns the recorded result and completes any interrupted run.
        """
        passed = self._verdict(delivery_date)
        if passed is None:
            passed = self._judge(delivery, delivery_date)
        if self.name is not None:
            publish_views_atomically({self.name: self.table}, f"{self.name}_published")
        return passed

    def read(self) -> DataFrame:
        """Return the accepted rows."""
        return self.table.read()

    def _verdict(self, delivery_date: date) -> bool | None:
        if delivery_date.isoformat() > self.runs.note.get("newest", ""):
            return None
        run = (
            self.runs.read().filter(F.col(DELIVERY_DATE) == day(delivery_date)).first()
        )
        return run and run.published

    def _judge(self, delivery: DataFrame, delivery_date: date) -> bool:
        staged = self.table.stage(
            to_silver(normalise(delivery)), quality_count_terms(delivery_date)
        )
        passed = meets_validity_threshold(staged.totals, self.min_valid_share)
        self.table.create(staged.schema)
        # Record the run last. The merge is idempotent, so retrying after an interruption is safe.
        if passed:
            self.table.merge_combined(staged)
        run_df = metrics_from_observed_counts(self.table.spark, staged.totals).select(
            day(delivery_date).alias(DELIVERY_DATE),
            "*",
            F.lit(passed).alias("published"),
            F.lit((self.table.folder / staged.folder).path).alias("folder"),
        )
        latest_date = max(delivery_date.isoformat(), self.runs.note.get("newest", ""))
        self.runs.merge_combined(run_df, newest=latest_date)
        return passed
