"""Gold totals per state, maintained incrementally from the change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeline.functions.text import PHONE_PATTERN
from lakeline.functions.values import explode_rows, is_distinct_from, finite
from lakeline.operators.ranking import latest_value
from lakeline.plans.changes import full_load_to_changes, is_live, last_changes
from lakeline.plans.geography import with_region
from lakeline.plans.gold import CUSTOMER_COUNT, WITH_PHONE_COUNT
from lakeline.schema import (
    CHANGE_ORDER,
    CITY_NAME,
    COUNTRY,
    INCOME,
    KEY,
    REGION,
    SOURCE_PHONE,
    STATE,
)
from lakeline.sources.versioned import MergeTable
from lakeline.streaming.metrics import create_totals_table
from lakeline.streaming.runner import write_batches

# Sum incomes as decimals so that retracting one leaves no rounding error. Incomes that overflow
# the decimal type are summed separately, and that sum is ignored whenever none of them remain.
_INCOME_DECIMAL_TYPE = "decimal(28, 12)"
_TOTAL_DECIMAL_TYPE = "decimal(38, 12)"


class RegionalTotals:
    """Non-deleted customer count, valid phone count and total income per region and state.

    A second table, ``shares``, stores each customer's latest contribution. A newer change retracts
    that contribution and adds the new one; stale or duplicate changes have no effect.
    """

    def __init__(self, spark: SparkSession, path: str, cities: DataFrame):
        self.cities = cities
        self.totals = create_totals_table(spark, f"{path}/totals", [REGION, STATE])
        self.shares = MergeTable(
            spark, f"{path}/shares", [KEY], last_changes, sorted_by_key=True
        )

    def load(self, full_load_df: DataFrame) -> None:
        """Initialize the tables from ``full_load_df``, unless they already exist."""
        if not self.shares.exists():
            self.shares.replace(self._shares(full_load_to_changes(full_load_df)))
        if not self.totals.exists():
            self.totals.merge(
                _contributions_to_deltas(
                    self.shares.read().select("share", F.lit(1).alias("sign"))
                )
            )

    def start(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start applying the change stream to the totals. :meth:`load` must be called first."""
        required_columns = [
            KEY,
            *CHANGE_ORDER,
            "op",
            COUNTRY,
            CITY_NAME,
            SOURCE_PHONE,
            INCOME,
        ]
        return write_batches(
            changes_df.select(required_columns), self.shares, self._absorb, every
        )

    def read(self) -> DataFrame:
        """Return the current totals, excluding states with no remaining customers."""
        overflow_total = F.when(
            F.col("outsized_incomes") > 0, F.col("outsized_total")
        ).otherwise(0.0)
        income = F.col("exact_total").cast("double") + overflow_total
        totals_df = self.totals.read().filter(F.col(CUSTOMER_COUNT) > 0)
        return totals_df.select(
            REGION, STATE, CUSTOMER_COUNT, WITH_PHONE_COUNT, income.alias("renda_total")
        )

    def _absorb(self, changes_df: DataFrame, batch_id: int) -> None:
        incoming_df = last_changes(self._shares(changes_df)).persist()
        try:
            # Commit totals first: a retry can recompute the deltas only until shares is committed.
            self.totals.merge(
                _contributions_to_deltas(self._swaps(incoming_df)), batch_id
            )
            self.shares.merge_combined(incoming_df, batch_id)
        finally:
            incoming_df.unpersist()

    def _swaps(self, incoming_df: DataFrame) -> DataFrame:
        """Return the old (``sign`` -1) and new (``sign`` 1) rows for each changed contribution."""
        stored_df = self.shares.candidates(incoming_df).withColumn(
            "is_stored", F.lit(True)
        )
        contribution = F.col("share")
        old = F.col("old")
        new = F.col("new")
        return (
            stored_df.unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(KEY)
            .agg(
                latest_value(
                    contribution, CHANGE_ORDER, where=F.col("is_stored")
                ).alias("old"),
                latest_value(contribution, CHANGE_ORDER).alias("new"),
            )
            .filter(is_distinct_from(old, new))
            .select(
                explode_rows(
                    [
                        {"share": old, "sign": F.lit(-1)},
                        {"share": new, "sign": F.lit(1)},
                    ]
                )
            )
        )

    def _shares(self, changes_df: DataFrame) -> DataFrame:
        """Map each change to its customer's contribution to the totals, or null for a delete."""
        contribution = F.struct(
            REGION,
            STATE,
            F.col(SOURCE_PHONE)
            .rlike(PHONE_PATTERN)
            .eqNullSafe(True)
            .alias("has_phone"),
            F.coalesce(finite(F.col(INCOME)), F.lit(0.0)).alias("income"),
        )
        enriched_df = with_region(changes_df, self.cities, with_state=True)
        return enriched_df.select(
            KEY, *CHANGE_ORDER, F.when(is_live(), contribution).alias("share")
        )


def _contributions_to_deltas(contributions_df: DataFrame) -> DataFrame:
    """Convert each contribution to deltas for its group's totals. ``sign`` -1 is a retraction."""
    contribution = F.col("share")
    sign = F.col("sign").cast("bigint")
    income = contribution["income"] * sign
    decimal_income = income.try_cast(_INCOME_DECIMAL_TYPE)
    return contributions_df.filter(contribution.isNotNull()).select(
        contribution[REGION].alias(REGION),
        contribution[STATE].alias(STATE),
        sign.alias(CUSTOMER_COUNT),
        F.when(contribution["has_phone"], sign).otherwise(0).alias(WITH_PHONE_COUNT),
        F.coalesce(decimal_income, F.lit(0))
        .cast(_TOTAL_DECIMAL_TYPE)
        .alias("exact_total"),
        F.when(decimal_income.isNull(), sign).otherwise(0).alias("outsized_incomes"),
        F.when(decimal_income.isNull(), income).otherwise(0.0).alias("outsized_total"),
    )
