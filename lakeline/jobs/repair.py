"""Reconcile silver against the full bronze history and apply any missed changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.functions.values import is_distinct_from
from lakeline.jobs.replication import Replica
from lakeline.operators.ranking import latest_value
from lakeline.plans.changes import is_live, timeline
from lakeline.schema import CHANGE_ORDER, KEY
from lakeline.session import materialize
from lakeline.sources.versioned import VersionedTable


def run_repair(
    silver: Replica, full_load: DataFrame, changes: DataFrame, findings: VersionedTable
) -> DataFrame:
    """Update each customer in ``silver`` to its latest bronze change and report the mismatches.

    ``findings`` is overwritten with one row per ``missing``, ``undeleted`` or ``stale`` customer,
    with its stored and correct last change ids. Only mismatched rows are written to silver, in one
    atomic commit. Do not run this concurrently with a refresh. After a reload, ``full_load`` must be
    the snapshot used for that reload.
    """
    bronze_df = silver.fitted(timeline(full_load, silver.since_reload(changes)))
    mismatches_df = materialize(_find_mismatches(silver.table.stored(), bronze_df))
    was_live, should_be_live = (
        is_live(f"{side}.op").eqNullSafe(True) for side in ("stored", "correct")
    )
    finding = (
        F.when(~was_live, "missing")
        .when(~should_be_live, "undeleted")
        .otherwise("stale")
    )
    # Write the findings first: once silver is repaired, a retry could no longer detect them.
    findings.replace(
        mismatches_df.filter(was_live | should_be_live).select(
            KEY,
            finding.alias("finding"),
            F.col("stored.change_id").alias("stored_change_id"),
            F.col("correct.change_id").alias("correct_change_id"),
        )
    )
    silver.table.merge_combined(
        mismatches_df.filter(F.col("correct").isNotNull()).select("correct.*")
    )
    return findings.read()


def _find_mismatches(silver_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return the customers whose ``stored`` last change differs from the ``correct`` one.

    Both sides are unioned and reduced in one aggregation, so hot keys are combined map-side.
    """
    silver_df = silver_df.select(
        KEY, *CHANGE_ORDER, F.struct("change_id", "op").alias("stored")
    )
    bronze_df = bronze_df.select(KEY, *CHANGE_ORDER, F.struct("*").alias("correct"))
    combined_df = silver_df.unionByName(bronze_df, allowMissingColumns=True)
    latest_per_side = [
        latest_value(F.col(side), CHANGE_ORDER, where=F.col(side).isNotNull()).alias(
            side
        )
        for side in ("stored", "correct")
    ]
    expected_header = F.when(
        F.col("correct").isNotNull(), F.struct("correct.change_id", "correct.op")
    )
    return (
        combined_df.groupBy(KEY)
        .agg(*latest_per_side)
        .filter(is_distinct_from(F.col("stored"), expected_header))
    )
