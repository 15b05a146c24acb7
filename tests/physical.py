"""Helpers for inspecting Spark physical plans and execution metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def get_executed_plan_nodes(df: DataFrame) -> list:
    """Execute ``df`` and return the nodes of its final physical plan."""
    df.toArrow()
    return list(_walk_plan(df._jdf.queryExecution().executedPlan()))


def count_scanned_rows(nodes: list) -> int:
    """Count the rows output by Parquet scans, after pruning and data skipping."""
    return _sum_metric(nodes, "Scan parquet", "numOutputRows")


def count_shuffled_rows(nodes: list) -> int:
    return _sum_metric(nodes, "Exchange", "shuffleRecordsWritten")


def count_rows_per_file(root: Path) -> dict[Path, int]:
    """Return the row count of each Parquet file under ``root``."""
    return {path: pq.read_metadata(path).num_rows for path in root.rglob("*.parquet")}


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, so joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _sum_metric(nodes: list, node_prefix: str, metric: str) -> int:
    matching_nodes = (node for node in nodes if node.nodeName().startswith(node_prefix))
    return sum(node.metrics().apply(metric).value() for node in matching_nodes)


def _walk_plan(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))
