"""Helpers for starting streaming queries with exactly-once table writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeline.sources.versioned import VersionedTable

# State that never expires must be stored on disk. Session settings override these defaults.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def write_files(
    stream: DataFrame, path: str, partition_by: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append ``stream`` to a partitioned Parquet folder. Spark's file sink commits each batch."""
    writer = stream.writeStream.format("parquet").partitionBy(partition_by)
    return _set_checkpoint_and_trigger(writer, path, trigger_interval).start(path)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. A restart may replay the last one."""
    return _set_checkpoint_and_trigger(
        stream.writeStream.foreachBatch(process_batch), path, trigger_interval
    ).start()


def write_batches(
    stream: DataFrame,
    table: VersionedTable,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch of new or updated rows not yet committed to ``table``.

    As its last step, ``process_batch`` must commit to ``table`` with the batch ID.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The job stopped after the table commit. Run the batch anyway to update Spark's state.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(
        process_if_uncommitted
    )
    with _with_default_conf(stream.sparkSession, STATE_STORE_CONFIG):
        return _set_checkpoint_and_trigger(
            writer, table.folder.path, trigger_interval
        ).start()


def _set_checkpoint_and_trigger(
    writer: DataStreamWriter, path: str, trigger_interval: str | None
) -> DataStreamWriter:
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return writer.option("checkpointLocation", f"{path}/_checkpoint").trigger(**trigger)


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any unset ``settings``. A query keeps the configuration it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
