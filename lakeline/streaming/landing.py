"""Ingestion of CDC records into the bronze layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeline.sources.change_log import ChangeLog
from lakeline.sources.folders import Folder
from lakeline.sources.streams import read_file_name_stream, read_grouped_by_schema
from lakeline.streaming.runner import for_each_batch


def land(
    changes: DataFrame, change_log: ChangeLog, every: str | None = None
) -> StreamingQuery:
    """Append the ``changes`` stream to ``change_log`` unmodified, partitioned by change date.

    Nothing is shuffled, dropped or deduplicated: bronze is the raw record of what the source sent.
    """
    return for_each_batch(changes, change_log.append, change_log.folder.path, every)


def ingest_files(
    input_dir: str, change_log: ChangeLog, every: str | None = None
) -> StreamingQuery:
    """Ingest Parquet files of any schema from ``input_dir`` as they arrive, like :func:`land`.

    A stream's schema is fixed when it starts, so only the file names are streamed and each batch
    reads the schemas from its own files. No values are lost when the source adds a column or
    changes a column's type.
    """

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        change_log.append(
            _read_change_files(change_log, _sort_paths_by_mtime(files_df)), batch_id
        )

    return for_each_batch(
        read_file_name_stream(change_log.spark, input_dir),
        ingest_batch,
        change_log.folder.path,
        every,
    )


def ingest_tables_atomically(
    changes: Mapping[str, DataFrame],
    change_logs: Mapping[str, ChangeLog],
    batch_id: int,
) -> None:
    """Append several tables' ``changes`` as one batch, which a refresh consumes all or nothing.

    Retrying an interrupted batch completes it.
    """
    for table, df in changes.items():
        change_logs[table].append(
            df, batch_id, companions=[name for name in changes if name != table]
        )


def ingest_database(
    input_dir: str, change_logs: Mapping[str, ChangeLog], every: str | None = None
) -> StreamingQuery:
    """Like :func:`ingest_files`, with one subfolder per table and each batch ingested atomically.

    All batches in these change logs must be ingested this way.
    """
    first_log = next(iter(change_logs.values()))
    table_dirs = {
        table: (Folder(first_log.spark, input_dir) / table).qualified()
        for table in change_logs
    }

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        paths = _sort_paths_by_mtime(files_df)
        paths_by_table = {
            t: [path for path in paths if path.startswith(f"{table_dirs[t]}/")]
            for t in change_logs
        }
        if unmatched_paths := set(paths).difference(*paths_by_table.values()):
            raise ValueError(
                f"{min(unmatched_paths)} lies in the folder of no replicated table"
            )
        ingest_tables_atomically(
            {
                table: _read_change_files(change_logs[table], paths_by_table[table])
                for table in change_logs
            },
            change_logs,
            batch_id,
        )

    bronze_path = first_log.folder.path.rpartition("/")[0]
    return for_each_batch(
        read_file_name_stream(first_log.spark, input_dir),
        ingest_batch,
        bronze_path,
        every,
    )


def _sort_paths_by_mtime(files_df: DataFrame) -> list[str]:
    return [
        file.path
        for file in sorted(files_df.select("modificationTime", "path").collect())
    ]


def _read_change_files(change_log: ChangeLog, paths: list[str]) -> DataFrame:
    if not paths:
        return change_log.read_landings(0, 0).select(change_log.change_schema.names)
    return change_log.fitted(*read_grouped_by_schema(change_log.spark, paths))
