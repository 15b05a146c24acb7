"""Streaming file sources and readers for incoming files."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Limits micro-batch input while processing a backlog, which bounds the cost of retrying a batch.
MAX_BYTES_PER_TRIGGER = 256 * 2**30

# Limits files per micro-batch when streaming only file names, which bounds the list of paths.
MAX_FILES_PER_TRIGGER = 10_000

# By default, Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Stream the files under ``path``, processing each once regardless of how late it arrives."""
    reader_options = {"maxFileAge": _MAX_FILE_AGE, **options}
    if "maxFilesPerTrigger" not in reader_options:
        reader_options.setdefault("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    return (
        spark.readStream.format(format)
        .schema(schema)
        .options(**reader_options)
        .load(path)
    )


def read_file_name_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``path`` and ``modificationTime`` of each new file once, without opening it."""
    schema_ddl = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    schema = StructType.fromDDL(schema_ddl)
    options = {"maxFilesPerTrigger": MAX_FILES_PER_TRIGGER, "recursiveFileLookup": True}
    return read_file_stream(spark, path, schema, "binaryFile", **options).drop(
        "length", "content"
    )


def read_with_merged_schema(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files with schema merging. Columns missing from a file are null in its rows."""
    return spark.read.option("mergeSchema", True).parquet(*paths)


def read_grouped_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[DataFrame]:
    """Read Parquet files as one DataFrame per group of files with compatible schemas.

    A group whose schemas cannot be merged is split in half recursively. Schemas rarely change, so
    few attempts are needed if ``paths`` are in arrival order.
    """
    try:
        return [read_with_merged_schema(spark, *paths)]
    except (Py4JJavaError, PySparkException) as error:
        if len(paths) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    midpoint = len(paths) // 2
    return read_grouped_by_schema(spark, paths[:midpoint]) + read_grouped_by_schema(
        spark, paths[midpoint:]
    )
