"""Readers for CSV exports with an explicit schema.

Fields are matched by position. Whitespace is not trimmed, commas inside double quotes are not
delimiters, and blank lines are skipped. An empty, missing or unparsable field becomes null without
affecting the rest of the record; extra fields are dropped.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeline.functions.parsing import parse
from lakeline.session import materialize
from lakeline.sources.streams import read_file_stream

_FIELD_COUNT_MISMATCH = "_miscounted"


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read the CSV files under ``path``, each of which starts with a header row.

    ``options`` are passed to Spark's reader, for example ``sep``, ``mode`` or ``enforceSchema``.
    """
    reader = spark.read.schema(_to_string_schema(schema)).options(
        **{"header": True, **options}
    )
    return _cast_to_schema(reader.csv(path), schema)


def stream_csv(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Streaming version of :func:`read_csv` that processes each file once, as it arrives."""
    raw_df = read_file_stream(
        spark, path, _to_string_schema(schema), "csv", **{"header": True, **options}
    )
    return _cast_to_schema(raw_df, schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as ``file``, ``line_no`` (1-based) and ``line``.

    Large files are read in parallel blocks. Only the per-block line counts pass through the
    window that computes each block's line number offset.
    """
    lines_df = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line"),
        )
    )
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy("file").orderBy("block")
    )
    offsets_df = lines_df.groupBy("file", "block").agg(
        (cumulative_count - F.max("id")).alias("offset")
    )
    joined_df = lines_df.join(offsets_df, ["file", "block"])
    return joined_df.select(
        "file", (F.col("id") + F.col("offset")).alias("line_no"), "line"
    )


def validate_lines(lines: DataFrame, schema: StructType, key_column: str) -> DataFrame:
    """Parse each ``line`` and flag those for which a permissive read would lose data.

    Adds the typed fields and a ``reason`` column with the first failed check: ``field_count`` for
    too few or too many fields, ``bad_key`` for an empty or unparsable ``key_column``, or
    ``bad_value`` for any other unparsable field. ``reason`` is null for valid lines.
    """
    raw_schema = _to_string_schema(schema).add(_FIELD_COUNT_MISMATCH, StringType())
    csv_struct = F.from_csv(
        "line",
        raw_schema.simpleString(),
        {"columnNameOfCorruptRecord": _FIELD_COUNT_MISMATCH},
    )
    raw_fields = F.col("_text")
    # Exploding a single-element array blocks predicate pushdown. Otherwise, a downstream filter
    # on the reason would re-parse the line for every field that it references.
    parsed_df = lines.withColumn("_text", F.explode(F.array(csv_struct))).withColumns(
        {field.name: parse(raw_fields[field.name], field.dataType) for field in schema}
    )
    parse_failures = [
        raw_fields[name].isNotNull() & F.col(name).isNull() for name in schema.names
    ]
    reason = (
        F.when(raw_fields[_FIELD_COUNT_MISMATCH].isNotNull(), "field_count")
        .when(F.col(key_column).isNull(), "bad_key")
        .when(reduce(or_, parse_failures), "bad_value")
    )
    return parsed_df.withColumn("reason", reason).drop("_text")


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    return raw_df.select(
        [parse(F.col(f.name), f.dataType).alias(f.name) for f in schema]
    )
