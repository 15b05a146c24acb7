"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.session import unique_work_dir

# Whitespace characters that separate words.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Number of salt values per group, so that a skewed key is spread across tasks.
NUM_SALTS = 64


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def document_key() -> Column:
    """Build ``document``, a non-null key that distinguishes different texts with the same id."""
    # Match the type the key has after a Parquet round trip, so that joins need no cast.
    key = F.struct("doc_id", F.xxhash64(text_or_empty()))
    return key.cast("struct<doc_id: bigint, text_hash: bigint>").alias("document")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per array element."""
    return F.transform(F.array(value), body)[0]


def store(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` to shared storage and read it back, so that it survives executor loss."""
    path = unique_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1) that is deterministic across runs."""
    return F.pmod(F.xxhash64(*keys, F.lit("sample")), F.lit(1 << 53)) / (1 << 53)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically, using a hash of ``key``."""
    sample_hash = hash_uniform(key)
    # Pre-filter so that only slightly more than ``max_rows`` rows are sorted.
    fraction = (1.1 * max_rows + 50) / max(df.count(), 1)
    return df.filter(sample_hash < fraction).orderBy(sample_hash).limit(max_rows)


def salt(*columns: Column | str) -> Column:
    """Hash ``columns`` to a salt in [0, ``NUM_SALTS``) that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS)).cast("int")


def with_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    aggregations: dict[str, tuple[Callable, str]] | None = None,
    min_size: int = 1,
) -> DataFrame:
    """Add ``group_size`` and ``aggregations``, keeping groups of at least ``min_size`` rows.

    ``aggregations`` maps each output column to ``F.min`` or ``F.max`` and its input column. To
    avoid skew, groups are aggregated and joined back on salted keys, and only one partial aggregate
    per salt is combined for each group. ``keys`` must not be null, and ``df`` is read twice.
    """
    aggregations = aggregations or {}
    group_window = Window.partitionBy(*keys)
    salted = df.withColumn("salt", salt(*salt_columns))
    summary = (
        salted.groupBy(*keys, "salt")
        .agg(
            F.count("*").alias("group_size"),
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregations.items()
            ),
        )
        .withColumns(
            {"group_size": F.sum("group_size").over(group_window)}
            | {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggregations.items()
            }
        )
        .filter(F.col("group_size") >= min_size)
    )
    return salted.join(summary, [*keys, "salt"]).drop("salt")
