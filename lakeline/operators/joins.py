"""Join helpers with size-aware broadcasting and skew handling."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.operators.skew import find_hot_keys

BROADCAST_BYTES = 8 * 2**20

# Size of the Bloom filter in bits, stored 64 per row, regardless of the number of keys.
KEY_FILTER_BITS = 2**27


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which is based on file sizes and runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, based on its file sizes.

    The estimate is reliable for a stored list or policy table. A DataFrame derived from a large
    table can be far larger than its estimate and must be counted instead.
    """
    return estimate_size_bytes(df) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast if it is small. Otherwise its joins shuffle as usual."""
    return F.broadcast(df) if is_broadcastable(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in keys}
    condition = reduce(
        and_, [F.col(old).eqNullSafe(F.col(new)) for old, new in right_aliases.items()]
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may share a key with ``keys_df`` and those that do not.

    The keys of ``keys_df`` are broadcast as a fixed-size, single-hash Bloom filter, so ``rows`` is
    not shuffled. Hash collisions put false positives in the first result, at a rate that grows as
    the filter fills up. The key columns must have the same types in both DataFrames.
    """
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(KEY_FILTER_BITS))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return tuple(
        rows.join(F.broadcast(bloom_filter), is_set, how)
        for how in ("left_semi", "left_anti")
    )


def look_up(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    like: DataFrame | None = None,
    piece_rows: int | None = None,
) -> DataFrame:
    """Left join ``facts`` to ``lookup``, which has one row per ``key``, salting skewed keys.

    The fact rows of each hot key, including null, are salted by the hash of ``spread_by``, and
    only the lookup rows of those keys are replicated. Spark's own skew join handling does not
    apply when one side comes directly from an aggregation.

    If given, ``like`` is used to detect hot keys: a cheaper table with the same key distribution.
    """
    hot_keys = find_hot_keys(facts if like is None else like, [key], [key], piece_rows)
    if hot_keys is None:
        return facts.join(lookup, key, "left")

    def with_salt_count(df: DataFrame) -> DataFrame:
        return join_null_safe(
            df, F.broadcast(hot_keys.table.select(key, "_pieces")), [key], "left"
        )

    num_salts = F.coalesce("_pieces", F.lit(1))
    salted = with_salt_count(facts).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated = with_salt_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = salted.drop("_pieces").join(
        replicated.drop("_pieces"), [key, "_salt"], "left"
    )
    return joined.drop("_salt")
