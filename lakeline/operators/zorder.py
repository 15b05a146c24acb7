"""Z-order clustering, which enables data skipping for filters on any of several columns."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of resolution per dimension. Two dimensions give 16 million cells, more than the number of
# row groups in 100 TB.
RANK_BITS = 12


def sort_by_z_order(
    df: DataFrame, dimensions: Sequence[Column], num_files: int | None = None
) -> DataFrame:
    """Sort ``df`` along the Z-order curve of the numeric ``dimensions``, with nulls lowest.

    Values are first replaced by their approximate quantile ranks, so outliers and gaps waste no
    part of the curve. Ties within a cell are broken by a hash of all columns, so even a cell with
    a third of the rows is split across partitions. By default, ``num_files`` depends on data size.
    """
    value_columns = [f"_value_{i}" for i in range(len(dimensions))]
    ranked = df.withColumns(
        {name: value.cast("double") for name, value in zip(value_columns, dimensions)}
    )
    num_ranks = 1 << RANK_BITS
    quantiles = ranked.approxQuantile(
        value_columns, [n / num_ranks for n in range(1, num_ranks - 1)], 1 / num_ranks
    )

    ranks = []
    for name, boundaries in zip(value_columns, quantiles):
        splits = sorted({-float("inf"), 0.0, *boundaries, float("inf")})
        bucketizer = Bucketizer(
            splits=splits, inputCol=name, outputCol="_rank", handleInvalid="keep"
        )
        # Scale low-cardinality columns to the full rank range, so all dimensions have equal weight.
        rank = F.floor(
            F.coalesce(F.col("_rank") + 1, F.lit(0)) * num_ranks / (len(splits) + 1)
        )
        ranked = bucketizer.transform(ranked).withColumn(name, rank).drop("_rank")
        ranks.append(F.col(name))

    ranked = ranked.withColumn("_position", interleave_bits(ranks, RANK_BITS)).drop(
        *value_columns
    )
    range_keys = [F.col("_position"), F.xxhash64(*df.columns)]
    partitioned = (
        ranked.repartitionByRange(num_files, *range_keys)
        if num_files
        else ranked.repartitionByRange(*range_keys)
    )
    return partitioned.sortWithinPartitions("_position", *dimensions).drop("_position")


def interleave_bits(columns: Sequence[Column], num_bits: int) -> Column:
    """Interleave the low ``num_bits`` bits of bigint ``columns``; the first is most significant."""
    shifted_bits = (
        F.shiftleft(column.bitwiseAND(1 << bit), bit * (len(columns) - 1) + offset)
        for offset, column in enumerate(reversed(columns))
        for bit in range(num_bits)
    )
    return reduce(add, shifted_bits)
