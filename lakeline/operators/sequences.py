"""Skew-resistant window operations over each key's ordered rows.

A window partitioned by key sorts all rows of a key in one task, and a single key can hold a third
of a table. Here sampled rows of each hot key serve as split points that divide its rows into
slices, and windows are partitioned by key and slice. Other keys form one slice each, and a table
without hot keys uses a plain window. Either way the rows are shuffled once.

All functions order by ``order_by`` ascending with nulls first. Rows with the same ``keys`` and
``order_by`` are treated as duplicates and returned once. The input must be deterministic, as it
is read more than once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeline.functions.values import is_distinct_from
from lakeline.operators.joins import join_null_safe
from lakeline.operators.skew import HotKeys, find_hot_keys


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    piece_rows: int | None = None,
) -> DataFrame:
    """Add a ``previous`` struct: ``order_by`` and ``columns`` of the key's previous row, if any."""
    return _with_adjacent_row(df, keys, order_by, columns, "previous", piece_rows)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    piece_rows: int | None = None,
) -> DataFrame:
    """Add a ``next`` struct: ``order_by`` and ``columns`` of the key's next row, if any."""
    return _with_adjacent_row(df, keys, order_by, columns, "next", piece_rows)


def with_suffix_min(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    name: str,
    piece_rows: int | None = None,
) -> DataFrame:
    """Add ``name``: the minimum of ``column`` over the key's current and following rows."""
    return _with_running_extreme(
        df, keys, order_by, column, name, piece_rows, onward=True
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_order: tuple[str, str],
    state_order: tuple[str, str],
    piece_rows: int | None = None,
) -> DataFrame:
    """Add a ``state`` struct: the key's latest row in ``states`` as of each event, if any.

    ``event_order`` and ``state_order`` each name a time column and an id column. A state is
    effective from its own time (inclusive), or from the beginning if that is null. The tables are
    unioned rather than joined, so events do not fan out, however many states their key has.
    """

    def to_union_schema(
        df: DataFrame, order_by: tuple[str, str], is_event: bool
    ) -> DataFrame:
        time_column, id_column = order_by
        payload = F.struct(time_column, id_column, *df.drop(key, *order_by).columns)
        return df.select(
            key,
            F.col(time_column).alias("_time"),
            F.lit(is_event).alias("_is_event"),
            F.col(id_column).alias("_id"),
            payload.alias("_event" if is_event else "_state"),
        )

    unioned = to_union_schema(events, event_order, is_event=True).unionByName(
        to_union_schema(states, state_order, is_event=False), allowMissingColumns=True
    )
    # The state struct starts with its sort key, so the running maximum is the latest state.
    sort_columns = ["_time", "_is_event", "_id"]
    filled = _with_running_extreme(
        unioned, [key], sort_columns, "_state", "state", piece_rows, onward=False
    )
    matched = filled.filter("_is_event").select(key, "_event.*", "state")
    return matched.select(*events.columns, "state")


def _with_running_extreme(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    name: str,
    piece_rows: int | None,
    onward: bool,
) -> DataFrame:
    """Add ``name``: the suffix minimum of ``column`` if ``onward``, else its running maximum."""
    agg_func, combine_func = (F.min, F.least) if onward else (F.max, F.greatest)
    hot_keys = find_hot_keys(df, keys, order_by, piece_rows)
    partition_by = list(keys) if hot_keys is None else [*keys, "_slice"]
    sliced = df if hot_keys is None else _slice(df, keys, order_by, hot_keys)

    slice_window = _ordered_window(partition_by, order_by, descending=onward)
    sort_key = F.struct(*order_by)
    result = sliced.withColumns(
        {
            name: agg_func(column).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_first_copy": is_distinct_from(
                F.lag(sort_key).over(slice_window), sort_key
            ),
        }
    ).filter("_first_copy")

    if hot_keys is not None:
        slice_ids = F.sequence(F.lit(0), F.size("_cuts"))
        all_slices = hot_keys.table.select(*keys, F.explode(slice_ids).alias("_slice"))
        hot_values = sliced.filter(F.col("_hot") & F.col(column).isNotNull()).select(
            *partition_by, column
        )
        preceding_slices = _ordered_window(
            keys, ["_slice"], descending=onward
        ).rowsBetween(Window.unboundedPreceding, -1)
        carryover = (
            hot_values.unionByName(all_slices, allowMissingColumns=True)
            .groupBy(*partition_by)
            .agg(agg_func(column).alias("_extreme"))
            .select(
                *partition_by,
                agg_func("_extreme").over(preceding_slices).alias("_carried")
            )
        )
        # Safe to broadcast: one row per hot-key slice, so bounded by the split point sample size.
        result = join_null_safe(result, F.broadcast(carryover), partition_by, "left")
        result = result.withColumn(name, combine_func(name, "_carried"))
    return result.select(*df.columns, name)


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    name: str,
    piece_rows: int | None,
) -> DataFrame:
    is_lead = name == "next"
    hot_keys = find_hot_keys(df, keys, order_by, piece_rows)
    sliced = df
    partition_by = list(keys)
    should_emit = F.lit(True)
    if hot_keys is not None:
        # Replicate each split point row into both adjacent slices, so every row has its neighbour
        # in its own slice. Only the replica in the slice with the required neighbour is emitted.
        slice_offsets = F.when(F.col("_is_cut"), F.array(F.lit(0), F.lit(1))).otherwise(
            F.array(F.lit(0))
        )
        sliced = (
            _slice(df, keys, order_by, hot_keys)
            .withColumn("_side", F.explode(slice_offsets))
            .withColumn("_slice", F.col("_slice") + F.col("_side"))
        )
        partition_by = [*keys, "_slice"]
        should_emit = ~F.col("_is_cut") | (F.col("_side") == int(is_lead))

    fields = dict.fromkeys([*order_by, *columns])
    neighbour = F.lag(F.struct(*fields)).over(
        _ordered_window(partition_by, order_by, descending=is_lead)
    )
    neighbour_sort_key = F.struct(
        *[F.col(name)[field].alias(field) for field in order_by]
    )
    is_first_occurrence = F.col(name).isNull() | is_distinct_from(
        neighbour_sort_key, F.struct(*order_by)
    )
    return (
        sliced.withColumn(name, neighbour)
        .filter(should_emit & is_first_occurrence)
        .select(*df.columns, name)
    )


def _ordered_window(
    partition_by: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    direction = F.desc_nulls_last if descending else F.asc_nulls_first
    return Window.partitionBy(*partition_by).orderBy(
        *[direction(name) for name in order_by]
    )


def _slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add ``_slice`` (the count of the key's earlier split points), ``_is_cut`` and ``_hot``."""
    if hot_keys.has_heavy_copies:
        # Split points cannot separate duplicates of one row, so deduplicate them map-side first.
        df = df.dropDuplicates([*keys, *order_by])
    sliced = join_null_safe(
        df, F.broadcast(hot_keys.table.select(*keys, "_cuts")), keys, "left"
    )
    sort_key = F.struct(*order_by)
    slice_id = F.col("_slice")

    def split_point_at(index: Column) -> Column:
        return F.try_element_at("_cuts", index)

    # Binary search, unrolled into projections so that it stays in whole-stage codegen.
    sliced = sliced.withColumn("_slice", F.lit(0))
    for bit in reversed(range(hot_keys.most_cuts.bit_length())):
        step = F.when(split_point_at(slice_id + 2**bit) < sort_key, 2**bit).otherwise(0)
        sliced = sliced.withColumn("_slice", slice_id + step)
    return sliced.withColumns(
        {
            "_is_cut": split_point_at(slice_id + 1).eqNullSafe(sort_key),
            "_hot": F.col("_cuts").isNotNull(),
        }
    ).drop("_cuts")
