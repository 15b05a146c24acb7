"""Schema evolution for sources that add columns or change column types without notice.

A stored column is widened if some type represents both its old and new values losslessly. Parquet
can read the existing files with the wider type, so nothing is rewritten. Otherwise the column keeps
its type, and values of incompatible types are stored unchanged in a sibling ``VARIANT`` column.
Once a conversion is defined, :func:`apply_variant_conversions` merges them into the original column.
"""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from lakeline.schema import record

MAX_DECIMAL_DIGITS = 38

# Numeric target types, narrowest first, mapped to the source types that cast to them losslessly.
_LOSSLESS_SOURCE_TYPES = {
    ShortType(): (ByteType, ShortType),
    IntegerType(): (ByteType, ShortType, IntegerType),
    LongType(): (ByteType, ShortType, IntegerType, LongType),
    DoubleType(): (ByteType, ShortType, IntegerType, FloatType, DoubleType),
}


def variant_column_name(name: str) -> str:
    """Return the name of the column that stores type-incompatible values of column ``name``."""
    return f"{name}__variant"


def find_common_type(stored_type: DataType, incoming_type: DataType) -> DataType | None:
    """Return the narrowest type that represents both types losslessly, or ``None``."""
    dtypes = (stored_type, incoming_type)
    if stored_type.simpleString() == incoming_type.simpleString():
        return stored_type
    if all(isinstance(dtype, DecimalType) for dtype in dtypes):
        scale = max(dtype.scale for dtype in dtypes)
        precision = scale + max(dtype.precision - dtype.scale for dtype in dtypes)
        return (
            DecimalType(precision, scale) if precision <= MAX_DECIMAL_DIGITS else None
        )
    candidates = (
        target
        for target, sources in _LOSSLESS_SOURCE_TYPES.items()
        if all(isinstance(t, sources) for t in dtypes)
    )
    return next(candidates, None)


def widen_schema(stored_schema: StructType, incoming_schema: StructType) -> StructType:
    """Merge new columns and widened types into ``stored_schema``. Fails on incompatible types."""
    column_types = {field.name: field.dataType for field in stored_schema}
    for field in incoming_schema:
        common_type = find_common_type(
            column_types.get(field.name, field.dataType), field.dataType
        )
        if common_type is None:
            raise _type_mismatch_error(stored_schema, field)
        column_types[field.name] = common_type
    return record(**column_types)


def conform_to_schema(
    df: DataFrame, stored_schema: StructType, protected_columns: Collection[str] = ()
) -> DataFrame:
    """Losslessly convert ``df`` to a schema that ``stored_schema`` can be widened to.

    See :func:`widen_schema`. Rows are unusable without their ``protected_columns``, such as keys,
    so those must arrive in a type that casts losslessly to the stored type.
    """
    column_exprs = {}
    for field in df.schema:
        stored_type = (
            stored_schema[field.name].dataType
            if field.name in stored_schema.names
            else field.dataType
        )
        common_type = find_common_type(stored_type, field.dataType)
        value = df[f"`{field.name}`"]
        if field.name in protected_columns and common_type != stored_type:
            raise _type_mismatch_error(stored_schema, field)
        if common_type is None:
            column_exprs[field.name] = F.lit(None).cast(stored_type)
            column_exprs[variant_column_name(field.name)] = _to_variant(
                value, field.dataType
            )
        elif common_type.simpleString() != field.dataType.simpleString():
            column_exprs[field.name] = value.cast(common_type)
    return df.withColumns(column_exprs) if column_exprs else df


def conform_and_union(
    dfs: Iterable[DataFrame],
    stored_schema: StructType,
    protected_columns: Collection[str] = (),
) -> DataFrame:
    """Apply :func:`conform_to_schema` to ``dfs`` in order, widening the schema, and union them."""
    conformed_dfs = []
    for df in dfs:
        conformed_dfs.append(conform_to_schema(df, stored_schema, protected_columns))
        stored_schema = widen_schema(stored_schema, conformed_dfs[-1].schema)
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), conformed_dfs
    )


def apply_variant_conversions(
    df: DataFrame, conversions: Mapping[str, str]
) -> DataFrame:
    """Populate each column in ``conversions`` from its variant column where that is not null.

    A conversion is a SQL expression over the variant ``value``. Results that cannot be cast to the
    column's type become null. The variant column is kept so the conversion can be replaced later.
    """
    column_exprs = {}
    for name, expression in conversions.items():
        if variant_column_name(name) in df.columns:
            typed_column = f"`{name}`"
            variant_column = f"`{variant_column_name(name)}`"
            value = F.expr(
                f"transform(array({variant_column}), value -> ({expression}))[0]"
            )
            value = value.try_cast(df.schema[name].dataType)
            column_exprs[name] = F.when(
                df[variant_column].isNull(), df[typed_column]
            ).otherwise(value)
    return df.withColumns(column_exprs) if column_exprs else df


def summarize_variant_usage(df: DataFrame) -> DataFrame:
    """Count total and still unconverted variant values per column and incoming type."""
    usage_structs = [
        F.struct(
            F.lit(name),
            F.schema_of_variant(f"`{variant_column_name(name)}`"),
            F.isnull(f"`{name}`"),
        )
        for name in df.columns
        if variant_column_name(name) in df.columns
    ]
    array_type = (
        "array<struct<column_name: string, arrived_as: string, is_unread: boolean>>"
    )
    return (
        df.select(F.inline(F.array(*usage_structs).cast(array_type)))
        .filter(F.col("arrived_as").isNotNull())
        .groupBy("column_name", "arrived_as")
        .agg(
            F.count("*").alias("num_values"),
            F.count_if("is_unread").alias("num_unread"),
        )
    )


def _to_variant(value: Column, dtype: DataType) -> Column:
    return (
        value.cast("variant")
        if isinstance(dtype, AtomicType)
        else F.to_variant_object(value)
    )


def _type_mismatch_error(stored_schema: StructType, field: StructField) -> TypeError:
    return TypeError(
        f"column {field.name} is stored as {stored_schema[field.name].dataType.simpleString()}, "
        f"but arrives as {field.dataType.simpleString()}"
    )
