"""Data profiling of the raw history: column statistics, conflicts and malformed phone numbers."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from lakeline.functions.dates import day
from lakeline.functions.text import PHONE_PATTERN, digit_shape
from lakeline.functions.values import explode_rows, differing_fields, finite
from lakeline.operators.ranking import count_per_key, latest_value
from lakeline.operators.totals import sum_by_key, sum_where
from lakeline.plans.history import filter_keyed
from lakeline.plans.layers import latest_versions
from lakeline.schema import (
    ATTRIBUTES,
    BIRTH_DATE,
    CUSTOMER,
    KEY,
    SOURCE_PHONE,
    VERSION_DATE,
)

# Maps each supported data type to the name and SQL type of its unpivoted value column.
_PROFILE_TYPES = {
    StringType: ("text", "string"),
    IntegralType: ("whole", "bigint"),
    FractionalType: ("real", "double"),
    DateType: ("day", "date"),
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, exact distinct and blank counts, maximum length and min/max for each column.

    The table is scanned once and unpivoted into counts per column and value, from which all
    statistics are derived. Frequent values are aggregated map-side.
    """

    def unpivot_field(
        field: StructField, value: Column, weight: int
    ) -> dict[str, Column]:
        if not isinstance(field.dataType, tuple(_PROFILE_TYPES)):
            raise TypeError(
                f"cannot profile {field.name} of type {field.dataType.simpleString()}"
            )
        typed_values = {
            name: (
                value if isinstance(field.dataType, type_class) else F.lit(None)
            ).cast(sql_type)
            for type_class, (name, sql_type) in _PROFILE_TYPES.items()
        }
        row_count = F.lit(weight).cast("bigint")
        return {
            "position": F.lit(df.columns.index(field.name)),
            **typed_values,
            "rows": row_count,
        }

    unpivoted = df.select(
        explode_rows(
            [unpivot_field(field, F.col(field.name), 1) for field in df.schema]
        )
    )
    # Zero-weight null rows ensure every column appears in the output even if the table is empty.
    padding = df.sparkSession.range(1).select(
        explode_rows([unpivot_field(f, F.lit(None), 0) for f in df.schema])
    )
    value_cols = [name for name, _ in _PROFILE_TYPES.values()]
    value_counts = sum_by_key(unpivoted.unionByName(padding), ["position", *value_cols])

    position = F.col("position")
    row_count = F.col("rows")
    is_null = reduce(and_, [F.col(name).isNull() for name in value_cols])
    string_positions = [
        i for i, field in enumerate(df.schema) if isinstance(field.dataType, StringType)
    ]
    blank_count = sum_where(F.trim("text") == "", row_count)
    numeric_value = F.coalesce(F.col("whole").cast("double"), finite(F.col("real")))
    return (
        value_counts.groupBy(position)
        .agg(
            F.lit(df.columns)[position].alias("column_name"),
            sum_where(is_null, row_count).alias("num_nulls"),
            F.count_if(~is_null).alias("num_distinct"),
            F.when(position.isin(string_positions), blank_count).alias("num_blank"),
            F.max(F.length("text")).alias("max_length"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
        )
        .drop("position")
    )


def find_version_conflicts(versions: DataFrame) -> DataFrame:
    """Find customers with duplicates, conflicting records on one date or multiple birth dates."""
    record_counts = count_per_key(filter_keyed(versions), CUSTOMER.names, "rows")
    groups = record_counts.groupingSets(
        [[KEY, VERSION_DATE], [KEY, BIRTH_DATE]], KEY, VERSION_DATE, BIRTH_DATE
    ).agg(
        (F.grouping(VERSION_DATE) == 0).alias("is_date"),
        F.count("*").alias("contents"),
        F.sum("rows").alias("rows"),
    )
    is_version_group = F.col("is_date")
    is_conflict = F.col("contents") > 1
    per_customer = groups.groupBy(KEY).agg(
        F.sum(F.when(is_version_group, F.col("rows") - F.col("contents"))).alias(
            "repeated_rows"
        ),
        F.count_if(is_version_group & is_conflict).alias("conflicting_dates"),
        latest_value(is_conflict, [VERSION_DATE], where=is_version_group).alias(
            "latest_is_ambiguous"
        ),
        F.count(BIRTH_DATE).alias("birth_dates"),
    )
    return per_customer.filter(
        "repeated_rows > 0 OR conflicting_dates > 0 OR birth_dates > 1"
    )


def rejected_phone_formats(history: DataFrame) -> DataFrame:
    """Count the rows with each malformed phone format, and the customers whose latest row has it."""
    phone = F.col(SOURCE_PHONE)
    phone_format = F.when(~phone.rlike(PHONE_PATTERN), digit_shape(phone)).alias(
        "shape"
    )

    def count_formats(df: DataFrame, count_col: str) -> DataFrame:
        return count_per_key(df.select(phone_format).dropna(), ["shape"], count_col)

    row_counts = count_formats(history, "num_rows")
    customer_counts = count_formats(latest_versions(history), "lost")
    return row_counts.join(customer_counts, "shape", "left").select(
        "shape",
        "num_rows",
        (F.col("num_rows") / row_counts.agg(F.sum("num_rows")).scalar()).alias(
            "row_share"
        ),
        F.coalesce("lost", F.lit(0)).alias("num_customers_lost"),
    )


def reconcile(exports: DataFrame, full_load: DataFrame, load_date: date) -> DataFrame:
    """Return the customers that differ between the file exports and the database's full load.

    Versions dated on or after ``load_date`` are newer than the load and are excluded.
    """
    comparable = filter_keyed(exports).filter(
        F.coalesce(F.col(VERSION_DATE) < day(load_date), F.lit(True))
    )
    attributes = F.struct(*ATTRIBUTES)
    joined = (
        latest_versions(comparable)
        .select(KEY, attributes.alias("export"))
        .join(full_load.select(KEY, attributes.alias("source")), KEY, "full")
    )
    export, source = F.col("export"), F.col("source")
    status = (
        F.when(export.isNull(), "only_source")
        .when(source.isNull(), "only_export")
        .when(export != source, "different")
    )
    diff_cols = F.when(export != source, differing_fields(export, source, ATTRIBUTES))
    return joined.select(
        KEY,
        status.alias("status"),
        F.coalesce(diff_cols, F.array()).alias("differing_columns"),
    ).filter(F.col("status").isNotNull())
