"""State and region lookups for customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.operators.joins import is_broadcastable
from lakeline.schema import CITY_NAME, COUNTRY, REGION, STATE
from lakeline.session import materialize


def places(cities: DataFrame) -> DataFrame:
    """Build a lookup table with one row per country and city, using the customer column names.

    Duplicate cities keep the entry with the lowest ``cod_cidade``, so the join cannot duplicate
    customers. A small table is broadcast to avoid skew from populous cities. A large one is
    materialized first, because Spark does not split a skewed join when one side comes directly
    from an aggregation.
    """
    first_entry = F.min_by(F.struct(REGION, STATE), "cod_cidade").alias("place")
    renamed_cities = cities.withColumnsRenamed(
        {"nm_pais": COUNTRY, "nm_cidade": CITY_NAME}
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(COUNTRY, CITY_NAME)
            .agg(first_entry)
            .select(COUNTRY, CITY_NAME, "place.*")
        )

    if is_broadcastable(cities):
        return F.broadcast(deduplicate(renamed_cities.coalesce(1)))
    return materialize(deduplicate(renamed_cities))


def with_region(
    customers: DataFrame, cities: DataFrame, with_state: bool = False
) -> DataFrame:
    """Add the region, and optionally the state, by exact country and city; null if unmatched."""
    joined = customers.join(places(cities), [COUNTRY, CITY_NAME], "left")
    return joined.select(*customers.columns, REGION, *([STATE] if with_state else []))
