"""Fuzzy matching and entity resolution for cities and customers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeline.functions.dates import day
from lakeline.functions.text import canonical_email, canonical_tax_id, fold
from lakeline.functions.values import explode_rows
from lakeline.operators.components import connected_components
from lakeline.operators.joins import look_up
from lakeline.operators.ranking import count_per_key, first_per_group
from lakeline.operators.similarity import edit_distance_join
from lakeline.plans.geography import places
from lakeline.schema import (
    BIRTH_DATE,
    CITY_NAME,
    COUNTRY,
    EMAIL,
    KEY,
    NAME,
    REGION,
    TAX_ID,
)
from lakeline.session import materialize

MASTER_KEY = "master_cod_cliente"
GROUP_SIZE = "group_size"

MAX_EDITS = 2

# Sentinel value for an unknown birth date.
DUMMY_BIRTH_DATE = date(1900, 1, 1)

# A tax id or e-mail shared by more than this many customers is treated as a placeholder.
MAX_CUSTOMERS_PER_IDENTIFIER = 10


def match_cities(
    history: DataFrame, cities: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Fuzzy-match cities missing from ``cities`` to the closest name in the same country.

    Returns each unmatched country and city with its row count and best match. Names are normalised
    with ``fold`` before comparison, and ties are broken by the smallest city id. The match columns
    are null if no city is within ``max_edits``.
    """
    location_cols = [COUNTRY, CITY_NAME]

    def with_match_keys(df: DataFrame, country_col: str, city_col: str) -> DataFrame:
        return materialize(
            df.withColumns({"block": F.col(country_col), "text": fold(F.col(city_col))})
        )

    def distinct_keys(df: DataFrame) -> DataFrame:
        return df.select("block", "text").distinct()

    city_counts = count_per_key(
        history.select(location_cols).dropna(), location_cols, "num_rows"
    )
    unmatched = with_match_keys(
        city_counts.join(places(cities), location_cols, "left_anti"), *location_cols
    )
    reference = with_match_keys(cities, "nm_pais", "nm_cidade")

    match_cols = ["cod_cidade", "nm_cidade", REGION, "distance"]
    best_matches = (
        edit_distance_join(
            distinct_keys(reference),
            distinct_keys(unmatched.filter(F.col("text") != "")),
            max_edits,
        )
        .join(reference.withColumnRenamed("text", "left_text"), ["block", "left_text"])
        .groupBy("block", F.col("right_text").alias("text"))
        .agg(
            F.min_by(F.struct(*match_cols), F.struct("distance", "cod_cidade")).alias(
                "city"
            )
        )
    )
    return unmatched.join(best_matches, ["block", "text"], "left").select(
        *location_cols, "num_rows", "city.*"
    )


def similar_name_pairs(customers: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Find customer pairs with the same birth date and normalised names within ``max_edits``.

    Distinct names are matched first and then joined back to customers, so duplicate names add
    output rows but no extra comparisons.
    """
    candidates = materialize(
        customers.filter(F.col(BIRTH_DATE) > day(DUMMY_BIRTH_DATE)).select(
            KEY, F.col(BIRTH_DATE).alias("block"), fold(F.col(NAME)).alias("text")
        )
    ).filter(F.col("text") != "")
    name_pairs = edit_distance_join(
        candidates.select("block", "text").distinct(), None, max_edits
    )
    pairs = name_pairs.join(
        candidates.toDF("left_key", "block", "left_text"), ["block", "left_text"]
    ).join(candidates.toDF("right_key", "block", "right_text"), ["block", "right_text"])
    return pairs.filter(
        (F.col("distance") > 0) | (F.col("left_key") < F.col("right_key"))
    ).select(
        F.least("left_key", "right_key").alias("cod_cliente_a"),
        F.greatest("left_key", "right_key").alias("cod_cliente_b"),
        F.col("block").alias(BIRTH_DATE),
        "distance",
    )


def shared_identifier_edges(
    customers: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_IDENTIFIER
) -> DataFrame:
    """Build edges linking customers that share a tax id or e-mail to the smallest key among them.

    Placeholder values are excluded. ``max_customers + 1`` rows are enough to detect one, so map
    tasks emit no more than that per value. This avoids shuffle skew even if a third of all
    customers share a placeholder.
    """
    identifiers = explode_rows(
        [
            {"value": canonical_tax_id(F.col(TAX_ID))},
            {"value": canonical_email(F.col(EMAIL))},
        ]
    )
    customer_identifiers = customers.select(KEY, identifiers).dropna()
    capped = first_per_group(
        customer_identifiers, ["value"], [F.col(KEY)], max_customers + 1, "holder_no"
    )
    identifier_window = Window.partitionBy("value")
    return (
        capped.select(
            F.min(KEY).over(identifier_window).alias("a"),
            F.col(KEY).alias("b"),
            F.count("*").over(identifier_window).alias("holders"),
        )
        .filter((F.col("holders") <= max_customers) & (F.col("a") != F.col("b")))
        .drop("holders")
    )


def with_duplicate_group(
    customers: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_IDENTIFIER
) -> DataFrame:
    """Add the master (smallest) key and the size of each customer's duplicate group.

    Groups are the connected components of customers linked by a shared tax id or e-mail.
    """
    members = connected_components(shared_identifier_edges(customers, max_customers))
    members = materialize(members.withColumnRenamed("vertex", KEY))
    groups = members.groupBy("component").agg(
        F.min(KEY).alias("master"), F.count("*").alias("size")
    )
    member_groups = look_up(members, groups, "component", spread_by=KEY)
    return customers.join(member_groups, KEY, "left").select(
        *customers.columns,
        F.coalesce("master", KEY).alias(MASTER_KEY),
        F.coalesce("size", F.lit(1)).alias(GROUP_SIZE),
    )


def duplicate_groups(
    customers: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_IDENTIFIER
) -> DataFrame:
    """Return a cross-reference from each customer key to its master key and group size."""
    return with_duplicate_group(customers, max_customers).select(
        KEY, MASTER_KEY, GROUP_SIZE
    )
