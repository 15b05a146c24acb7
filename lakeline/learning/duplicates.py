"""Duplicate customer detection, trained on record pairs labelled by data stewards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.functions.text import canonical_email, canonical_tax_id, digits, fold
from lakeline.functions.values import usable_income
from lakeline.learning.models import numbers, predict_probability, split_by_id, token
from lakeline.operators.joins import look_up
from lakeline.schema import (
    BIRTH_DATE,
    CITY_NAME,
    EMAIL,
    HOUSE_NUMBER,
    INCOME,
    KEY,
    NAME,
    PERSON_TYPE,
    SOURCE_PHONE,
    STREET,
    TAX_ID,
)

# Number of trailing digits that identify a phone number, excluding any country code.
_PHONE_DIGITS = 11


def score_pairs(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the match probability for each candidate pair, whether labelled or pending.

    All features are symmetric, so the order within a pair does not matter. A missing customer is
    treated as a record of nulls.
    """
    records = customers.select(
        KEY, F.struct(*customers.drop(KEY).columns).alias("record")
    )
    pairs = reviews
    for side in ("a", "b"):
        join_key = f"{KEY}_{side}"
        pairs = look_up(
            pairs,
            records.toDF(join_key, side),
            join_key,
            spread_by="review_id",
            like=reviews,
        )
    pairs = pairs.withColumns(
        {side: _normalize_record(F.col(side)) for side in ("a", "b")}
    )

    a = F.col("a")
    b = F.col("b")
    label = F.col("same_customer").cast("double")
    field_matches = [
        token(name, a[name] == b[name]) for name in pairs.schema["a"].dataType.names
    ]
    max_name_length = F.greatest(F.length(a["name"]), F.length(b["name"]))
    edit_distance = F.levenshtein(a["name"], b["name"])
    log_income_diff = F.abs(a["log_income"] - b["log_income"])
    examples = pairs.select(
        "review_id",
        split_by_id("review_id", label, "pending").alias("split"),
        label.alias("label"),
        numbers([1 - edit_distance / max_name_length]).alias("numbers"),
        F.array(
            *field_matches,
            token("name edits", F.when(edit_distance > 4, 5).otherwise(edit_distance)),
            token("near name and birth", edit_distance <= 3, a["birth"] == b["birth"]),
            token(
                "income gap",
                F.when(log_income_diff > 1, 4).otherwise(F.floor(log_income_diff * 4)),
            ),
        ).alias("tokens"),
    )
    probability = F.col("estimate")
    return predict_probability(examples).select(
        "review_id",
        "split",
        probability.alias("match_probability"),
        (probability >= 0.5).alias("predicted_same"),
    )


def _normalize_record(record: Column) -> Column:
    """Normalise a customer's fields so that formatting differences do not affect matching."""

    def nullify_empty(text: Column) -> Column:
        return F.when(text != "", text)

    name = nullify_empty(fold(record[NAME]))
    return F.struct(
        name.alias("name"),
        F.substring_index(name, " ", 1).alias("first_name"),
        F.substring_index(name, " ", -1).alias("last_name"),
        record[BIRTH_DATE].alias("birth"),
        canonical_tax_id(record[TAX_ID]).alias("tax_id"),
        canonical_email(record[EMAIL]).alias("email"),
        nullify_empty(
            F.right(digits(record[SOURCE_PHONE]), F.lit(_PHONE_DIGITS))
        ).alias("phone"),
        nullify_empty(F.lower(F.trim(record[CITY_NAME]))).alias("city"),
        nullify_empty(F.lower(F.trim(record[STREET]))).alias("street"),
        record[HOUSE_NUMBER].alias("house_number"),
        F.lower(F.trim(record[PERSON_TYPE])).alias("person_type"),
        F.log(usable_income(record[INCOME])).alias("log_income"),
    )
