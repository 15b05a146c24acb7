"""Imputation of missing or invalid person types and incomes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.functions.dates import age_years
from lakeline.functions.values import usable_income
from lakeline.learning.models import (
    numbers,
    predict_probability,
    predict_value,
    split_by_id,
    token,
)
from lakeline.schema import (
    BIRTH_DATE,
    CITY_NAME,
    COMPANY,
    COUNTRY,
    HOUSE_NUMBER,
    INCOME,
    INDIVIDUAL,
    KEY,
    NAME,
    PERSON_TYPE,
    STREET,
)

UNLABELLED = "unlabelled"

# Clipping bound that keeps the estimated income a finite, positive double.
_MAX_LOG_INCOME = 700.0


def _tokenize_name() -> Column:
    """Split the name into lowercase words, some of which can indicate a company."""
    return F.split(F.lower(F.coalesce(NAME, F.lit(""))), r"[\s.,]+")


def _age_band(as_of: date) -> Column:
    return F.floor(age_years(F.col(BIRTH_DATE), as_of) / 5)


def propose_person_type(customers: DataFrame, as_of: date) -> DataFrame:
    """Predict each customer's probability of being a company from name, address, age and income."""
    person_type = F.col(PERSON_TYPE)
    label = F.when(person_type == COMPANY, 1.0).when(person_type == INDIVIDUAL, 0.0)
    log_income = F.log(usable_income(F.col(INCOME)))
    categorical_features = F.array(
        token("age", _age_band(as_of)),
        token("income", F.floor(log_income * 2)),
        token("country", F.col(COUNTRY)),
        token("address", F.col(STREET).isNull(), F.col(HOUSE_NUMBER).isNull()),
    )
    examples = customers.select(
        KEY,
        PERSON_TYPE,
        split_by_id(KEY, label, UNLABELLED).alias("split"),
        label.alias("label"),
        numbers([log_income, log_income.isNull(), F.col(BIRTH_DATE).isNull()]).alias(
            "numbers"
        ),
        F.concat(categorical_features, _tokenize_name()).alias("tokens"),
    )
    probability = F.col("estimate")
    return predict_probability(examples).select(
        KEY,
        PERSON_TYPE,
        "split",
        probability.alias("pj_probability"),
        F.when(probability >= 0.5, COMPANY)
        .otherwise(INDIVIDUAL)
        .alias("predicted_type"),
    )


def estimate_income(customers: DataFrame, as_of: date) -> DataFrame:
    """Estimate each customer's income from person type, age, name and city.

    Incomes span orders of magnitude, so the model predicts log income.
    """
    label = F.log(usable_income(F.col(INCOME)))
    # The last letter identifies the person type across variants such as "pj", "J" and "PJ ".
    type_code = F.right(F.lower(F.trim(PERSON_TYPE)), F.lit(1))
    categorical_features = F.array(
        token("type", type_code),
        token("age", type_code, _age_band(as_of)),
        token("country", F.col(COUNTRY)),
        token("city", F.col(COUNTRY), F.lower(F.trim(CITY_NAME))),
    )
    # The name is only useful as a proxy for person type, so use it only when the type is null.
    name_tokens = F.when(type_code.isNull(), _tokenize_name()).otherwise(F.array())
    examples = customers.select(
        KEY,
        INCOME,
        split_by_id(KEY, label, UNLABELLED).alias("split"),
        label.alias("label"),
        numbers([F.col(BIRTH_DATE).isNull()]).alias("numbers"),
        F.concat(categorical_features, name_tokens).alias("tokens"),
    )
    clipped_log_income = F.greatest(
        F.least("estimate", F.lit(_MAX_LOG_INCOME)), F.lit(-_MAX_LOG_INCOME)
    )
    income = F.exp(clipped_log_income).alias("renda_estimada")
    return predict_value(examples).select(KEY, INCOME, "split", income)
