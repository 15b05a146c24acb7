"""Anomaly detection for records that pass every data quality rule.

The rules accept a single-space name, an income of 9999999.99 or a birth year of 1900. Rather than
hard-coding such cases, the model learns a baseline from valid records in earlier deliveries.
For numeric features, such as income per person type or street name length, it estimates quantiles
and flags values far outside them; a thin but smooth tail is not anomalous. For boolean features,
such as a name containing a digit, it flags rare occurrences.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.functions.dates import age_years, day
from lakeline.functions.values import finite
from lakeline.operators.rules import VERDICT_COLUMN
from lakeline.plans.layers import latest_versions, rename_phone
from lakeline.plans.quality import quality_report
from lakeline.schema import (
    BIRTH_DATE,
    CITY_NAME,
    COUNTRY,
    DELIVERY_DATE,
    HOUSE_NUMBER,
    INCOME,
    KEY,
    NAME,
    PERSON_TYPE,
    PHONE,
    STREET,
)
from lakeline.session import materialize

# A boolean feature is anomalous if it is true for less than this fraction of historical customers.
RARE_SHARE = 0.05

# Fraction in each tail of the distribution, which sets the lower and upper quantiles.
TAIL_SHARE = 0.05

# A value is an outlier if it is this many times as far from the median as the quantile on its side.
# For a normal distribution, that is 4.4 standard deviations.
OUTLIER_DISTANCE = 2.7

# Lower bound on the distance between the median and those quantiles, for low-variance features.
# Numeric features are log-scaled, except age, which is in decades.
MIN_SPREAD = 0.7


def numeric_features(as_of: date) -> dict[str, Column]:
    """Return the numeric features, scaled so that typical values are spread roughly evenly."""

    def log_length(name: str) -> Column:
        return F.log1p(F.length(F.trim(name)))

    return {
        "income": F.log(finite(F.col(INCOME))),
        "age": age_years(F.col(BIRTH_DATE), as_of) / 10,
        "name length": log_length(NAME),
        "country length": log_length(COUNTRY),
        "city length": log_length(CITY_NAME),
        "street length": log_length(STREET),
        "house number": F.log(HOUSE_NUMBER),
    }


def boolean_features() -> dict[str, Column]:
    """Return the boolean features by name."""
    return {
        "negative income": F.col(INCOME) < 0,
        "no income": F.col(INCOME) == 0,
        "income is no number": F.col(INCOME).isNotNull()
        & finite(F.col(INCOME)).isNull(),
        "house number below 1": F.col(HOUSE_NUMBER) < 1,
        "digits in name": F.col(NAME).rlike(r"\p{Nd}"),
        "repeated phone digit": F.col(PHONE).rlike(r"([0-9])(?:\D?\1){6}"),
    }


def flag_anomalies(
    versions: DataFrame,
    delivery_date: date,
    as_of: date,
    rare_share: float = RARE_SHARE,
) -> DataFrame:
    """Return the valid records for ``delivery_date`` that are anomalous for their person type.

    The baseline uses only each customer's latest prior version, so a frequently updated customer
    cannot skew it. ``odd_traits`` lists the anomalous features by descending score.
    ``anomaly_score`` is the highest score, where 1 is the threshold. Person types with no
    historical customers are never flagged.
    """
    numeric_cols = numeric_features(as_of)
    boolean_cols = {n: flag.eqNullSafe(True) for n, flag in boolean_features().items()}

    def filter_valid(df: DataFrame) -> DataFrame:
        return quality_report(rename_phone(df), as_of).filter(VERDICT_COLUMN)

    history = filter_valid(
        latest_versions(versions.filter(F.col(DELIVERY_DATE) < day(delivery_date)))
    )
    quantiles = [TAIL_SHARE, 0.5, 1 - TAIL_SHARE]
    agg_exprs = [
        F.percentile_approx(value, quantiles).alias(n)
        for n, value in numeric_cols.items()
    ]
    agg_exprs += [
        ((F.count_if(flag) + 1) / (F.count("*") + 1)).alias(n)
        for n, flag in boolean_cols.items()
    ]
    # There are only two valid person types, so the baseline has at most two rows.
    baseline = materialize(history.groupBy(PERSON_TYPE).agg(*agg_exprs))

    def score_outlier(name: str, value: Column) -> Column:
        low, median, high = (F.col(name)[i] for i in range(3))
        spread = F.when(value < median, median - low).otherwise(high - median)
        return (
            F.abs(value - median)
            / F.greatest(spread, F.lit(MIN_SPREAD))
            / OUTLIER_DISTANCE
        )

    scores = {name: score_outlier(name, value) for name, value in numeric_cols.items()}
    scores |= {
        n: F.when(flag, F.log(n) / math.log(rare_share))
        for n, flag in boolean_cols.items()
    }
    feature_scores = [
        F.struct(score.alias("score"), F.lit(n).alias("name"))
        for n, score in scores.items()
    ]
    ranked_anomalies = F.sort_array(
        F.filter(F.array(*feature_scores), lambda x: x["score"] > 1), asc=False
    )
    return (
        filter_valid(versions.filter(F.col(DELIVERY_DATE) == day(delivery_date)))
        .join(F.broadcast(baseline), PERSON_TYPE)
        .select("seq", KEY, ranked_anomalies.alias("odd"))
        .filter(F.size("odd") > 0)
        .select(
            "seq",
            KEY,
            F.col("odd")[0]["score"].alias("anomaly_score"),
            F.col("odd.name").alias("odd_traits"),
        )
        .dropDuplicates(["seq"])
    )
