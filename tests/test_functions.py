import math
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from lakeline.functions import dates, text
from lakeline.functions.parsing import parse
from lakeline.functions.values import finite, usable_income
from tests.comparison import collect_rows
from tests.made_up import VALID_PHONE


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to a list of values and collects the results."""

    def apply_function(function, values, data_type="string"):
        literals = F.array(*[F.lit(value).cast(data_type) for value in values])
        df = spark.range(1).select(F.explode(literals).alias("value"))
        return [row[0] for row in collect_rows(df.select(function(F.col("value"))))]

    return apply_function


def test_valid_phone_requires_exact_format(evaluate):
    malformed = [
        "11912345678",
        "(11) 91234-5678",
        "(11)1234-5678",
        "(11)９1234-5678",
        "",
    ]
    malformed += [VALID_PHONE + "\n", VALID_PHONE + " ", "+55 " + VALID_PHONE, None]
    assert (
        evaluate(text.valid_phone, [VALID_PHONE, *malformed])
        == [VALID_PHONE] + [None] * 9
    )


def test_digit_shape_replaces_only_ascii_digits(evaluate):
    assert evaluate(text.digit_shape, ["(11) ９12-N", ""]) == ["(NN) ９NN-N", ""]


def test_canonicalises_tax_ids_and_emails(evaluate):
    # Synthetic tax IDs and email addresses.
    tax_ids = ["111.222.333-44", "11122233344", "1112223334", "isento", None]
    assert evaluate(text.canonical_tax_id, tax_ids) == ["11122233344"] * 2 + [None] * 3
    emails = [" Lia@Mail.example ", "lia.example", None]
    assert evaluate(text.canonical_email, emails) == ["lia@mail.example", None, None]


def test_fold_normalises_case_accents_and_spaces(evaluate):
    spellings = ["  SÃO   Brás ", "são brás", "Йога", "a ́ b", " ", None, "한"]
    expected = ["sao bras", "sao bras", "иога", "a b", "", None, "한"]
    assert evaluate(text.fold, spellings) == expected


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            LongType(),
            {"007": 7, "-3": -3},
            ["7.0", "+7", " 7", "７", "9223372036854775808", ""],
        ),
        (IntegerType(), {"2147483647": 2**31 - 1}, ["2147483648", "S/N", "12A"]),
        (
            DoubleType(),
            {"12": 12.0, "-0.50": -0.5},
            ["12,5", "1e3", "NaN", ".5", "5.", "1f"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2025-02-29",
                "02/01/2020",
                "2020-1-5",
                "1990",
                "0000-00-00",
                "2020-01-05 10:00",
            ],
        ),
    ],
    ids=str,
)
def test_parsing_is_strict(evaluate, kind, good, bad):
    parsed = evaluate(lambda value: parse(value, kind), [*good, *bad])
    assert parsed == [*good.values(), *[None] * len(bad)]


def test_age_uses_365_25_days_per_year(evaluate):
    birth_dates = ["2001-03-01", "2001-02-28", "2019-03-01", "2019-03-02", None]
    ages = evaluate(
        lambda birth: dates.age_years(birth, date(2019, 3, 1)), birth_dates, "date"
    )
    assert ages == [17, 18, 0, -1, None]


def test_hour_start_and_seconds_between_ignore_daylight_saving(evaluate):
    # This hour falls in a DST gap, so it does not exist in the session time zone.
    timestamps = ["2025-03-09 02:59:59.5"]
    assert evaluate(dates.hour_start, timestamps, "timestamp_ntz") == [
        datetime(2025, 3, 9, 2)
    ]
    start = dates.timestamp_ntz_lit(datetime(2025, 3, 9, 1))
    durations = evaluate(
        lambda end: dates.seconds_between(start, end), timestamps, "timestamp_ntz"
    )
    assert durations == [7199.5]


def test_timezone_aware_datetimes_are_converted_to_utc(spark):
    time = datetime(2025, 7, 1, 21, tzinfo=timezone(timedelta(hours=-3)))
    df = spark.range(1).select(
        dates.timestamp_ntz_lit(time), dates.instant(time).alias("instant")
    )
    assert collect_rows(df) == [(time.astimezone(UTC).replace(tzinfo=None),) * 2]


def test_finite_and_usable_income_return_null_for_invalid_values(evaluate):
    values = [1.5, 0.0, -2.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(finite, values, "double") == [
        1.5,
        0.0,
        -2.0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(usable_income, values, "double") == [1.5] + [None] * 6
