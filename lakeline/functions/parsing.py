"""Strict parsing of exported strings into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

# Value formats used by the exports. A plain cast is too lenient: it accepts " 7", "1e3" and
# "NaN", and parses a house number misplaced in a date column as a year.
_FORMATS = (
    (IntegralType, r"^-?[0-9]+\z"),
    (FractionalType, r"^-?[0-9]+(\.[0-9]+)?\z"),
    (DateType, r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
)


def parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed."""
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in _FORMATS:
        if isinstance(data_type, type_class):
            return F.when(text.rlike(pattern), text.try_cast(data_type))
    return text.try_cast(data_type)
