"""Validation and normalization of phone numbers, names, emails and tax ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid phone number is (NN)NNNNN-NNNN. Unlike $, \z rejects a trailing newline.
PHONE_PATTERN = r"^\([0-9]{2}\)[0-9]{5}-[0-9]{4}\z"

TAX_ID_DIGITS = 11


def null_unless_match(text: Column, pattern: str) -> Column:
    """Return ``text`` unchanged if it matches ``pattern``, otherwise null."""
    return F.when(text.rlike(pattern), text)


def valid_phone(phone: Column) -> Column:
    """Return the phone number if it is well formed, otherwise null."""
    return null_unless_match(phone, PHONE_PATTERN)


def digits(text: Column) -> Column:
    """Remove all characters except ASCII digits from ``text``."""
    return F.regexp_replace(text, "[^0-9]+", "")


def digit_shape(text: Column) -> Column:
    """Replace every ASCII digit in ``text`` with ``N``."""
    return F.translate(text, "0123456789", "N" * 10)


def canonical_tax_id(text: Column) -> Column:
    """Return the digits of a tax id, or null unless there are exactly eleven."""
    tax_id = digits(text)
    return F.when(F.length(tax_id) == TAX_ID_DIGITS, tax_id)


def canonical_email(text: Column) -> Column:
    """Trim and lowercase an email address, returning null if it has no ``@``."""
    return F.when(text.contains("@"), F.lower(F.trim(text)))


def fold(text: Column) -> Column:
    """Normalize ``text`` for matching: lowercase, strip accents, collapse and trim spaces."""
    lowercased = F.lower(text)
    has_non_ascii = F.octet_length(text) > F.length(text)
    unaccented = F.regexp_replace(_normalize_nfd(lowercased), r"\p{M}+", "")
    normalized = F.when(has_non_ascii, unaccented).otherwise(lowercased)
    return F.trim(F.regexp_replace(normalized, " {2,}", " "))


def _normalize_nfd(text: Column) -> Column:
    """Normalize non-null ``text`` to Unicode NFD. Spark bundles ICU but has no built-in for it."""
    normalizer_class = F.lit("com.ibm.icu.text.Normalizer")
    compatibility = F.lit(False)
    return F.java_method(normalizer_class, F.lit("decompose"), text, compatibility)
