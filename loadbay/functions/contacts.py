"""Normalization of delivery contact fields. Invalid values become null and clean values are unchanged."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    substring,
    translate,
    trim,
    when,
)

PHONE_DIGITS = 9
POSTAL_CODE_DIGITS = 6


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def tidy_spaces(text: Column | str) -> Column:
    return nullif(regexp_replace(trim(text), " {2,}", " "), lit(""))


def phone_key(phone: Column | str) -> Column:
    """Extract the subscriber digits from a phone number, ignoring any prefix and separators."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(
        length(digits) >= PHONE_DIGITS, substring(digits, -PHONE_DIGITS, PHONE_DIGITS)
    )


def clean_phone(phone: Column | str) -> Column:
    return concat(lit("0"), phone_key(phone))


def email_key(email: Column | str) -> Column:
    """Trim and lowercase an email address for use as a match key. Placeholders without ``@`` become null."""
    return when(contains(email, lit("@")), lower_ascii(trim(email)))


def clean_email(email: Column | str) -> Column:
    return when(trim(email).rlike(r"\A[^ @]+@[^ @]+\z"), email_key(email))


def clean_postal_code(code: Column | str) -> Column:
    """Normalize a postal code to six digits, restoring a leading zero dropped by a spreadsheet."""
    trimmed = trim(code)
    return when(
        trimmed.rlike(r"\A[0-9]{5,6}\z"), lpad(trimmed, POSTAL_CODE_DIGITS, "0")
    )
