"""Cleaning rules for customer names, email addresses and phone numbers. Null inputs always return null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from salesmart.functions.columns import ColumnOrName, as_column

# Patterns for invalid name characters, well-formed email addresses, recognized dialling
# prefixes, and invalid phone number characters.
NAME_INVALID_CHARS_REGEX = r"[^A-Za-z\s-]"
EMAIL_REGEX = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
PHONE_PREFIX_REGEX = r"^(?:\+1|001)"
PHONE_INVALID_CHARS_REGEX = r"[^0-9x]"


def clean_name(name: ColumnOrName) -> Column:
    """Normalize a name to ASCII letters, inner hyphens and single inner spaces.

    This is lossy: accented letters and apostrophes are removed, and a name with no ASCII letters becomes empty.
    """
    words = split(regexp_replace(name, NAME_INVALID_CHARS_REGEX, ""), r"\s+")
    return btrim(array_join(words, " "), lit(" -"))


def valid_email(email: ColumnOrName) -> Column:
    """Return the address unchanged if it is well formed, otherwise null. One trailing line break is allowed."""
    email = as_column(email)
    return when(email.rlike(EMAIL_REGEX), email)


def normalize_phone(phone: ColumnOrName) -> Column:
    """Format the number as ``ddd-ddd-dddd`` plus any extension, or return null if it lacks ten leading digits.

    Only ``+1`` and ``001`` are stripped as dialling prefixes; any other prefix is treated as part of the number.
    """
    cleaned = regexp_replace(
        replace(phone, lit("X"), lit("x")),
        f"{PHONE_PREFIX_REGEX}|{PHONE_INVALID_CHARS_REGEX}",
        "",
    )
    area_code = cleaned.substr(1, 3)
    exchange = cleaned.substr(4, 3)
    remainder = substr(cleaned, lit(7))
    return when(
        cleaned.rlike(r"^\d{10}"), concat_ws("-", area_code, exchange, remainder)
    )
