"""Column expressions for contacts, dates and money. All of them are native Spark expressions."""

from salesmart.functions.contacts import clean_name, normalize_phone, valid_email
from salesmart.functions.dates import parse_day_first, utc_date
from salesmart.functions.money import (
    MONEY,
    exact_sum,
    finite,
    round_to_cents,
    to_money,
    total,
    total_or_zero,
)

__all__ = [
    "MONEY",
    "clean_name",
    "exact_sum",
    "finite",
    "normalize_phone",
    "parse_day_first",
    "round_to_cents",
    "to_money",
    "total",
    "total_or_zero",
    "utc_date",
    "valid_email",
]
