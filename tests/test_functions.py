"""Tests for column cleaning functions. All names, addresses and numbers are synthetic, many deliberately malformed."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException

from salesmart.functions import (
    clean_name,
    normalize_phone,
    parse_day_first,
    round_to_cents,
    total,
    valid_email,
)
from tests.building import make_df


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function("value")).collect()]


def assert_maps(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_clean_name_keeps_only_letters_and_inner_spaces_and_hyphens(spark):
    expected = {
        "Mia  Stone!!": "Mia Stone",
        "  _Mia  Stone-- ": "Mia Stone",
        "Zoë O'Neil": "Zo ONeil",
        "An12 na-Lee": "An na-Lee",
        "Bo\t\x0b\r\n 7 Ray\n": "Bo Ray",
        "Bo\N{NO-BREAK SPACE}Ray": "BoRay",
        "123!!": "",
        None: None,
    }
    assert_maps(spark, clean_name, expected)


def test_clean_name_is_idempotent(spark):
    rng = random.Random(1)
    names = [
        "".join(rng.choices("aZ -\t\n'é1", k=rng.randrange(9))) for _ in range(2000)
    ]
    cleaned = apply_column_function(spark, clean_name, names)
    assert apply_column_function(spark, clean_name, cleaned) == cleaned


def test_valid_emails_are_unchanged_and_invalid_emails_become_null(spark):
    valid = ["A.b+c@Mail.Example.org", "a..b@-x..test", "a@b.test\n"]
    invalid = [
        "a@b.c",
        " a@b.test",
        "a@b.test ",
        "a@b.test\n\n",
        "ä@b.test",
        "a@@b.test",
        "no address",
        "",
        None,
    ]
    assert apply_column_function(spark, valid_email, valid + invalid) == valid + [
        None
    ] * len(invalid)


def test_normalize_phone_hyphenates_numbers_with_at_least_ten_digits(spark):
    expected = {
        "+1 212-555-0147": "212-555-0147",
        "001.212.555.0147": "212-555-0147",
        "(212) 555.0147 X89": "212-555-0147x89",
        "212-555-0147 ext. 5": "212-555-0147x5",
        "1-212-555-0147": "121-255-50147",
        " +1 212-555-0147": "121-255-50147",
        "+1001 212 555 0147": "001-212-5550147",
        "0015550147": None,
        "fax 2125550147": None,
        "": None,
        None: None,
    }
    assert_maps(spark, normalize_phone, expected)


def test_parses_day_first_dates_and_returns_null_for_invalid_input(spark):
    valid = {
        "5/3/2021": date(2021, 3, 5),
        "05/03/2021": date(2021, 3, 5),
        "29/2/2024": date(2024, 2, 29),
    }
    invalid = [
        "29/2/2023",
        "3/13/2021",
        "5/3/21",
        "2021-03-05",
        " 5/3/2021",
        "5/3/2021\n",
        "٥/3/2021",
        "",
        None,
    ]
    assert_maps(spark, parse_day_first, valid | dict.fromkeys(invalid))


def test_strict_parsing_raises_on_invalid_date_but_allows_null(spark):
    def parse_strict(column):
        return parse_day_first(column, strict=True)

    assert apply_column_function(spark, parse_strict, ["5/3/2021", None]) == [
        date(2021, 3, 5),
        None,
    ]
    with pytest.raises(PySparkException, match="31/2/2021"):
        apply_column_function(spark, parse_strict, ["31/2/2021"])


def test_round_to_cents_rounds_decimal_value_half_away_from_zero(spark):
    rng = random.Random(2)
    amounts = [1.005, -1.005, 2.675] + [
        rng.randrange(-(10**exponent), 10**exponent) / 200 for exponent in range(1, 13)
    ] * 2
    expected = {
        amount: float(Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for amount in amounts
    }
    assert_maps(
        spark,
        round_to_cents,
        expected | dict.fromkeys([math.nan, math.inf, -math.inf, None]),
        "double",
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.004] * 3, 0.0),
        ([0.1] * 1000, 100.0),
        ([1e18, 0.01, -1e18], 0.01),
        ([None, math.nan], None),
    ],
)
def test_totals_are_exact_sums_of_rounded_amounts(spark, amounts, expected):
    assert apply_column_function(spark, total, amounts, "double") == [expected]
