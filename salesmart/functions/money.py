"""Expressions for monetary amounts, which are rounded to cents per row and then summed as decimals.

Totals are therefore exact and independent of partitioning.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when
from pyspark.sql.types import DecimalType

from salesmart.functions.columns import ColumnOrName, as_column

MONEY = DecimalType(38, 2)


def finite(number: ColumnOrName) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return when(F.abs(number) < math.inf, as_column(number))


def to_money(amount: ColumnOrName) -> Column:
    """Cast the amount to a decimal, rounding its decimal form to cents, half away from zero: 1.005 becomes 1.01.

    NaN and infinite values become null. A value with more than 36 integer digits overflows, and fails the job
    rather than being silently dropped from totals.
    """
    amount = as_column(amount)
    error_message = concat(
        lit("The amount "),
        amount.cast("string"),
        lit(" is too large to be held exactly"),
    )
    is_finite = F.abs(amount.try_cast("double")) < math.inf
    return coalesce(amount.try_cast(MONEY), when(is_finite, raise_error(error_message)))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Return :func:`to_money` as a double, the type used for amounts in tables and reports."""
    return to_money(amount).cast("double")


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum the rounded amounts as a decimal that can be re-aggregated exactly. Return null if there are none."""
    return F.sum(to_money(amount))


def total(amount: ColumnOrName) -> Column:
    """Sum the amounts with :func:`exact_sum` and cast the result to a double."""
    return exact_sum(amount).cast("double")


def total_or_zero(amount: ColumnOrName) -> Column:
    """Sum the amounts with :func:`total`, returning zero if there are none."""
    return coalesce(total(amount), lit(0.0))
