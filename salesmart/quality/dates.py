"""Checks for unparseable or implausible order dates, which would give an order a null or incorrect year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
    year,
)

from salesmart.functions import parse_day_first, utc_date
from salesmart.sources import read_table

# Allowed range of days from order date to entry date. East of UTC, the UTC entry date can be one day earlier.
PLAUSIBLE_DELAY_DAYS = (-1, 730)

# Fallback formats, most likely first, each with the regex pattern and replacement that convert it to day-first.
_FALLBACK_DATE_FORMATS = {
    "stripped": (r"^ *(\d+/\d+/\d{4})(?: [\d: ]*)?\z", "$1"),
    "year_first": (r"^ *(\d{4})-(\d+)-(\d+) *\z", "$3/$2/$1"),
    "short_year": (r"^ *(\d+/\d+)/(\d\d) *\z", "$1/20$2"),
    "month_first": (r"^ *(\d+)/(\d+)/(\d{4}) *\z", "$2/$1/$3"),
}


def profile_date_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct string in the given columns with its row count and parsed date (null if unparseable)."""
    parsed_date = parse_day_first("date_text")
    return (
        df.unpivot([], list(columns), "column_name", "date_text")
        .groupBy("column_name", "date_text")
        .agg(
            parsed_date.alias("parsed_date"),
            year(parsed_date).alias("year"),
            count("*").alias("n_rows"),
        )
    )


def suggest_order_dates(raw_orders: DataFrame) -> DataFrame:
    """Suggest a ``repaired_date`` for each distinct line whose order date is unparseable or implausible.

    Plausibility is checked against ``entered_at``. ``method`` names the first fallback format that yields a
    plausible date. If none does, it is ``entry_date``, since most lines are entered on their order date.
    """
    invalid_df = raw_orders.filter(
        ~coalesce(_is_plausible(parse_day_first("order_date")), lit(False))
    )
    lines = invalid_df.select(
        "row_id", "order_id", "order_date", "entered_at"
    ).distinct()

    def build_candidate(date: Column, method: str) -> Column:
        return when(
            _is_plausible(date),
            struct(date.alias("repaired_date"), lit(method).alias("method")),
        )

    candidates = [
        build_candidate(
            parse_day_first(regexp_replace("order_date", pattern, replacement)), method
        )
        for method, (pattern, replacement) in _FALLBACK_DATE_FORMATS.items()
    ]
    best_candidate = coalesce(
        *candidates, build_candidate(utc_date("entered_at"), "entry_date")
    )
    return lines.select(
        "row_id",
        "order_id",
        col("order_date").alias("date_text"),
        inline(array(best_candidate)),
    )


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct order and ship date string, to expose failures before they produce a null year."""
    return profile_date_strings(
        read_table(spark, data_dir, "raw_orders"), ["order_date", "ship_date"]
    )


def repair_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a date for each line whose order date is unparseable, in the future or years before its entry date."""
    return suggest_order_dates(read_table(spark, data_dir, "raw_orders"))


def _is_plausible(date: Column) -> Column:
    return datediff(utc_date("entered_at"), date).between(*PLAUSIBLE_DELAY_DAYS)
