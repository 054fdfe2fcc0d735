"""Parse and convert dates from the order system."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    raise_error,
    substring_index,
    unix_seconds,
    when,
)

from salesmart.functions.columns import ColumnOrName, as_column

# The day-first date format, and the regex that inputs must match exactly. Year zero is invalid.
DAY_FIRST_FORMAT = "d/M/yyyy"
DAY_FIRST_REGEX = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"

SECONDS_PER_DAY = 86_400


def parse_day_first(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a ``d/M/yyyy`` string as a date. Invalid input returns null, or fails the job if ``strict``."""
    text = as_column(text)
    day = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    # Casting is twice as fast as a date formatter, and the input it accepts doesn't depend on session config.
    parsed_date = when(
        text.rlike(DAY_FIRST_REGEX), concat_ws("-", year, month, day).try_cast("date")
    )
    if not strict:
        return parsed_date
    parse_error = raise_error(concat(lit(f"Not a {DAY_FIRST_FORMAT} date: "), text))
    return coalesce(parsed_date, when(text.isNotNull(), parse_error))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
