"""Read the order and customer change logs. Each change record contains the full new version of the row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from salesmart.operators.records import drop_incomplete, first_per_key
from salesmart.plans.dimensions import REQUIRED_CUSTOMER_COLUMNS, clean_contacts


def change_version() -> Column:
    """Return the sort key for a record's changes: timestamp, then change id. Arrival order is ignored."""
    return struct("changed_at", "change_id")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each order, defaulting a null ``is_cancelled`` to false."""
    latest = first_per_key(
        drop_incomplete(corrections, ["order_id"]),
        ["order_id"],
        [change_version().desc()],
    )
    return latest.fillna({"is_cancelled": False})


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the customer updates that have an id and a name."""
    return drop_incomplete(updates, REQUIRED_CUSTOMER_COLUMNS)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each customer, cleaned with the same rules as the dimension."""
    return clean_contacts(
        first_per_key(
            filter_valid_updates(updates), ["customer_id"], [change_version().desc()]
        )
    )
