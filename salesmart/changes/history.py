"""SCD Type 2 customer history, and profit by the customer's country as of order entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct

from salesmart.changes.log import filter_valid_updates
from salesmart.functions import clean_name, total
from salesmart.operators.lookup import KeyFrequencySource, lookup_join
from salesmart.operators.ordered import (
    assign_range_slices,
    with_next_non_null,
    with_previous_non_null,
)
from salesmart.operators.records import first_per_key
from salesmart.plans.shop import Shop
from salesmart.storage import Warehouse
from salesmart.storage.scratch import materialize

CUSTOMER_HISTORY = "customer_history"
TRACKED_COLUMNS = ("customer_name", "country", "segment")


def build_scd2_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per interval in which a customer's name, country and segment were unchanged.

    The dimension row is the initial version, with a null (unbounded) ``valid_from``. ``valid_to`` is exclusive.
    """
    keys, order_by = ["customer_id"], ["valid_from"]
    new_versions = first_per_key(
        filter_valid_updates(updates),
        ["customer_id", "changed_at"],
        [desc("change_id")],
    )
    new_versions = new_versions.withColumns(
        {"customer_name": clean_name("customer_name"), "valid_from": col("changed_at")}
    )
    versions = new_versions.unionByName(customers, allowMissingColumns=True)
    sliced = assign_range_slices(
        versions.select(*keys, *order_by, struct(*TRACKED_COLUMNS).alias("state")),
        keys,
        order_by,
    )

    with_previous_state = with_previous_non_null(
        sliced, keys, order_by, "state", "state_before"
    )
    changes = with_previous_state.filter(~col("state").eqNullSafe(col("state_before")))
    intervals = with_next_non_null(changes, keys, order_by, "valid_from", "valid_to")
    return intervals.select(
        *keys,
        *order_by,
        "valid_to",
        "state.*",
        col("valid_to").isNull().alias("is_current")
    )


def with_point_in_time_country(
    orders: DataFrame,
    customers: DataFrame,
    updates: DataFrame,
    key_frequency_source: KeyFrequencySource = None,
) -> DataFrame:
    """Add the customer's ``country`` as of ``entered_at`` to each order.

    Most customers have no updates and only need a lookup join. For the rest, orders and updates are unioned into
    one timeline and the country is forward-filled. This avoids joining each order to every version of its
    customer, regardless of how many orders and versions there are.
    """
    # The struct is never null, so an update to a null country is forward-filled like any other.
    country_struct = struct("country").alias("home")
    country_updates = filter_valid_updates(updates).select(
        "customer_id",
        country_struct,
        col("changed_at").alias("entered_at"),
        col("change_id").alias("row_id"),
    )
    updated_ids = country_updates.select(
        "customer_id", lit(True).alias("has_moved")
    ).distinct()
    initial_countries = materialize(
        customers.select("customer_id", "country").join(
            updated_ids, "customer_id", "full"
        )
    )
    enriched = lookup_join(
        orders, initial_countries, "customer_id", key_frequency_source
    )
    events = enriched.filter("has_moved").unionByName(
        country_updates, allowMissingColumns=True
    )

    keys = ["customer_id"]
    order_by = ["entered_at", "is_order", "row_id"]
    timeline = assign_range_slices(
        events.withColumn("is_order", col("home").isNull()), keys, order_by
    )
    forward_filled = with_previous_non_null(
        timeline, keys, order_by, "home", "then"
    ).filter("is_order")
    without_updates = enriched.filter(col("has_moved").isNull()).select(
        *orders.columns, "country"
    )
    return without_updates.union(
        forward_filled.select(
            *orders.columns, coalesce("then", country_struct)["country"]
        )
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of every customer's name, country and segment."""
    shop = Shop(spark, data_dir)
    history = build_scd2_history(shop.customers, shop.raw("customer_updates"))
    return Warehouse.scratch(spark).replace(CUSTOMER_HISTORY, history)


def profit_by_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and profit by year and the customer's country as of order entry."""
    shop = Shop(spark, data_dir)
    orders = shop.orders().select(
        "row_id", "customer_id", "entered_at", "year", "profit"
    )
    enriched = with_point_in_time_country(
        orders, shop.customers, shop.raw("customer_updates"), shop.raw_orders
    )
    return enriched.groupBy("year", "country").agg(
        count("*").alias("n_orders"), total("profit").alias("total_profit")
    )
