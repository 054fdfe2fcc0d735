"""Referential integrity checks on the customer and product ids in orders, with suggested corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, lower, trim, when

from salesmart.functions import total
from salesmart.operators.records import is_complete
from salesmart.plans.dimensions import (
    REQUIRED_CUSTOMER_COLUMNS,
    REQUIRED_PRODUCT_COLUMNS,
)
from salesmart.plans.shop import Shop

_KEY_COLUMNS = ["dimension", "record_key"]


def get_dimension_keys(raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return each raw ``dimension`` and ``record_key``, flagging whether any of its rows is ``complete``."""
    customers = raw_customers.select(
        lit("customer"),
        "customer_id",
        is_complete(raw_customers, REQUIRED_CUSTOMER_COLUMNS),
    )
    products = raw_products.select(
        lit("product"),
        "product_id",
        is_complete(raw_products, REQUIRED_PRODUCT_COLUMNS),
    )
    return (
        customers.union(products)
        .toDF(*_KEY_COLUMNS, "complete")
        .groupBy(_KEY_COLUMNS)
        .agg(bool_or("complete").alias("complete"))
    )


def find_unmatched_keys(orders: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Return the order count and profit of each id that has no complete row in :func:`get_dimension_keys`.

    ``reason`` is ``null_key``, ``incomplete`` (every row for the id lacks a required value) or ``unknown``.
    """
    order_keys = (
        orders.withColumnsRenamed({"customer_id": "customer", "product_id": "product"})
        .unpivot("profit", ["customer", "product"], *_KEY_COLUMNS)
        .groupBy(_KEY_COLUMNS)
        .agg(count("*").alias("n_orders"), total("profit").alias("total_profit"))
    )
    reason = (
        when(col("record_key").isNull(), "null_key")
        .when(col("complete").isNull(), "unknown")
        .when(~col("complete"), "incomplete")
    )
    classified = order_keys.join(dimension_keys, _KEY_COLUMNS, "left").select(
        *_KEY_COLUMNS, reason.alias("reason"), "n_orders", "total_profit"
    )
    return classified.dropna(subset=["reason"])


def suggest_keys(unmatched_keys: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Match unknown ids from :func:`find_unmatched_keys` to known ids, ignoring case and surrounding spaces.

    Ids are case-sensitive, so ``suggested_key`` is null if ``n_candidates`` is greater than one.
    """
    normalized_key = lower(trim("record_key")).alias("folded")
    candidates = (
        dimension_keys.filter("complete")
        .groupBy("dimension", normalized_key)
        .agg(
            when(count("*") == 1, F.min("record_key")).alias("suggested_key"),
            count("*").alias("n_candidates"),
        )
    )
    unknown_keys = unmatched_keys.filter(col("reason") == "unknown").select(
        "*", normalized_key
    )
    matched = unknown_keys.join(candidates, ["dimension", "folded"])
    return matched.select(
        *_KEY_COLUMNS, "suggested_key", "n_candidates", "n_orders", "total_profit"
    )


def unmatched_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer and product ids in orders with no dimension match, with the reason and affected profit."""
    shop = Shop(spark, data_dir)
    return find_unmatched_keys(
        shop.orders(),
        get_dimension_keys(shop.raw("raw_customers"), shop.raw("raw_products")),
    )


def repair_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for ids in orders with extra spaces or the wrong case, with the recoverable profit."""
    shop = Shop(spark, data_dir)
    dimension_keys = get_dimension_keys(
        shop.raw("raw_customers"), shop.raw("raw_products")
    )
    return suggest_keys(
        find_unmatched_keys(shop.orders(), dimension_keys), dimension_keys
    )
