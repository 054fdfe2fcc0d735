"""Upsert customer updates into the dimension and backfill orders with late-arriving customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from salesmart.changes.log import get_latest_updates
from salesmart.changes.orders import replace_orders
from salesmart.operators.lookup import lookup_join
from salesmart.plans.dimensions import CUSTOMER_DIMENSION
from salesmart.plans.fact import ORDER_FACT, build_scratch_warehouse
from salesmart.plans.orders import CUSTOMER_COLUMNS
from salesmart.plans.shop import Shop
from salesmart.storage import Warehouse
from salesmart.storage.scratch import materialize


def apply_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert each customer's latest update into the stored dimension.

    Return the ids of the changed rows, with an ``outcome`` of ``inserted`` or ``updated``.
    """
    existing = warehouse.table(CUSTOMER_DIMENSION).drop(
        *warehouse.partition_columns(CUSTOMER_DIMENSION)
    )
    new_row = struct(*existing.columns)
    outcome = when(col("before").isNull(), "inserted").when(
        col("before") != new_row, "updated"
    )
    joined = get_latest_updates(updates).join(
        existing.select("customer_id", new_row.alias("before")), "customer_id", "left"
    )
    changed = materialize(
        joined.select(*existing.columns, outcome.alias("outcome"))
    ).dropna(subset=["outcome"])
    merged = existing.join(changed, "customer_id", "left_anti").unionByName(
        changed.drop("outcome")
    )
    warehouse.replace(CUSTOMER_DIMENSION, merged.select(existing.columns))
    return changed.select("customer_id", "outcome")


def backfill_late_arriving_customers(
    warehouse: Warehouse, updates: DataFrame
) -> DataFrame:
    """Backfill the customer name and country on unmatched orders from each customer's latest update.

    Return the ids of the backfilled orders. Orders that already matched a customer are left unchanged.
    """
    # Names in the dimension can be empty but never null, so a null name identifies an unmatched order.
    unmatched = warehouse.table(ORDER_FACT).filter(
        col("customer_name").isNull() & col("customer_id").isNotNull()
    )
    latest_updates = get_latest_updates(updates).select(*CUSTOMER_COLUMNS)
    enriched = lookup_join(
        unmatched.drop("customer_name", "country"), latest_updates, "customer_id"
    )
    backfilled = materialize(enriched.dropna(subset=["customer_name"]))
    replace_orders(warehouse, ORDER_FACT, backfilled.select("order_id"), backfilled)
    return backfilled.select("order_id")


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer dimension, apply the updates, and return it with the outcome for each customer."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(CUSTOMER_DIMENSION, shop.customers)
    outcomes = apply_updates(warehouse, shop.raw("customer_updates"))
    return (
        warehouse.table(CUSTOMER_DIMENSION)
        .join(outcomes, "customer_id", "left")
        .fillna({"outcome": "unchanged"})
    )


def repair_late_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order fact table, backfill late-arriving customers, and return the backfilled orders."""
    shop = Shop(spark, data_dir)
    warehouse = build_scratch_warehouse(shop)
    order_ids = backfill_late_arriving_customers(
        warehouse, shop.raw("customer_updates")
    )
    backfilled = warehouse.table(ORDER_FACT).join(order_ids, "order_id", "left_semi")
    return backfilled.select("order_id", *CUSTOMER_COLUMNS, "year", "profit")
