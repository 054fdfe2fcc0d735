"""The order fact table, partitioned by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesmart.plans.dimensions import CUSTOMER_DIMENSION, PRODUCT_DIMENSION
from salesmart.plans.orders import build_line_fact, build_order_fact
from salesmart.plans.shop import Shop
from salesmart.session import run_concurrently
from salesmart.storage import Warehouse

ORDER_FACT = "detailed_orders"
LINE_FACT = "detailed_order_lines"


def read_dimensions(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the customer and product dimensions from the warehouse."""
    return warehouse.table(CUSTOMER_DIMENSION), warehouse.table(PRODUCT_DIMENSION)


def create_warehouse_with_dimensions(shop: Shop) -> Warehouse:
    """Create a scratch warehouse containing the shop's customer and product dimensions."""
    warehouse = Warehouse.scratch(shop.spark)
    run_concurrently(
        shop.spark,
        lambda: warehouse.replace(CUSTOMER_DIMENSION, shop.customers),
        lambda: warehouse.replace(PRODUCT_DIMENSION, shop.products),
    )
    return warehouse


def build_scratch_warehouse(shop: Shop) -> Warehouse:
    """Create a scratch warehouse containing the shop's dimensions and the order fact built from them."""
    warehouse = create_warehouse_with_dimensions(shop)
    fact = build_order_fact(shop.raw_orders, *read_dimensions(warehouse))
    warehouse.replace(ORDER_FACT, fact, partition_by=["year"])
    return warehouse


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order fact: one row per order, with rounded profit and customer and product attributes."""
    return build_scratch_warehouse(Shop(spark, data_dir)).table(ORDER_FACT)


def fact_year_slice(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Write the order fact and read back a single year, using partition pruning to skip the others."""
    return order_fact(spark, data_dir).filter(col("year") == year)


def order_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table at line grain, which keeps every line of multi-product orders."""
    shop = Shop(spark, data_dir)
    lines = build_line_fact(shop.raw_orders, shop.customers, shop.products)
    return Warehouse.scratch(spark).replace(LINE_FACT, lines, partition_by=["year"])
