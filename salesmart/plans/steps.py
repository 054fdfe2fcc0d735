"""Individual refresh steps as standalone jobs, for inspecting each step's output on real data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from salesmart.functions import parse_day_first, round_to_cents
from salesmart.operators.headers import lowercase_column_names
from salesmart.operators.records import drop_incomplete
from salesmart.plans.dimensions import REQUIRED_PRODUCT_COLUMNS
from salesmart.plans.landing import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED
from salesmart.plans.orders import build_order_fact, select_first_order_lines
from salesmart.plans.shop import Shop
from salesmart.reports.export import export_report
from salesmart.reports.profit import BY_YEAR_CATEGORY
from salesmart.sources import read_csv, read_json, read_table, read_workbooks
from salesmart.storage import Warehouse
from salesmart.storage.scratch import new_scratch_path


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the JSON order files, with inferred types and normalized headers."""
    return read_json(spark, ORDER_FEED.unpack(spark, data_dir))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the CSV product files, with inferred types and normalized headers."""
    return read_csv(spark, PRODUCT_FEED.unpack(spark, data_dir))


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the customer workbooks, with inferred types and normalized headers."""
    return read_workbooks(spark, CUSTOMER_FEED.unpack(spark, data_dir))


def lowercase_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product files with the lowercase column names that downstream steps expect."""
    return lowercase_column_names(scan_csv(spark, data_dir))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw products to a catalog table and query it by name with SQL."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(PRODUCT_FEED.table, read_table(spark, data_dir, "raw_products"))
    return spark.sql(f"SELECT * FROM {warehouse.sql_name(PRODUCT_FEED.table)}")


def sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw customers unchanged to a named table."""
    return Warehouse.scratch(spark).replace(
        CUSTOMER_FEED.table, read_table(spark, data_dir, "raw_customers")
    )


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw order lines to a table partitioned by order year."""
    lines = read_table(spark, data_dir, "raw_orders").withColumn(
        "year", year(parse_day_first("order_date"))
    )
    return Warehouse.scratch(spark).replace(
        ORDER_FEED.table, lines, partition_by=["year"]
    )


def sink_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report of profit by year and category to CSV and read it back."""
    orders = Shop(spark, data_dir).orders("category")
    return export_report(
        orders, new_scratch_path(spark, "reports"), BY_YEAR_CATEGORY
    ).drop("position")


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw product rows that have an id, a category and a sub-category."""
    return drop_incomplete(
        read_table(spark, data_dir, "raw_products"), REQUIRED_PRODUCT_COLUMNS
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw lines by order id, keeping the first line of each order."""
    return select_first_order_lines(read_table(spark, data_dir, "raw_orders"))


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's order date as both the original string and a parsed date."""
    lines = read_table(spark, data_dir, "raw_orders")
    return lines.select(
        "row_id", "order_date", parse_day_first("order_date").alias("parsed_date")
    )


def order_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition year for each raw line."""
    return parse_order_date(spark, data_dir).select(
        "row_id", year("parsed_date").alias("year")
    )


def round_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's profit before and after rounding to cents."""
    lines = read_table(spark, data_dir, "raw_orders")
    return lines.select(
        "row_id", "profit", round_to_cents("profit").alias("rounded_profit")
    )


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's name and country, or nulls if the customer is unmatched."""
    orders = Shop(spark, data_dir).orders("customer_name", "country")
    return orders.select("order_id", "customer_id", "customer_name", "country")


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its product's category and sub-category, or nulls if the product is unmatched."""
    orders = Shop(spark, data_dir).orders("category", "sub_category")
    return orders.select("order_id", "product_id", "category", "sub_category")


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fourteen order fact columns directly from the raw tables, without writing a table."""
    shop = Shop(spark, data_dir)
    return build_order_fact(shop.raw_orders, shop.customers, shop.products)
