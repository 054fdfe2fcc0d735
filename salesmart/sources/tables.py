"""Schemas and readers for the shop's raw tables, stored as ``<name>.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

_ORDER_FIELDS = (
    "order_id string, order_date string, ship_date string, ship_mode string, customer_id string, "
    "product_id string, quantity bigint, price double, discount double, profit double"
)
_CHANGE_FIELDS = "change_id bigint, changed_at timestamp"

ORDER_SCHEMA = f"row_id bigint, {_ORDER_FIELDS}"
CUSTOMER_SCHEMA = (
    "customer_id string, customer_name string, email string, phone string, "
    "country string, city string, segment string, address string"
)
PRODUCT_SCHEMA = "product_id string, category string, sub_category string, product_name string, list_price double"

# Only row_id, entered_at, change_id, changed_at and file_name are guaranteed non-null. Rows with the same row_id
# or change_id are exact duplicates. Business keys may be null, duplicated or unmatched.
SCHEMAS = {
    "raw_orders": f"{ORDER_SCHEMA}, entered_at timestamp",
    "raw_customers": CUSTOMER_SCHEMA,
    "raw_products": PRODUCT_SCHEMA,
    "order_corrections": f"{_CHANGE_FIELDS}, is_cancelled boolean, {_ORDER_FIELDS}",
    "customer_updates": f"{_CHANGE_FIELDS}, {CUSTOMER_SCHEMA}",
    "order_files": "file_name string, file_text string",
    "product_files": "file_name string, file_text string",
    "customer_workbooks": "file_name string, file_bytes binary",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream the files added to a raw table, which must be a folder. ``options`` are passed to Spark's file source."""
    return spark.readStream.load(
        f"{data_dir}/{name}.parquet", "parquet", SCHEMAS[name], **options
    )
