"""Customer and product dimensions, with one complete row per id."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions import clean_name, normalize_phone, valid_email
from salesmart.operators.headers import lowercase_column_names
from salesmart.operators.records import drop_incomplete, first_per_key
from salesmart.sources import read_table
from salesmart.storage import Warehouse

CUSTOMER_DIMENSION = "refined_customers"
PRODUCT_DIMENSION = "refined_products"

REQUIRED_CUSTOMER_COLUMNS = ("customer_id", "customer_name")
REQUIRED_PRODUCT_COLUMNS = ("product_id", "category", "sub_category")


def deduplicate_raw_customers(raw_customers: DataFrame) -> DataFrame:
    """Return the first complete row for each customer, without cleaning it.

    Incomplete rows are dropped before deduplication so that they cannot be chosen over a complete row.
    """
    complete_df = drop_incomplete(
        lowercase_column_names(raw_customers), REQUIRED_CUSTOMER_COLUMNS
    )
    return first_per_key(complete_df, ["customer_id"])


def clean_contacts(customers: DataFrame) -> DataFrame:
    """Replace ``customer_name``, ``email`` and ``phone`` with their cleaned values."""
    return customers.withColumns(
        {
            "customer_name": clean_name("customer_name"),
            "email": valid_email("email"),
            "phone": normalize_phone("phone"),
        }
    )


def customer_dimension(raw_customers: DataFrame) -> DataFrame:
    """Return one cleaned row, with all raw columns, for each customer id that has a name."""
    return clean_contacts(deduplicate_raw_customers(raw_customers))


def product_dimension(raw_products: DataFrame) -> DataFrame:
    """Return one unchanged row for each product id that has a category and a sub-category."""
    complete_df = drop_incomplete(
        lowercase_column_names(raw_products), REQUIRED_PRODUCT_COLUMNS
    )
    return first_per_key(complete_df, ["product_id"])


def refine_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the customer dimension, and return the stored table."""
    customers = customer_dimension(read_table(spark, data_dir, "raw_customers"))
    return Warehouse.scratch(spark).replace(CUSTOMER_DIMENSION, customers)


def refine_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the product dimension, and return the stored table."""
    products = product_dimension(read_table(spark, data_dir, "raw_products"))
    return Warehouse.scratch(spark).replace(PRODUCT_DIMENSION, products)
