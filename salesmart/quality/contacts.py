"""Reports on how the cleaning rules affect names, email addresses and phone numbers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from salesmart.functions import clean_name, normalize_phone, valid_email
from salesmart.plans.dimensions import deduplicate_raw_customers, clean_contacts
from salesmart.sources import read_table

_RAW_COLUMN_NAMES = {
    "customer_name": "raw_name",
    "email": "raw_email",
    "phone": "raw_phone",
}


def compare_raw_and_cleaned_contacts(raw_customers: DataFrame) -> DataFrame:
    """Return the customer dimension with ``raw_name``, ``raw_email`` and ``raw_phone`` alongside the cleaned values."""
    raw_columns = {raw_name: col(name) for name, raw_name in _RAW_COLUMN_NAMES.items()}
    return clean_contacts(
        deduplicate_raw_customers(raw_customers).withColumns(raw_columns)
    )


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer row's name before and after cleaning."""
    return _compare_raw_and_cleaned_column(spark, data_dir, "customer_name", clean_name)


def validate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer row's email address before and after validation. Malformed addresses become null."""
    return _compare_raw_and_cleaned_column(spark, data_dir, "email", valid_email)


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer row's phone before and after normalizing to ``ddd-ddd-dddd`` plus any extension."""
    return _compare_raw_and_cleaned_column(spark, data_dir, "phone", normalize_phone)


def contact_quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count names changed by cleaning and missing or rejected contact details, per country."""
    customers = compare_raw_and_cleaned_contacts(
        read_table(spark, data_dir, "raw_customers")
    )
    email_is_null = col("email").isNull()
    phone_is_null = col("phone").isNull()
    return customers.groupBy("country").agg(
        count("*").alias("n_customers"),
        count_if(col("customer_name") != col("raw_name")).alias("names_changed"),
        count_if(col("customer_name") == "").alias("names_empty"),
        count_if(col("raw_email").isNull()).alias("emails_missing"),
        count_if(col("raw_email").isNotNull() & email_is_null).alias("emails_rejected"),
        count_if(col("raw_phone").isNull()).alias("phones_missing"),
        count_if(col("raw_phone").isNotNull() & phone_is_null).alias("phones_rejected"),
        count_if(email_is_null & phone_is_null).alias("n_unreachable"),
    )


def _compare_raw_and_cleaned_column(
    spark: SparkSession, data_dir: str, column: str, clean: Callable[[str], Column]
) -> DataFrame:
    customers = read_table(spark, data_dir, "raw_customers")
    return customers.select(
        "customer_id",
        col(column).alias(_RAW_COLUMN_NAMES[column]),
        clean(column).alias(column),
    )
