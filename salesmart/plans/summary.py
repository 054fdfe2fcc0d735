"""The aggregate table of profit by year, category, sub-category and customer."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions import total
from salesmart.plans.fact import ORDER_FACT, build_scratch_warehouse
from salesmart.plans.shop import Shop
from salesmart.storage import Warehouse

PROFIT_SUMMARY = "aggr_profit_analysis"
SUMMARY_KEYS = ("year", "category", "sub_category", "customer_id", "customer_name")


def summarize_profit(fact: DataFrame) -> DataFrame:
    """Sum profit by ``SUMMARY_KEYS``, including groups with null keys and rows with negative profit."""
    return fact.groupBy(*SUMMARY_KEYS).agg(total("profit").alias("total_profit"))


def write_profit_summary(warehouse: Warehouse) -> DataFrame:
    """Rebuild the aggregate from the fact table. Its schema must not change, as downstream consumers depend on it."""
    summary = summarize_profit(warehouse.table(ORDER_FACT))
    stored_summary = warehouse.replace(
        PROFIT_SUMMARY, summary, partition_by=["year"], keep_schema=True
    )
    return stored_summary.select(summary.columns)


def rebuild_summary_years(warehouse: Warehouse, years: Collection[int | None]) -> None:
    """Recompute the given year partitions of the aggregate after the fact table changes. No other year is read."""
    warehouse.replace_years(
        PROFIT_SUMMARY, summarize_profit(warehouse.table(ORDER_FACT)), years
    )


def profit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order fact and its profit aggregate, and return the aggregate."""
    return write_profit_summary(build_scratch_warehouse(Shop(spark, data_dir)))
