"""The four standard profit reports.

Each report sums profit that is already rounded per order. Null keys form their own groups and losses are
included, so all four reconcile to the same grand total.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from salesmart.functions import MONEY, exact_sum
from salesmart.operators.records import union_with_source_label
from salesmart.plans.shop import Shop

_STACKED_COLUMNS = (
    "report",
    "year",
    "category",
    "customer_id",
    "customer_name",
    "total_profit",
)


@dataclass(frozen=True)
class ProfitReport:
    """Total profit at one grain. In ``order``, the total sorts descending and keys sort ascending, nulls first."""

    name: str
    keys: tuple[str, ...]
    order: tuple[str, ...]

    def of(self, orders: DataFrame) -> DataFrame:
        """Build the sorted report from ``orders``, which must contain the grouping keys and ``profit``."""
        return self.present(sum_profit_by(orders, *self.keys))

    def sql(self, table: str) -> str:
        """Return a SQL query that computes the unsorted report from a stored fact table."""
        group_keys = ", ".join(self.keys)
        total_expr = f"CAST(SUM(TRY_CAST(profit AS {MONEY.simpleString()})) AS DOUBLE)"
        return f"SELECT {group_keys}, {total_expr} AS total_profit FROM {table} GROUP BY {group_keys}"

    def present(self, totals_df: DataFrame) -> DataFrame:
        """Select the report's columns from pre-aggregated ``profit`` totals and apply its sort order."""
        sort_cols = [
            desc(name) if name == "total_profit" else asc(name) for name in self.order
        ]
        return totals_df.select(
            *self.keys, col("profit").cast("double").alias("total_profit")
        ).orderBy(*sort_cols)


BY_YEAR = ProfitReport("year", ("year",), ("year",))
BY_YEAR_CATEGORY = ProfitReport(
    "year_category", ("year", "category"), ("year", "total_profit", "category")
)
BY_CUSTOMER = ProfitReport(
    "customer", ("customer_id", "customer_name"), ("total_profit", "customer_id")
)
BY_CUSTOMER_YEAR = ProfitReport(
    "customer_year",
    ("customer_id", "customer_name", "year"),
    ("total_profit", "customer_id", "year"),
)
REPORTS = (BY_YEAR, BY_YEAR_CATEGORY, BY_CUSTOMER, BY_CUSTOMER_YEAR)


def sum_profit_by(orders: DataFrame, *group_keys: str) -> DataFrame:
    """Return the exact sum of ``profit`` per group, or null if all of a group's values are null."""
    return orders.groupBy(*group_keys).agg(exact_sum("profit").alias("profit"))


def sum_profit_by_customer(
    orders: DataFrame, customers: DataFrame, *extra_keys: str
) -> DataFrame:
    """Apply :func:`sum_profit_by` per customer. Names are joined after aggregation to avoid join skew."""
    totals_df = sum_profit_by(orders, "customer_id", *extra_keys)
    return totals_df.join(
        customers.select("customer_id", "customer_name"), "customer_id", "left"
    )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports into one DataFrame, labelled by the ``report`` column. Missing columns are filled with null."""
    union_df = union_with_source_label(reports, "report")
    return union_df.select(*_STACKED_COLUMNS, *union_df.drop(*_STACKED_COLUMNS).columns)


def profit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per order year. Orders without a valid date fall under a null year, which sorts first."""
    return BY_YEAR.of(Shop(spark, data_dir).orders())


def profit_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per year and product category, sorted by descending profit within each year."""
    return BY_YEAR_CATEGORY.of(
        Shop(spark, data_dir).product_totals("year", ["category"])
    )


def profit_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per customer, highest first. Distinct IDs with the same name are not merged."""
    shop = Shop(spark, data_dir)
    return BY_CUSTOMER.present(sum_profit_by_customer(shop.orders(), shop.customers))


def profit_by_customer_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per customer and year, sorted globally by descending profit."""
    shop = Shop(spark, data_dir)
    return BY_CUSTOMER_YEAR.present(
        sum_profit_by_customer(shop.orders(), shop.customers, "year")
    )
