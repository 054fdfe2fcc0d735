"""Cleaned views over a data directory, used as the input to reports."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from salesmart.functions import exact_sum
from salesmart.functions.columns import ColumnOrName
from salesmart.operators.lookup import KeyFrequencies, lookup_join
from salesmart.plans.dimensions import customer_dimension, product_dimension
from salesmart.plans.orders import (
    deduplicate_lines,
    select_first_order_lines,
    cast_order_columns,
)
from salesmart.sources import read_table

_PRODUCT_ATTRIBUTES = {"category", "sub_category", "product_name", "list_price"}


class Shop:
    """Lazy views over one shop's raw tables. Nothing is persisted, and only the requested dimensions are joined.

    For example, ``Shop(spark, data_dir).orders("category")`` returns one row per order with its product's category.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, table_name: str) -> DataFrame:
        """Read a raw table without transforming it."""
        return read_table(self.spark, self.data_dir, table_name)

    @cached_property
    def raw_orders(self) -> DataFrame:
        """The raw order lines."""
        return self.raw("raw_orders")

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return customer_dimension(self.raw("raw_customers"))

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        return product_dimension(self.raw("raw_products"))

    def orders(self, *attributes: str) -> DataFrame:
        """Return each order's first line with its parsed date, year, exact profit and the given attributes."""
        return self.with_attributes(
            cast_order_columns(select_first_order_lines(self.raw_orders)), *attributes
        )

    def lines(self, *attributes: str) -> DataFrame:
        """Like :meth:`orders`, but return every distinct line of each order."""
        return self.with_attributes(
            cast_order_columns(deduplicate_lines(self.raw_orders)), *attributes
        )

    def product_totals(
        self, period: ColumnOrName, attributes: Sequence[str]
    ) -> DataFrame:
        """Return ``n_orders`` and exact ``profit`` per product and period, with the given product attributes.

        Attributes are joined after aggregation to avoid skew: even a best seller then has only one row per period.
        """
        per_product = self.orders().groupBy(period, "product_id")
        totals = per_product.agg(
            count("*").alias("n_orders"), exact_sum("profit").alias("profit")
        )
        return totals.join(
            self.products.select("product_id", *attributes), "product_id", "left"
        )

    def with_attributes(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Join the given product and customer attributes to a DataFrame derived from the raw orders."""
        product_columns = [name for name in attributes if name in _PRODUCT_ATTRIBUTES]
        customer_columns = [
            name for name in attributes if name not in _PRODUCT_ATTRIBUTES
        ]
        if product_columns:
            df = lookup_join(
                df,
                self.products.select("product_id", *product_columns),
                "product_id",
                self._key_usage,
            )
        if customer_columns:
            df = lookup_join(
                df,
                self.customers.select("customer_id", *customer_columns),
                "customer_id",
                self._key_usage,
            )
        return df

    @cached_property
    def _key_usage(self) -> KeyFrequencies:
        return KeyFrequencies(self.raw_orders, "product_id", "customer_id")
