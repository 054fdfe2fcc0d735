"""Transformations from raw order lines to enriched orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from salesmart.functions import parse_day_first, to_money
from salesmart.operators.lookup import KeyFrequencies, lookup_join, lookup_join_distinct
from salesmart.operators.records import drop_incomplete, first_per_key
from salesmart.operators.sizing import fits_broadcast
from salesmart.storage.scratch import materialize

_ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "quantity",
    "price",
    "discount",
    "profit",
)
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "country")
PRODUCT_COLUMNS = ("product_id", "category", "sub_category")

FACT_COLUMNS = (*_ORDER_COLUMNS, *CUSTOMER_COLUMNS, "category", "sub_category", "year")
LINE_FACT_COLUMNS = (
    "row_id",
    *_ORDER_COLUMNS,
    *CUSTOMER_COLUMNS,
    *PRODUCT_COLUMNS,
    "year",
)


def select_first_order_lines(
    raw_orders: DataFrame, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the first line for each order id. The other lines are dropped, so their profit is excluded."""
    return first_per_key(
        drop_incomplete(raw_orders, ["order_id"]), ["order_id"], order_by
    )


def deduplicate_lines(raw_orders: DataFrame) -> DataFrame:
    """Drop lines without an order id and deduplicate the rest by ``row_id``."""
    return first_per_key(
        drop_incomplete(raw_orders, ["order_id"]), ["row_id"], ["row_id"]
    )


def cast_order_columns(lines: DataFrame) -> DataFrame:
    """Parse ``order_date``, derive ``year`` from it, and cast ``profit`` to an exact monetary amount."""
    parsed_df = lines.withColumns(
        {"order_date": parse_day_first("order_date"), "profit": to_money("profit")}
    )
    return parsed_df.withColumn("year", year("order_date"))


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Join customer and product attributes to the output of :func:`cast_order_columns`. Unmatched ids get nulls.

    ``source_df`` is the table that ``orders`` derives from, used to measure join key frequencies;
    see :func:`salesmart.operators.lookup.lookup_join`.
    """
    key_frequencies = KeyFrequencies(
        orders if source_df is None else source_df, "customer_id", "product_id"
    )
    return lookup_join(
        _join_product_attributes(orders, products, key_frequencies),
        customers.select(*CUSTOMER_COLUMNS),
        "customer_id",
        key_frequencies,
    )


def build_order_fact(
    raw_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    order_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Build the order fact by enriching the first line of each order."""
    return enrich_orders(
        cast_order_columns(select_first_order_lines(raw_orders, order_by)),
        customers,
        products,
        raw_orders,
    ).select(*FACT_COLUMNS)


def build_line_fact(
    raw_orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the fact table at line grain, which preserves the full profit of multi-product orders."""
    customer_lookup = customers.select(*CUSTOMER_COLUMNS)
    if fits_broadcast(customer_lookup) or fits_broadcast(raw_orders):
        return enrich_orders(
            cast_order_columns(deduplicate_lines(raw_orders)),
            customers,
            products,
            raw_orders,
        ).select(*LINE_FACT_COLUMNS)
    key_frequencies = KeyFrequencies(raw_orders, "customer_id", "product_id")
    lines = _join_product_attributes(
        cast_order_columns(drop_incomplete(raw_orders, ["order_id"])),
        products,
        key_frequencies,
    )
    return lookup_join_distinct(
        lines, customer_lookup, "customer_id", key_frequencies, "row_id"
    ).select(*LINE_FACT_COLUMNS)


def _join_product_attributes(
    orders: DataFrame, products: DataFrame, key_frequencies: KeyFrequencies
) -> DataFrame:
    """Join product attributes to orders. They are joined first as they add less shuffle data than customer names."""
    product_lookup = products.select(*PRODUCT_COLUMNS)
    if not fits_broadcast(product_lookup):
        # Spark assumes categories are as wide as product names. Materialize so the join is planned on actual size.
        product_lookup = materialize(product_lookup)
    return lookup_join(
        orders.withColumn("profit", col("profit").cast("double")),
        product_lookup,
        "product_id",
        key_frequencies,
    )
