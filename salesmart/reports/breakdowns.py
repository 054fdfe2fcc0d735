"""Profit broken down by product hierarchy, market, month and discount."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    lit,
    trunc,
    try_divide,
    when,
    year,
)

from salesmart.functions import exact_sum, to_money, total
from salesmart.plans.shop import Shop

MISSING_LABEL = "NaN"


def with_subtotals(orders: DataFrame, *keys: str) -> DataFrame:
    """Roll up order counts and profit over ``keys``, with subtotals at each level and a grand total.

    ``depth`` is the number of keys a row is grouped by, which distinguishes a subtotal from a group with a null key.
    """
    depth = (len(keys) - bit_count(grouping_id())).alias("depth")
    # A zero-count placeholder row guarantees a grand total even when there are no orders.
    placeholder = orders.sparkSession.range(0, 1, numPartitions=1).toDF("n_orders")
    # Pre-aggregate before the rollup to avoid replicating every order once per level.
    return (
        _aggregate_orders_and_profit(orders, *keys)
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            depth,
            F.sum("n_orders").alias("n_orders"),
            total("profit").alias("total_profit"),
        )
        .filter((col("n_orders") > 0) | (col("depth") == 0))
        .select("depth", *keys, "n_orders", "total_profit")
    )


def compare_null_policies(orders: DataFrame) -> DataFrame:
    """Compare order counts and profit under two policies for a null customer name, category or sub-category.

    The ``label`` policy keeps these orders under the string ``NaN``; the ``remove`` policy drops them.
    """
    flagged = orders.withColumn("unnamed", col("customer_name").isNull())
    totals = _aggregate_orders_and_profit(
        flagged, "year", "category", "sub_category", "unnamed"
    )
    has_nulls = col("unnamed") | col("category").isNull() | col("sub_category").isNull()
    policies = when(has_nulls, lit(["label"])).otherwise(lit(["label", "remove"]))
    return (
        totals.withColumn("policy", explode(policies))
        .fillna(MISSING_LABEL, ["category", "sub_category"])
        .groupBy("policy", "year", "category", "sub_category")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.sum(when(col("unnamed"), col("n_orders")).otherwise(0)).alias(
                "n_unnamed"
            ),
            total("profit").alias("total_profit"),
        )
    )


def compute_market_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, losses and profit by year and the ``country`` and ``segment`` from ``customers``."""
    # Pre-aggregate to one row per year and customer to avoid a distinct count and join key skew.
    customer_totals = orders.groupBy("year", "customer_id").agg(
        count("*").alias("n_orders"),
        count_if(col("profit") < 0).alias("n_losses"),
        exact_sum("profit").alias("profit"),
    )
    return (
        customer_totals.join(
            customers.select("customer_id", "country", "segment"), "customer_id", "left"
        )
        .groupBy("year", "country", "segment")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            count("customer_id").alias("n_customers"),
            F.sum("n_losses").alias("n_losses"),
            total("profit").alias("total_profit"),
        )
    )


def compute_monthly_profit(orders: DataFrame) -> DataFrame:
    """Compute ``n_orders`` and exact ``profit`` (zero if null) of dated orders per ``category`` and ``order_month``."""
    orders_with_month = orders.withColumn("order_month", trunc("order_date", "month"))
    totals = _aggregate_orders_and_profit(
        orders_with_month, "category", "order_month"
    ).filter(col("order_month").isNotNull())
    return totals.withColumn("profit", coalesce("profit", lit(0)))


def with_trend(monthly_totals: DataFrame) -> DataFrame:
    """Add year-to-date profit and the prior year's same-month profit to :func:`compute_monthly_profit` output."""
    ytd_window = Window.partitionBy("category", year("order_month")).orderBy(
        "order_month"
    )
    month_index = year("order_month") * 12 + F.month("order_month")
    prior_year_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-12, -12)
    )
    return monthly_totals.withColumn(
        "prior_year_profit", F.sum("profit").over(prior_year_window).cast("double")
    ).select(
        "category",
        "order_month",
        "n_orders",
        col("profit").cast("double").alias("total_profit"),
        F.sum("profit").over(ytd_window).cast("double").alias("ytd_profit"),
        "prior_year_profit",
    )


def summarize_by_discount(lines: DataFrame) -> DataFrame:
    """Compute revenue, profit and margin per ``category`` and whole discount percentage (null if out of range)."""
    discount_pct = when(
        col("discount").between(0, 1),
        (col("discount").cast("decimal(3,2)") * 100).cast("int"),
    )
    return (
        lines.withColumn("price", to_money("price"))
        .dropna(subset=["price", "profit"])
        .groupBy("category", discount_pct.alias("discount_pct"))
        .agg(
            count("*").alias("n_lines"),
            count_if(col("profit") < 0).alias("n_losses"),
            total("price").alias("revenue"),
            total("profit").alias("total_profit"),
        )
        .withColumn("margin", try_divide("total_profit", "revenue"))
    )


def profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profit by year, category and sub-category, with subtotals and a grand total."""
    totals = Shop(spark, data_dir).product_totals("year", ["category", "sub_category"])
    return with_subtotals(totals, "year", "category", "sub_category")


def profit_missing_value_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profit impact of labelling incomplete orders with that of dropping them."""
    return compare_null_policies(
        Shop(spark, data_dir).orders("category", "sub_category", "customer_name")
    )


def profit_by_country_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, buyers, losses and profit per year, country and customer segment."""
    shop = Shop(spark, data_dir)
    return compute_market_totals(shop.orders(), shop.customers)


def monthly_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly profit per category, alongside the year to date and the same month of the prior year."""
    month = trunc("order_date", "month").alias("order_date")
    return with_trend(
        compute_monthly_profit(
            Shop(spark, data_dir).product_totals(month, ["category"])
        )
    )


def profit_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order line revenue, profit and margin per category and discount level."""
    return summarize_by_discount(Shop(spark, data_dir).lines("category"))


def _aggregate_orders_and_profit(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate order counts and profit by ``keys``, summing ``n_orders`` if the input is pre-aggregated."""
    n_orders = F.sum("n_orders") if "n_orders" in orders.columns else count("*")
    return orders.groupBy(*keys).agg(
        n_orders.alias("n_orders"), exact_sum("profit").alias("profit")
    )
