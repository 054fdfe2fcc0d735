"""Product profitability and market basket analysis reports."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from salesmart.functions import finite, total, total_or_zero
from salesmart.operators.baskets import Baskets
from salesmart.operators.centrality import page_rank
from salesmart.operators.lookup import lookup_join
from salesmart.operators.records import drop_incomplete
from salesmart.plans.shop import Shop
from salesmart.session import run_concurrently
from salesmart.storage.scratch import materialize, materialize_with_metrics


def find_unprofitable_products(
    order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return products with negative total profit, including the profit contributed by their discounted lines."""
    totals_df = (
        order_lines.dropna(subset=["product_id", "profit"])
        .groupBy("product_id")
        .agg(
            count("*").alias("n_lines"),
            count_if(col("profit") < 0).alias("n_losses"),
            total("profit").alias("total_profit"),
            total_or_zero(when(finite("discount") > 0, col("profit"))).alias(
                "discounted_profit"
            ),
        )
    )
    details_df = products.select(
        "product_id", "product_name", "category", "sub_category"
    )
    unprofitable_df = totals_df.filter(col("total_profit") < 0).join(
        details_df, "product_id", "left"
    )
    return unprofitable_df.select(
        *details_df.columns, *totals_df.drop("product_id").columns
    )


def find_product_pairs(order_lines: DataFrame, min_orders: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with per-product order counts and lift."""
    baskets = Baskets(order_lines, "order_id", "product_id")
    pairs_df = materialize(
        baskets.frequent_pairs(min_orders).toDF("product_a", "product_b", "n_orders")
    )
    counts_df = lookup_join(
        pairs_df, baskets.item_counts.toDF("product_a", "n_a"), "product_a"
    )
    counts_df = lookup_join(
        counts_df, baskets.item_counts.toDF("product_b", "n_b"), "product_b", pairs_df
    )
    lift = (
        col("n_orders")
        * float(baskets.count)
        / (col("n_a").cast("double") * col("n_b"))
    )
    return counts_df.select(*pairs_df.columns, "n_a", "n_b", lift.alias("lift"))


def compute_product_centrality(order_lines: DataFrame) -> DataFrame:
    """Compute the degree, strength and PageRank score of each product that was co-purchased with another."""
    baskets = Baskets(order_lines, "order_id", "product_id")
    neighbour_counts_df, scores_df = run_concurrently(
        order_lines.sparkSession,
        lambda: materialize(baskets.neighbour_counts()),
        lambda: page_rank(baskets),
    )
    return neighbour_counts_df.join(scores_df, "item").withColumnRenamed(
        "item", "product_id"
    )


def find_frequent_sub_category_sets(
    order_lines: DataFrame, one_in: int, min_orders: int
) -> DataFrame:
    """Return sub-category itemsets with support of at least ``1 / one_in`` and at least ``min_orders`` orders."""
    valid_df = drop_incomplete(order_lines, ["order_id", "sub_category"])
    # The collected set is bounded by the number of sub-categories, regardless of order size.
    itemsets_df = (
        valid_df.groupBy("order_id")
        .agg(collect_set("sub_category").alias("items"))
        .select("items")
    )
    baskets_df, metrics = materialize_with_metrics(itemsets_df, n=count("*"))
    min_count = max(min_orders, math.ceil(metrics["n"] / one_in))
    # FP-growth takes a fraction and rounds the count up. Subtract 0.5 so it always rounds to exactly min_count.
    model = FPGrowth(minSupport=(min_count - 0.5) / max(metrics["n"], min_count)).fit(
        baskets_df
    )
    return model.freqItemsets.filter(col("freq") >= min_count).select(
        array_join(sort_array("items"), " | ").alias("sub_categories"),
        size("items").alias("set_size"),
        col("freq").alias("n_orders"),
        try_divide("freq", lit(metrics["n"])).alias("support"),
    )


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a net loss and the amount attributable to discounted lines."""
    shop = Shop(spark, data_dir)
    return find_unprofitable_products(shop.lines(), shop.products)


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    return find_product_pairs(Shop(spark, data_dir).raw_orders, min_orders)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph, accurate to within 0.1%."""
    return compute_product_centrality(Shop(spark, data_dir).raw_orders)


def frequent_baskets(
    spark: SparkSession, data_dir: str, one_in: int = 500, min_orders: int = 3
) -> DataFrame:
    """Return frequent itemsets, of any size, of sub-categories that are ordered together."""
    shop = Shop(spark, data_dir)
    return find_frequent_sub_category_sets(
        shop.with_attributes(shop.raw_orders, "sub_category"), one_in, min_orders
    )
