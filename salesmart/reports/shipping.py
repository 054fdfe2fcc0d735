"""Shipping lead time reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, try_divide, when

from salesmart.functions import parse_day_first
from salesmart.operators.ordered import percentiles
from salesmart.plans.shop import Shop


def summarize_shipping_times(orders: DataFrame, *group_keys: str) -> DataFrame:
    """Compute the mean, exact median, 95th percentile and maximum days to ship for each group of orders.

    An order has a lead time only if both dates are valid and the ship date is on or after the order date.
    """
    lead_times_df = orders.withColumn(
        "days", datediff(parse_day_first("ship_date"), "order_date")
    )
    lead_time = when(col("days") >= 0, col("days")).alias("wait")
    counts_df = lead_times_df.groupBy(*group_keys, lead_time).agg(
        count("*").alias("n_orders")
    )
    counts_df = counts_df.withColumn(
        "n", when(col("wait").isNotNull(), col("n_orders")).otherwise(0)
    )
    # Each group now has one row per distinct lead time, so window partition size is bounded by the date range.
    group_window = Window.partitionBy(*group_keys)
    cumulative_df = counts_df.withColumns(
        {
            "running_n": F.sum("n").over(group_window.orderBy("wait")),
            "overall_n": F.sum("n").over(group_window),
        }
    )
    return cumulative_df.groupBy(*group_keys).agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("n").alias("n_timed"),
        try_divide(F.sum(col("wait") * col("n")), F.sum("n")).alias("mean_days"),
        *percentiles("wait", {"median_days": 50, "p95_days": 95, "max_days": 100}),
    )


def shipping_days_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days-to-ship statistics per year and ship mode."""
    return summarize_shipping_times(Shop(spark, data_dir).orders(), "year", "ship_mode")
