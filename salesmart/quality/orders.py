"""Validity, timeliness and outlier checks on order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    last_day,
    struct,
    trunc,
    when,
)

from salesmart.functions import (
    finite,
    parse_day_first,
    to_money,
    total_or_zero,
    utc_date,
)
from salesmart.operators.lookup import lookup_join
from salesmart.operators.ordered import cumulative_counts, percentiles
from salesmart.plans.shop import Shop
from salesmart.storage.scratch import materialize


def find_failed_checks(raw_orders: DataFrame) -> DataFrame:
    """Return one row per distinct order line and failed ``check_name``. Null quantities and discounts pass."""
    lines = raw_orders.withColumns(
        {
            "ordered": parse_day_first("order_date"),
            "shipped": parse_day_first("ship_date"),
        }
    )
    checks = {
        "bad_order_date": col("ordered").isNull(),
        "bad_ship_date": col("ship_date").isNotNull() & col("shipped").isNull(),
        "shipped_before_ordered": col("shipped") < col("ordered"),
        "quantity_not_positive": col("quantity") <= 0,
        "discount_out_of_range": ~col("discount").between(0, 1),
        "missing_profit": finite("profit").isNull(),
    }
    failed_check = explode(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    # Deduplicate last so that only the few failing rows are shuffled.
    return (
        lines.select("row_id", failed_check.alias("check_name"), "order_id")
        .dropna(subset=["check_name"])
        .distinct()
    )


def summarize_late_entries(lines: DataFrame) -> DataFrame:
    """Summarize late-arriving lines (``entered_at`` in a later month, in UTC) and their profit per order month."""
    entry_date = utc_date("entered_at")
    is_late = entry_date > last_day("order_date")
    return (
        lines.dropna(subset=["order_date"])
        .groupBy(trunc("order_date", "month").alias("order_month"))
        .agg(
            count("*").alias("n_lines"),
            count_if(is_late).alias("n_late"),
            total_or_zero(when(is_late, col("profit"))).alias("late_profit"),
            F.max(datediff(entry_date, "order_date")).alias("max_delay_days"),
        )
    )


def find_profit_outliers(lines: DataFrame, spreads: int) -> DataFrame:
    """Return lines whose profit is more than ``spreads`` interquartile ranges outside their sub-category's quartiles.

    Quartiles are exact. A value exactly on the threshold is not an outlier.
    """
    profits = lines.select(
        "row_id", "order_id", "sub_category", to_money("profit").alias("profit")
    )
    profits = materialize(profits).dropna(subset=["profit"])
    # Wrap the sub-category in a struct to make the join key null-safe.
    join_key = struct("sub_category").alias("group")
    counts = cumulative_counts(profits, ["sub_category"], "profit")
    quartiles = materialize(
        counts.groupBy(join_key).agg(*percentiles("profit", {"q1": 25, "q3": 75}))
    )

    profit = col("profit")
    q1 = col("q1")
    q3 = col("q3")
    side = when(profit < q1 - spreads * (q3 - q1), "low").when(
        profit > q3 + spreads * (q3 - q1), "high"
    )
    outliers = lookup_join(profits.select("*", join_key), quartiles, "group").filter(
        side.isNotNull()
    )
    amount_columns = [amount.cast("double") for amount in (profit, q1, q3)]
    return outliers.select(
        "row_id", "order_id", "sub_category", *amount_columns, side.alias("side")
    )


def order_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order lines that fail the date, quantity, discount or profit checks."""
    return find_failed_checks(Shop(spark, data_dir).raw_orders)


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per order month, the count and profit of lines entered after month end."""
    return summarize_late_entries(Shop(spark, data_dir).lines())


def profit_outliers(spark: SparkSession, data_dir: str, spreads: int = 3) -> DataFrame:
    """Report order lines whose profit is an outlier within their sub-category."""
    return find_profit_outliers(Shop(spark, data_dir).lines("sub_category"), spreads)
