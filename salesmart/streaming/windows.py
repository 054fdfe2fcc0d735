"""Streaming profit aggregation over seven-day sliding windows on ``entered_at``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions import to_money, total
from salesmart.operators.lookup import lookup_join
from salesmart.operators.records import drop_incomplete
from salesmart.plans.shop import Shop
from salesmart.storage import Warehouse
from salesmart.storage.scratch import materialize
from salesmart.streaming.replay import replay
from salesmart.streaming.sinks import Trigger, start_foreach_batch

LIVE_WEEKLY_PROFIT = "live_weekly_profit"

_INPUT_COLUMNS = ("row_id", "order_id", "product_id", "profit", "entered_at")


def maintain_weekly_profit(
    lines: DataFrame,
    products: DataFrame,
    past_lines: DataFrame,
    warehouse: Warehouse,
    max_lateness: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Maintain ``live_weekly_profit``: line count and profit per category in seven-day windows from each midnight UTC.

    By default late lines are never dropped, so deduplication state grows without bound. Passing
    ``max_lateness``, such as ``"90 days"``, sets a watermark: older state is evicted and lines behind it are dropped.

    ``past_lines`` is a static table used to detect skewed product keys, which are spread over several tasks.
    """
    lines = drop_incomplete(lines.select(*_INPUT_COLUMNS), ["order_id"]).drop(
        "order_id"
    )
    if max_lateness:
        lines = lines.withWatermark("entered_at", max_lateness)
    # Duplicates share the same event time, and state can only be evicted if event time is part of the key.
    deduplicated = lines.dropDuplicates(["row_id", "entered_at"])
    daily_totals = (
        lookup_join(
            deduplicated,
            products.select("product_id", "category"),
            "product_id",
            past_lines,
        )
        .groupBy(window("entered_at", "1 day"), "category")
        .agg(count("*").alias("n_lines"), F.sum(to_money("profit")).alias("profit"))
        .select(col("window.start").alias("day"), "category", "n_lines", "profit")
    )

    # There is only one row per day and category, so overwriting all windows is the cheapest way to update them.
    def write_weekly_totals(batch: DataFrame, _: int) -> None:
        windows = batch.groupBy(
            window("day", "7 days", "1 day").start.alias("window_start"), "category"
        )
        weekly_totals = windows.agg(
            F.sum("n_lines").alias("n_lines"), total("profit").alias("total_profit")
        )
        warehouse.replace(LIVE_WEEKLY_PROFIT, weekly_totals)

    return start_foreach_batch(
        daily_totals,
        write_weekly_totals,
        warehouse,
        LIVE_WEEKLY_PROFIT,
        trigger,
        output_mode="complete",
    )


def stream_weekly_profit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw order lines into sliding seven-day totals per category, and return all windows."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    products = materialize(shop.products.select("product_id", "category"))
    raw_lines = shop.raw_orders.select(*_INPUT_COLUMNS)
    replay(
        lambda lines: maintain_weekly_profit(lines, products, raw_lines, warehouse),
        raw_lines,
    )
    return warehouse.reload(LIVE_WEEKLY_PROFIT)
