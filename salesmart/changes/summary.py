"""Incrementally update the profit aggregate from order corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from salesmart.changes.orders import (
    build_corrected_orders,
    replace_orders,
    collect_distinct_years,
)
from salesmart.functions import total
from salesmart.plans.fact import ORDER_FACT, build_scratch_warehouse
from salesmart.plans.shop import Shop
from salesmart.plans.summary import PROFIT_SUMMARY, SUMMARY_KEYS, write_profit_summary
from salesmart.storage import Warehouse
from salesmart.storage.scratch import materialize
from salesmart.storage.warehouse import year_filter


def correct_fact_and_summary(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Apply corrections to the fact and its aggregate. Return each affected ``group`` with its ``previous_profit``.

    A group is affected if a corrected order is removed from or added to it. These groups are recomputed rather
    than adjusted by a delta, so replaying a batch is idempotent. The fact table is written last, so that a job
    restarted before that write can still find the orders' original groups.
    """
    order_ids, new_rows = build_corrected_orders(warehouse, corrections)
    fact = warehouse.table(ORDER_FACT)
    years = collect_distinct_years(
        fact.join(order_ids, "order_id", "left_semi").unionByName(new_rows)
    )
    summary = warehouse.table(PROFIT_SUMMARY).filter(year_filter(years))
    group_totals = materialize(
        _recompute_group_totals(
            fact.filter(year_filter(years)), summary, order_ids, new_rows
        )
    )
    warehouse.replace_years(
        PROFIT_SUMMARY, group_totals.filter("is_kept").select(summary.columns), years
    )
    replace_orders(warehouse, ORDER_FACT, order_ids, new_rows)
    return group_totals.filter("is_affected").select(_group_key(), "previous_profit")


def update_profit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the profit aggregate, apply the corrections, and return each group's current and previous total."""
    shop = Shop(spark, data_dir)
    warehouse = build_scratch_warehouse(shop)
    write_profit_summary(warehouse)
    affected_groups = correct_fact_and_summary(warehouse, shop.raw("order_corrections"))
    updated_summary = warehouse.table(PROFIT_SUMMARY).select(
        _group_key(), "total_profit"
    )
    previous_profit = when(col("is_affected"), col("previous_profit")).otherwise(
        col("total_profit")
    )
    return updated_summary.join(
        affected_groups.withColumn("is_affected", lit(True)), "group", "left"
    ).select("group.*", "total_profit", previous_profit.alias("previous_profit"))


def _recompute_group_totals(
    fact: DataFrame, summary: DataFrame, order_ids: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return each group's ``total_profit`` and ``previous_profit``, with ``is_affected`` and ``is_kept`` flags.

    Old orders, new orders and stored totals are unioned and aggregated together, so each is shuffled by group once.
    """
    flagged = fact.join(order_ids.withColumn("moves", lit(True)), "order_id", "left")
    is_unchanged = col("moves").isNull()
    old_orders = flagged.select(
        *SUMMARY_KEYS,
        when(is_unchanged, col("profit")).alias("profit"),
        "moves",
        is_unchanged.alias("counts")
    )
    new_orders = new_rows.select(
        *SUMMARY_KEYS, "profit", lit(True).alias("moves"), lit(True).alias("counts")
    )
    combined = old_orders.union(new_orders).unionByName(
        summary.withColumn("is_stored", lit(True)), allowMissingColumns=True
    )
    is_affected = bool_or("moves").isNotNull()
    previous_profit = F.max("total_profit")
    return combined.groupBy(*SUMMARY_KEYS).agg(
        when(is_affected, total("profit"))
        .otherwise(previous_profit)
        .alias("total_profit"),
        previous_profit.alias("previous_profit"),
        is_affected.alias("is_affected"),
        when(is_affected, bool_or("counts"))
        .otherwise(bool_or("is_stored").isNotNull())
        .alias("is_kept"),
    )


def _group_key() -> Column:
    """Return the grouping columns as one struct, for use as a null-safe join key."""
    return struct(*SUMMARY_KEYS).alias("group")
