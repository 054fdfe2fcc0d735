"""Reconcile profit between the raw orders and the reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from salesmart.functions import finite, parse_day_first, total
from salesmart.sources import read_table
from salesmart.storage.scratch import materialize

# Amounts below this limit with up to 14 decimal places can be summed exactly as decimals.
_MAX_DECIMAL_AMOUNT = 1e12


def reconcile(raw_orders: DataFrame) -> DataFrame:
    """Aggregate row counts and profit by year and outcome: ``no_order_id``, ``repeat``, ``extra_line`` or ``kept``.

    The raw orders are read once. Duplicates are only counted, so no task collects a row's copies or an order's lines.
    """
    year = F.year(parse_day_first("order_date")).alias("year")
    lines = materialize(
        raw_orders.groupBy("row_id", "order_id", year, "profit").agg(
            count("*").alias("copies")
        )
    )
    first_lines = (
        lines.groupBy("order_id")
        .agg(F.min("row_id").alias("row_id"))
        .select("row_id", lit(True).alias("kept"))
    )
    outcome = (
        when(col("order_id").isNull(), "no_order_id")
        .when(col("copy") > 1, "repeat")
        .when(col("kept"), "kept")
        .otherwise("extra_line")
    )
    return (
        _explode_copies(lines.join(first_lines, "row_id", "left"))
        .groupBy("year", outcome.alias("fate"))
        .agg(
            count("*").alias("n_rows"),
            _sum_raw_amounts(finite("profit")).alias("unrounded_profit"),
            total("profit").alias("total_profit"),
        )
    )


def profit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between raw and reported profit for each year."""
    return reconcile(read_table(spark, data_dir, "raw_orders"))


def _explode_copies(lines: DataFrame) -> DataFrame:
    """Explode each row into one row per ``copy``, numbered from 1, in batches of 1,000 to limit array size."""
    batch_start = col("first_copy")
    batch_end = least(col("first_copy") + 999, "copies")
    batches = lines.withColumn(
        "first_copy", explode(sequence(lit(1), "copies", lit(1000)))
    )
    return batches.withColumn("copy", explode(sequence(batch_start, batch_end)))


def _sum_raw_amounts(amount: Column) -> Column:
    """Sum as decimals for an order-independent result, falling back to doubles for values that don't fit exactly."""
    as_decimal = amount.try_cast("decimal(38,14)")
    fits_decimal = (F.abs(amount) < _MAX_DECIMAL_AMOUNT) & (
        as_decimal.cast("double") == amount
    )
    decimal_sum = F.sum(when(fits_decimal, as_decimal)).cast("double")
    fallback_sum = F.sum(when(~fits_decimal, amount))
    return coalesce(decimal_sum + fallback_sum, decimal_sum, fallback_sum)
