"""Preview the impact of a batch of corrections on yearly totals before merging it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, stack, struct, when

from salesmart.changes.log import get_latest_corrections
from salesmart.functions import to_money, total_or_zero
from salesmart.plans.orders import cast_order_columns
from salesmart.plans.shop import Shop


def compute_restatement_impact(orders: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the order count and profit change per year and ``effect``, using each order's latest correction.

    An order is ``added``, ``cancelled`` or ``amended`` within its year. An order whose year changes is counted in
    both years, as ``moved_out`` and ``moved_in``. Cancelling an order that doesn't exist has no effect.
    """
    year_and_profit = struct("year", to_money("profit").alias("profit"))
    old, new = col("old"), col("new")
    latest_corrections = cast_order_columns(get_latest_corrections(corrections))
    joined = latest_corrections.select(
        "order_id", when(~col("is_cancelled"), year_and_profit).alias("new")
    ).join(orders.select("order_id", year_and_profit.alias("old")), "order_id", "left")
    is_same_year = old["year"].eqNullSafe(new["year"])
    debit_effect = (
        when(old.isNull(), None)
        .when(new.isNull(), "cancelled")
        .when(is_same_year, "amended")
        .otherwise("moved_out")
    )
    credit_effect = (
        when(new.isNull(), None)
        .when(old.isNull(), "added")
        .when(is_same_year, "amended")
        .otherwise("moved_in")
    )
    # An amended order produces a debit and a credit with the same effect, but is counted only once.
    debit = (old["year"], debit_effect, -old["profit"], lit(True))
    credit = (new["year"], credit_effect, new["profit"], credit_effect != "amended")
    return (
        joined.select(
            stack(lit(2), *debit, *credit).alias("year", "effect", "amount", "counts")
        )
        .dropna(subset=["effect"])
        .groupBy("year", "effect")
        .agg(
            count_if("counts").alias("n_orders"),
            total_or_zero("amount").alias("profit_change"),
        )
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how corrections restate each year's profit through added, amended, moved and cancelled orders."""
    shop = Shop(spark, data_dir)
    return compute_restatement_impact(shop.orders(), shop.raw("order_corrections"))
