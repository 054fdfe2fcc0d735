"""Forecast a year of monthly profit per category.

Profit is too noisy to estimate seasonality per category. Seasonality and trend are therefore estimated from
shop-wide order counts, then scaled by each category's average profit per shop-wide order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_date,
    posexplode,
    trunc,
    try_divide,
)

from salesmart.plans.shop import Shop
from salesmart.reports.breakdowns import compute_monthly_profit
from salesmart.storage.scratch import materialize

# The weight of each year relative to the next, and the damping exponent for the latest year-over-year growth.
YEARLY_DECAY = 0.7
TREND_DAMPING = 0.5

_MONTHS = range(1, 13)


def forecast_year(monthly_df: DataFrame, year: int) -> DataFrame:
    """Return monthly ``forecast_profit`` per category for ``year``, from earlier :func:`compute_monthly_profit` rows."""
    history = monthly_df.withColumns(
        {"age": year - 1 - F.year("order_month"), "month": F.month("order_month")}
    )
    history = history.filter(col("age") >= 0)
    # Safe to collect: four-digit years bound the number of months.
    volumes = {
        (age, month): n
        for age, month, n in history.groupBy("age", "month").sum("n_orders").collect()
    }
    min_age = min((age for age, _ in volumes), default=0)
    weighted_orders = sum(
        YEARLY_DECAY ** (age - min_age) * n for (age, _), n in volumes.items()
    )

    weighted_profit = F.sum(F.pow(YEARLY_DECAY, col("age") - min_age) * col("profit"))
    profit_per_order = coalesce(
        try_divide(weighted_profit, lit(weighted_orders)), lit(0.0)
    )
    rates = history.groupBy("category").agg(profit_per_order.alias("per_order"))
    return rates.select(
        "*", posexplode(lit(_forecast_order_volume(volumes))).alias("index", "orders")
    ).select(
        "category",
        make_date(lit(year), col("index") + 1, lit(1)).alias("order_month"),
        F.round(col("per_order") * col("orders"), 2).alias("forecast_profit"),
    )


def forecast_monthly_profit(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast each category's monthly profit in ``year`` from earlier years, alongside the actuals."""
    totals = Shop(spark, data_dir).product_totals(
        trunc("order_date", "month").alias("order_date"), ["category"]
    )
    monthly_df = materialize(compute_monthly_profit(totals).dropna(subset=["category"]))
    actual = coalesce(col("profit").cast("double"), lit(0.0)).alias("actual_profit")
    joined = forecast_year(monthly_df, year).join(
        monthly_df, ["category", "order_month"], "left"
    )
    return joined.select("category", "order_month", actual, "forecast_profit")


def _forecast_order_volume(volumes: Mapping[tuple[int, int], int]) -> list[float]:
    """Forecast shop-wide monthly orders from counts keyed by (age in years, month), where age 0 is the latest year."""

    def growth_since(age: int) -> float:
        # Compare only months with orders in both years, so a partial first year isn't mistaken for growth.
        months = [
            month
            for month in _MONTHS
            if (0, month) in volumes and (age, month) in volumes
        ]
        return (
            sum(volumes[0, m] for m in months) / sum(volumes[age, m] for m in months)
            if months
            else 1.0
        )

    def estimate_baseline(month: int) -> float:
        ages = sorted(age for age, m in volumes if m == month)
        weights = {age: YEARLY_DECAY ** (age - ages[0]) for age in ages}
        weighted_orders = sum(weights[age] * volumes[age, month] for age in ages)
        return (
            weighted_orders / sum(weights[age] / growth_since(age) for age in ages)
            if ages
            else 0.0
        )

    trend = growth_since(1) ** TREND_DAMPING
    return [trend * estimate_baseline(month) for month in _MONTHS]
