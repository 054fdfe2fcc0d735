"""Fast estimates from sketches and samples, each with known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from salesmart.operators.sampling import sample_by_strata
from salesmart.plans.shop import Shop
from salesmart.storage import Warehouse
from salesmart.storage.scratch import materialize

BUYER_SKETCHES = "buyer_sketches"

# 2**14 buckets give a standard error below 1% in about 8 kB per sketch.
_SKETCH_BITS = 14

QUANTILE_PERCENTS = (1, 25, 50, 75, 99)
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000

# Tracking this many keys bounds the count error at 0.04% of all lines. With a 0.45% threshold, no key with
# 0.5% of the lines is missed, none below 0.4% is reported, and at most 250 keys can qualify.
_MAX_TRACKED_KEYS = 10_000
_HEAVY_HITTER_MIN_SHARE = 0.0045
_MAX_HEAVY_HITTERS = 250


def build_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of customer ids per year and category."""
    # Hash the ids first because the sketch ignores empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS)
    grouped = orders.dropna(subset=["customer_id"]).groupBy("year", "category")
    return grouped.agg(count("*").alias("n_orders"), buyer_sketch.alias("buyers"))


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_buyer_sketches` output to estimate distinct buyers by year, category, both and overall."""
    grain = lit(["year_category", "year", "category", "all"])[grouping_id()]
    estimates = sketches.cube("year", "category").agg(
        grain.alias("grain"),
        F.sum("n_orders").alias("n_orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
    )
    return estimates.select("grain", "year", "category", "n_orders", "approx_customers")


def estimate_profit_quantiles(lines: DataFrame, *keys: str) -> DataFrame:
    """Estimate quantiles of non-null profit, returning one row per group and entry in ``QUANTILE_PERCENTS``."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    quantiles = (
        lines.dropna(subset=["profit"])
        .groupBy(*keys)
        .agg(
            lit(list(QUANTILE_PERCENTS)).alias("pct"),
            count("*").alias("n_lines"),
            percentile_approx(
                col("profit").cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias("approx_profit"),
        )
    )
    return quantiles.select(
        *keys, "n_lines", inline(arrays_zip("pct", "approx_profit"))
    ).select(quantiles.columns)


def find_heavy_hitters(lines: DataFrame) -> DataFrame:
    """Find customer and product ids that appear in about 0.5% of lines or more, using a frequent-items sketch."""
    renamed = lines.withColumnsRenamed(
        {"customer_id": "customer", "product_id": "product"}
    )
    keys = renamed.unpivot(
        [], ["customer", "product"], "dimension", "record_key"
    ).dropna()
    top_keys = call_function(
        "approx_top_k",
        col("record_key"),
        lit(_MAX_HEAVY_HITTERS),
        lit(_MAX_TRACKED_KEYS),
    )
    return (
        keys.groupBy("dimension")
        .agg(top_keys.alias("frequent"), count("*").alias("total_lines"))
        .select(
            "dimension",
            inline("frequent").alias("record_key", "approx_lines"),
            "total_lines",
        )
        .filter(col("approx_lines") >= col("total_lines") * _HEAVY_HITTER_MIN_SHARE)
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of the buyers per year and category, and estimate distinct buyers from the sketches alone."""
    sketches = build_buyer_sketches(Shop(spark, data_dir).orders("category"))
    return estimate_distinct_buyers(
        Warehouse.scratch(spark).replace(BUYER_SKETCHES, sketches)
    )


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 25th, 50th, 75th and 99th percentiles of line profit per year and sub-category."""
    return estimate_profit_quantiles(
        Shop(spark, data_dir).lines("sub_category"), "year", "sub_category"
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent product and customer ids, with their estimated line counts."""
    return find_heavy_hitters(Shop(spark, data_dir).lines())


def stratified_order_sample(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Deterministically sample 1 in ``one_in`` orders per year and category, weighted to estimate total profit."""
    orders = Shop(spark, data_dir).orders("category")
    population = materialize(
        orders.select("order_id", "year", "category", col("profit").cast("double"))
    )
    return sample_by_strata(population, ["year", "category"], "order_id", one_in, seed)
