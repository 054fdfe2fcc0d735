"""Model order line profit as a function of discount and product sub-category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    log2,
    regr_slope,
    rint,
    signum,
    try_divide,
    when,
)

from salesmart.functions import finite
from salesmart.models.training import (
    as_category,
    with_linear_prediction,
    with_predicted_probability,
)
from salesmart.plans.shop import Shop
from salesmart.storage.scratch import materialize


def build_line_features(lines: DataFrame) -> DataFrame:
    """Build the model features for each order line. Features are never null or derived from profit.

    * ``kind``: the product's sub-category
    * ``discount``: rounded to a whole percent; inferred from the price and list price if missing or out of range
    * ``gross``: the line's value before discount, negative for a return
    * ``level``: the rounded base-2 logarithm of the absolute unit value
    """
    list_value = finite(col("quantity") * col("list_price"))
    candidates = [col("discount"), F.round(1 - try_divide("price", list_value), 2)]
    discount = coalesce(
        *[when(candidate.between(0, 1), candidate) for candidate in candidates],
        lit(0.0)
    )
    gross = coalesce(
        finite(try_divide("price", 1 - col("discount"))), list_value, lit(0.0)
    )
    price_level = coalesce(rint(log2(F.abs(try_divide("gross", "quantity")))), lit(0.0))
    return lines.withColumns(
        {"discount": rint(discount * 100) / 100, "gross": gross}
    ).select(
        "row_id",
        "year",
        "profit",
        as_category("sub_category").alias("kind"),
        "discount",
        "gross",
        price_level.alias("level"),
    )


def predict_loss_probability(lines: DataFrame, from_year: int) -> DataFrame:
    """Predict loss probability for dated lines with known profit from ``from_year`` on, training on earlier lines."""
    labelled = materialize(build_line_features(lines)).dropna(subset=["year", "profit"])
    labelled = labelled.withColumns(
        {
            "is_loss": col("profit") < 0,
            "direction": signum("gross"),
            "has_value": col("gross") != 0,
        }
    )
    # A return is a loss exactly when the original sale was profitable, so direction flips the other effects' signs.
    terms = ["has_value", "direction", "direction:discount", "direction:kind"]
    is_train = col("year") < from_year
    scored = with_predicted_probability(
        labelled.filter(is_train),
        labelled.filter(~is_train),
        "is_loss",
        terms,
        "loss_probability",
    )
    return scored.select("row_id", "is_loss", "loss_probability")


def estimate_profit(lines: DataFrame, is_held_out: Column) -> DataFrame:
    """Return ``estimated_profit`` for lines whose ``row_kind`` is ``missing`` or ``holdout``, training on the rest."""
    row_kind = when(col("profit").isNull(), "missing").when(is_held_out, "holdout")
    lines = materialize(build_line_features(lines).withColumn("row_kind", row_kind))

    # Unlike raw profit, the ratio of profit to gross value has similar variance on small and large lines.
    profit_rate = try_divide("profit", "gross")
    train_df = lines.filter(col("row_kind").isNull() & (col("gross") != 0)).withColumn(
        "rate", profit_rate
    )
    terms = ["discount", "kind", "kind:level"]
    scored = with_linear_prediction(
        train_df, lines.dropna(subset=["row_kind"]), "rate", terms, "rate"
    )
    estimate = coalesce(F.round(finite(col("rate") * col("gross")), 2), lit(0.0))
    return scored.select(
        "row_id",
        "row_kind",
        col("profit").cast("double"),
        estimate.alias("estimated_profit"),
    )


def fit_margins(lines: DataFrame, *keys: str) -> DataFrame:
    """Fit a least-squares regression of margin on discount per group, and compute the break-even discount."""
    is_valid = (
        col("profit").isNotNull()
        & (finite("price") > 0)
        & col("discount").between(0, 1)
    )
    margins = lines.filter(is_valid).withColumn(
        "margin", col("profit").cast("double") / col("price")
    )
    # Detect constant columns with min and max, since floating-point error can leave a slightly nonzero variance.
    fitted_slope = when(
        F.min("margin") < F.max("margin"), regr_slope("margin", "discount")
    ).otherwise(0.0)
    slope = when(F.min("discount") < F.max("discount"), fitted_slope)
    intercept = avg("margin") - slope * avg("discount")
    return margins.groupBy(*keys).agg(
        count("*").alias("n_lines"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        when(slope < 0, -intercept / slope).alias("break_even_discount"),
    )


def predict_loss_lines(
    spark: SparkSession, data_dir: str, from_year: int = 2024
) -> DataFrame:
    """Train a classifier for loss-making order lines on years before ``from_year``, and score the newer lines."""
    return predict_loss_probability(
        Shop(spark, data_dir).lines("sub_category", "list_price"), from_year
    )


def impute_missing_profit(
    spark: SparkSession, data_dir: str, hold_out_one_in: int = 10
) -> DataFrame:
    """Estimate profit for order lines where it is missing, and for a holdout set used for validation."""
    lines = Shop(spark, data_dir).lines("sub_category", "list_price")
    return estimate_profit(lines, is_held_out=col("row_id") % hold_out_one_in == 0)


def discount_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount per sub-category and find the break-even discount."""
    return fit_margins(Shop(spark, data_dir).lines("sub_category"), "sub_category")
