"""Customer segmentation and churn prediction."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    ln,
    log1p,
    make_date,
    rint,
    stddev_pop,
    struct,
    when,
)

from salesmart.models.training import (
    aggregate_to_weighted_rows,
    with_predicted_probability,
)
from salesmart.plans.shop import Shop
from salesmart.reports.customers import (
    summarize_customer_activity,
    filter_dated_customer_orders,
)
from salesmart.session import run_concurrently
from salesmart.storage.scratch import materialize

_NUM_KMEANS_RUNS = 3

_CHURN_FEATURES = ("idle", "tenure", "orders", "recent_orders")


def with_clusters(df: DataFrame, features: dict[str, Column], k: int) -> DataFrame:
    """Add a k-means ``cluster_id`` based on the standardized features, using the lowest-cost of several runs."""
    points = df.withColumns(features)
    stats = points.agg(
        *[
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in features
        ]
    ).first()
    points = points.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(features, stats)
        }
    )
    # Deduplicate points before fitting and use their counts as weights.
    weighted_points, n_distinct = aggregate_to_weighted_rows(points, list(features))
    if n_distinct < 2:
        return df.withColumn("cluster_id", lit(0))

    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    k = min(k, n_distinct)
    estimators = [
        KMeans(k=k, seed=seed, weightCol="weight", maxIter=100, tol=0.01)
        for seed in range(_NUM_KMEANS_RUNS)
    ]
    models = run_concurrently(
        df.sparkSession,
        *[
            partial(kmeans.fit, assembler.transform(weighted_points))
            for kmeans in estimators
        ],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(points)).select(
        *df.columns, col("prediction").alias("cluster_id")
    )


def predict_churn(orders: DataFrame, year: int) -> DataFrame:
    """Return each existing customer's probability of placing no order in ``year``, and the actual outcome.

    The model is trained on the previous year's churn, so no data from ``year`` onward leaks into the scores.
    """
    customers = materialize(
        filter_dated_customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            _churn_features_and_label(year - 1).alias("past"),
            _churn_features_and_label(year).alias("present"),
        )
    )
    has_history = col("n_prior_orders") > 0
    train_df, score_df = (
        customers.select("customer_id", f"{period}.*").filter(has_history)
        for period in ("past", "present")
    )
    scored = with_predicted_probability(
        train_df, score_df, "lapsed", _CHURN_FEATURES, "lapse_probability"
    )
    return scored.select("customer_id", "n_prior_orders", "lapsed", "lapse_probability")


def customer_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster customers by log-scaled recency, frequency and total profit (RFM)."""
    customers = summarize_customer_activity(Shop(spark, data_dir).orders())
    features = {
        "recency": log1p("recency_days"),
        "frequency": ln("n_orders"),
        "value": asinh("total_profit"),
    }
    return with_clusters(
        customers.withColumn("total_profit", col("total_profit").cast("double")),
        features,
        k,
    )


def predict_customer_lapse(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Predict which customers will place no order in ``year``, based on earlier years."""
    return predict_churn(Shop(spark, data_dir).orders(), year)


def _churn_features_and_label(year: int) -> Column:
    """Aggregate a customer's features as of the first day of ``year``, and their churn label for that year."""
    cutoff_date = make_date(lit(year), lit(1), lit(1))
    prior_order_date = when(col("year") < year, col("order_date"))
    features = (
        datediff(cutoff_date, F.max(prior_order_date)),
        datediff(cutoff_date, F.min(prior_order_date)),
        count(prior_order_date),
        count_if(col("year") == year - 1),
    )
    return struct(
        count(prior_order_date).alias("n_prior_orders"),
        (count_if(col("year") == year) == 0).alias("lapsed"),
        *[
            (rint(log1p(feature) * 4) / 4).alias(name)
            for name, feature in zip(_CHURN_FEATURES, features)
        ],
    )
