"""Reports on customer value and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    first,
    lag,
    lead,
    lit,
    months_between,
    stack,
    struct,
    trunc,
    unix_date,
    when,
)

from salesmart.functions import exact_sum, to_money, total, total_or_zero
from salesmart.operators.ordered import (
    cumulative_counts,
    percentiles,
    assign_range_slices,
    with_running_sums,
)
from salesmart.operators.records import top_n_per_key
from salesmart.plans.shop import Shop
from salesmart.storage.scratch import materialize_with_metrics


def filter_dated_customer_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that have both a customer id and a valid date."""
    return orders.dropna(subset=["customer_id", "order_date"])


def summarize_customer_activity(orders: DataFrame) -> DataFrame:
    """Compute each customer's recency (in days, as of the latest order overall), order count and exact profit."""
    customers, metrics = materialize_with_metrics(
        filter_dated_customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.max(unix_date("order_date")).alias("last_day"),
            count("*").alias("n_orders"),
            coalesce(exact_sum("profit"), lit(0)).alias("total_profit"),
        ),
        last_day=F.max("last_day"),
    )
    recency = (lit(metrics["last_day"]) - col("last_day")).alias("recency_days")
    return customers.select("customer_id", recency, "n_orders", "total_profit")


def rank_top_customers(
    orders: DataFrame, customers: DataFrame, places: int
) -> DataFrame:
    """Return the top ``places`` customers by profit per year and category, breaking ties by lowest id."""
    keys = ["year", "category"]
    valid_orders = orders.dropna(subset=["customer_id", "profit"])
    totals = valid_orders.groupBy(*keys, "customer_id").agg(
        exact_sum("profit").alias("total_profit")
    )
    return (
        top_n_per_key(totals, keys, [desc("total_profit"), "customer_id"], places)
        .join(customers.select("customer_id", "customer_name"), "customer_id", "left")
        .select(
            *keys,
            "place",
            "customer_id",
            "customer_name",
            col("total_profit").cast("double"),
        )
    )


def compute_profit_concentration(orders: DataFrame, key: str) -> DataFrame:
    """Rank the profitable values of ``key`` by profit, with their cumulative profit and cumulative share."""
    totals = (
        orders.dropna(subset=[key])
        .groupBy(key)
        .agg(exact_sum("profit").alias("profit"), lit(1).alias("keys"))
    )
    order_by = [desc("profit"), key]
    sliced = assign_range_slices(totals.filter(col("profit") > 0), [], order_by)
    running_profit = col("running_profit").cast("double")
    return with_running_sums(sliced, [], order_by, ["keys", "profit"]).select(
        key,
        col("running_keys").alias("place"),
        col("profit").cast("double").alias("total_profit"),
        running_profit.alias("running_profit"),
        (running_profit / col("overall_profit").cast("double")).alias("running_share"),
    )


def with_rfm_scores(activity: DataFrame) -> DataFrame:
    """Add recency, frequency and profit scores from 1 to 5 to the output of :func:`summarize_customer_activity`.

    A score is 1 plus the number of full quintiles of customers with strictly worse values, so ties get the same
    score. This needs only four exact thresholds per metric and avoids ranking the customers themselves.
    """
    metrics = {
        "recency_score": to_money(-col("recency_days")),
        "frequency_score": to_money("n_orders"),
        "profit_score": to_money("total_profit"),
    }
    metric_values = activity.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = percentiles(
        "merit", {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    )
    thresholds = dict(
        cumulative_counts(metric_values, ["score"], "merit")
        .groupBy("score")
        .agg(array(*quintiles))
        .collect()
    )
    scores = {
        name: sum(
            (
                (metric > threshold).cast("int")
                for threshold in thresholds.get(name, ())
            ),
            lit(1),
        )
        for name, metric in metrics.items()
    }
    return activity.withColumns(
        {**scores, "total_profit": col("total_profit").cast("double")}
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers, retention rate and profit by cohort (first order month) and months elapsed."""
    customer_months = (
        filter_dated_customer_orders(orders)
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(exact_sum("profit").alias("profit"))
    )
    # In both windows, a partition has at most one row per month, regardless of customer or cohort order volume.
    customer_months = customer_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_age = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_totals = customer_months.groupBy("cohort_month", cohort_age).agg(
        count("*").alias("n_customers"), total("profit").alias("total_profit")
    )
    cohort_size = first("n_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_totals.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "n_customers",
        "cohort_size",
        (col("n_customers") / col("cohort_size")).alias("retention"),
        "total_profit",
    )


def summarize_customer_movements(orders: DataFrame) -> DataFrame:
    """Aggregate customer counts and current- and prior-year profit by year and ``movement``.

    A customer is ``new`` in the year of their first order, ``retained`` if they also ordered in the prior year,
    ``returned`` if they order after a gap, and ``lost`` in an inactive year that follows an active one. Only
    years with at least one order are included.
    """
    year = col("year")
    previous = col("earlier")
    next_active_year = col("later_year")
    customer_years = (
        filter_dated_customer_orders(orders)
        .groupBy("customer_id", "year")
        .agg(exact_sum("profit").alias("profit"))
    )
    # Window partitions stay small because each customer now has at most one row per year.
    customer_window = Window.partitionBy("customer_id").orderBy(year)
    customer_years = customer_years.withColumns(
        {
            "earlier": lag(struct(year, "profit")).over(customer_window),
            "later_year": lead(year).over(customer_window),
        }
    )
    is_retained = previous["year"] == year - 1
    movement = (
        when(previous.isNull(), "new")
        .when(is_retained, "retained")
        .otherwise("returned")
    )
    active_row = (year, movement, when(is_retained, previous["profit"]), "profit")
    churn_row = (
        year + 1,
        when(~next_active_year.eqNullSafe(year + 1), "lost"),
        "profit",
        lit(None),
    )
    totals = (
        customer_years.select(
            stack(lit(2), *active_row, *churn_row).alias(
                "year", "movement", "before", "profit"
            )
        )
        .dropna(subset=["movement"])
        .groupBy("year", "movement")
        .agg(
            count("*").alias("n_customers"),
            total_or_zero("before").alias("prior_year_profit"),
            total_or_zero("profit").alias("total_profit"),
        )
    )
    has_orders = bool_or(col("movement") != "lost").over(Window.partitionBy(year))
    return (
        totals.withColumn("has_orders", has_orders)
        .filter("has_orders")
        .drop("has_orders")
    )


def top_customers_per_year(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Report the top ``places`` customers by profit per year and category."""
    shop = Shop(spark, data_dir)
    return rank_top_customers(shop.orders("category"), shop.customers, places)


def customer_profit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all profitable customers to show how concentrated profit is among the top ones."""
    return compute_profit_concentration(Shop(spark, data_dir).orders(), "customer_id")


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, order count and profit."""
    return with_rfm_scores(summarize_customer_activity(Shop(spark, data_dir).orders()))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention and profit for customer cohorts defined by first order month."""
    return compute_cohort_retention(Shop(spark, data_dir).orders())


def customer_profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the year-over-year change in profit by new, retained, returned and lost customers."""
    return summarize_customer_movements(Shop(spark, data_dir).orders())
