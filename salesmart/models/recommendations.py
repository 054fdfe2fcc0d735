"""Recommend products that are popular in a customer's taste cluster.

Clusters are found by label propagation. Every product starts with its own label. Customers then take the label
with the most votes among their purchases, and products the one with the most votes among their buyers, alternately.
Every pass uses all purchases without generating pairs, so the cost stays linear even for an account that has
bought every product.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    log,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from salesmart.operators.lookup import (
    KeyFrequencies,
    RepeatedLookup,
    skew_aware_join,
    lookup_join,
)
from salesmart.operators.ordered import assign_range_slices, with_running_sums
from salesmart.operators.records import drop_incomplete, top_n_per_key
from salesmart.plans.shop import Shop
from salesmart.session import get_shuffle_partitions
from salesmart.storage.scratch import materialize

# Pseudocount of buyers that belong to no cluster. It down-weights products with very few real buyers.
_PRIOR_BUYERS = 5
# Votes are scaled to integers so that their sums don't depend on row order.
_VOTE_SCALE = 1_000_000
_RANKS_PER_ROW = 4_096
# Number of top products per ranking collected into one array. Affects performance only, never the result.
_HEAD_RANKS = 512
_NUM_PASSES = 2


class _Purchases:
    """Materialized purchases, shuffled at most once by customer and once by product across all joins."""

    def __init__(self, purchase_counts: DataFrame):
        self.usage = KeyFrequencies(purchase_counts, "customer_id", "product_id")
        self.with_customers = RepeatedLookup(self.usage, "customer_id")
        self.with_products = RepeatedLookup(self.usage, "product_id")


def assign_taste_clusters(
    purchase_counts: DataFrame, n_passes: int = _NUM_PASSES
) -> DataFrame:
    """Return each customer's ``taste`` cluster and ``n_owned``, given counts (``times``) per customer and product."""
    return _propagate_taste_labels(_Purchases(purchase_counts), n_passes)


def _propagate_taste_labels(
    purchases: _Purchases, n_passes: int = _NUM_PASSES
) -> DataFrame:
    frequencies = purchases.usage
    purchase_counts = purchases.usage.rows

    def label_customers(products: DataFrame) -> DataFrame:
        labels = _select_taste_by_vote(
            purchases.with_products(materialize(products)),
            "customer_id",
            col("loyalty"),
            frequencies,
        )
        return materialize(
            labels.select("customer_id", "taste", col("n_voters").alias("n_owned"))
        )

    # Widely bought products carry little signal, so weight each product's vote by its cluster purity (``loyalty``).
    initial_weight = (1 / log(count("*") + _PRIOR_BUYERS)).alias("loyalty")
    customers = label_customers(
        purchase_counts.groupBy("product_id").agg(
            xxhash64("product_id").alias("taste"), initial_weight
        )
    )
    for _ in range(n_passes):
        products = _select_taste_by_vote(
            purchases.with_customers(customers),
            "product_id",
            1 / sqrt("n_owned"),
            frequencies,
        )
        customers = label_customers(products)
    return customers


def recommend(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """For each customer in the distinct order ``lines``, recommend the top products bought only by other customers.

    Products are ranked by popularity in the customer's cluster, falling back to shop-wide best sellers. Every
    customer gets ``top_n`` recommendations unless there are fewer eligible products.
    """
    keys = ["customer_id", "product_id"]
    purchase_counts = materialize(
        drop_incomplete(lines, keys).groupBy(keys).agg(count("*").alias("times"))
    )
    purchases = _Purchases(purchase_counts)
    customers = _propagate_taste_labels(purchases)
    labelled = purchases.with_customers(customers)
    rankings = _build_popularity_rankings(labelled)
    is_heavy_buyer = col("n_owned") + top_n > _HEAD_RANKS
    heavy_buyer_purchases = labelled.filter(is_heavy_buyer).select(
        purchase_counts.columns
    )
    heavy_buyer_recs = _recommend_from_full_rankings(
        heavy_buyer_purchases, customers.filter(is_heavy_buyer), rankings, top_n
    )
    return _recommend_from_top_ranks(
        labelled.filter(~is_heavy_buyer), customers, rankings, top_n
    ).union(heavy_buyer_recs)


def recommend_products(
    spark: SparkSession, data_dir: str, before_year: int = 2024
) -> DataFrame:
    """Recommend ten unpurchased products to each customer, based on purchases before ``before_year``."""
    return recommend(Shop(spark, data_dir).lines().filter(col("year") < before_year))


def _recommend_from_top_ranks(
    purchases: DataFrame, customers: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Recommend for customers with few enough purchases that the top ranks suffice, using one row of arrays each."""
    ranked_ids = sort_array(collect_list(struct("rank", "product_id")))["product_id"]
    top_products = materialize(
        rankings.filter(col("rank") <= _HEAD_RANKS)
        .groupBy("chart")
        .agg(ranked_ids.alias("head"))
    )
    global_top = top_products.filter(col("chart.taste").isNull()).first()
    best_sellers = lit(global_top["head"] if global_top else []).cast(
        top_products.schema["head"].dataType
    )
    histories = purchases.groupBy("customer_id", "taste").agg(
        collect_list("product_id").alias("owned")
    )
    cluster_top = top_products.select("chart.taste", "head").filter(
        col("taste").isNotNull()
    )
    max_rank = size("owned") + top_n
    unpurchased = array_except(
        concat(F.slice("head", 1, max_rank), F.slice(best_sellers, 1, max_rank)),
        "owned",
    )
    exploded = posexplode(F.slice(unpurchased, 1, top_n)).alias("place", "product_id")
    recommendations = lookup_join(histories, cluster_top, "taste", customers).select(
        "customer_id", exploded
    )
    return recommendations.withColumn("place", col("place") + 1)


def _recommend_from_full_rankings(
    purchases: DataFrame, customers: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Recommend for customers with any number of purchases, using one row per candidate and per purchase."""
    candidates = skew_aware_join(
        _generate_candidate_ranks(customers, rankings, top_n),
        rankings,
        ["chart", "rank"],
    )
    combined_rank = F.min(col("rank") + col("ranks_ahead")).alias("preference")
    unpurchased = (
        candidates.unionByName(purchases, allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(combined_rank, F.max("times").alias("times"))
        .filter(col("times").isNull())
    )
    return top_n_per_key(unpurchased, ["customer_id"], ["preference"], top_n).select(
        "customer_id", "place", "product_id"
    )


def _select_taste_by_vote(
    purchases: DataFrame, key: str, weight: Column, frequencies: KeyFrequencies
) -> DataFrame:
    """Return, per ``key``, the ``taste`` with the most votes, its vote share as ``loyalty``, and ``n_voters``.

    Votes are shuffled once, by key. Hot keys are salted by taste to spread them across several tasks.
    """
    votes = purchases.select(
        key, "taste", (col("times") * weight * _VOTE_SCALE).cast("long").alias("votes")
    )
    totals = [F.sum(name).alias(name) for name in ("votes", "n_voters")]
    return (
        frequencies.salted_by(votes, key, "taste")
        .repartition(key, "_salt")
        .groupBy(key, "_salt", "taste")
        .agg(F.sum("votes").alias("votes"), count("*").alias("n_voters"))
        .groupBy(key, "_salt")
        .agg(F.max(struct("votes", "taste")).alias("winner"), *totals)
        .groupBy(key)
        .agg(F.max("winner").alias("winner"), *totals)
        .withColumn("loyalty", col("winner.votes") / (col("votes") + _VOTE_SCALE))
        .select(key, "winner.taste", "loyalty", "n_voters")
    )


def _ranking_key(per_cluster: bool) -> Column:
    """Return the key of the row's cluster ranking, or of the shop-wide ranking."""
    return struct(when(lit(per_cluster), col("taste")).alias("taste"))


def _build_popularity_rankings(purchases: DataFrame) -> DataFrame:
    """Return each product's ``rank`` by buyer count in each ranking (``chart``), with that ranking's ``length``."""
    product_counts = (
        purchases.withColumn(
            "chart", explode(array(_ranking_key(True), _ranking_key(False)))
        )
        .groupBy("chart", "product_id")
        .agg(
            count("*").alias("buyers"),
            F.sum("times").alias("sales"),
            lit(1).alias("products"),
        )
    )
    order_by = [desc("buyers"), desc("sales"), "product_id"]
    ranked = with_running_sums(
        assign_range_slices(product_counts, ["chart"], order_by),
        ["chart"],
        order_by,
        ["products"],
    )
    ranked = ranked.withColumnsRenamed(
        {"running_products": "rank", "overall_products": "length"}
    )
    return materialize(ranked.select("chart", "rank", "product_id", "length"))


def _generate_candidate_ranks(
    customers: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Generate enough (``chart``, ``rank``) candidates per customer to cover ``top_n`` unpurchased products.

    The shop-wide ranking is appended only if the cluster ranking is too short, offset by its length (``ranks_ahead``).
    """
    lengths = rankings.filter(col("rank") == 1).select("chart", "length")
    cluster_df = lookup_join(
        customers.withColumn("chart", _ranking_key(True)), lengths, "chart"
    )
    max_rank = col("n_owned") + top_n
    start_rank = col("first")
    fallback_df = cluster_df.filter(col("length") < max_rank).withColumns(
        {"chart": _ranking_key(False), "ranks_ahead": col("length")}
    )
    # Split a heavy buyer's ranks into ranges first, so that different tasks explode them.
    return (
        cluster_df.withColumn("ranks_ahead", lit(0))
        .unionByName(fallback_df)
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW))))
        .repartition(
            get_shuffle_partitions(customers.sparkSession), "customer_id", "first"
        )
        .withColumn(
            "rank",
            explode(
                sequence(start_rank, least(start_rank + _RANKS_PER_ROW - 1, max_rank))
            ),
        )
        .select("customer_id", "chart", "rank", "ranks_ahead")
    )
