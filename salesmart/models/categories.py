"""Suggest a category and sub-category from a product's name and price.

The model is naive Bayes, with the name's words and the price bucket as features (the ``clue`` column). Most words,
such as brands and colours, are uninformative, and their sampling noise would outweigh the few informative ones.
Each feature's counts are therefore smoothed by how much more often than chance its products share a category.
The model is stored as a DataFrame, so the vocabulary can be of any size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    lower,
    max_by,
    regexp_extract_all,
    struct,
    try_divide,
    when,
)

from salesmart.functions import finite
from salesmart.operators.lookup import skew_aware_join, lookup_join
from salesmart.operators.records import drop_incomplete, first_per_key
from salesmart.plans.shop import Shop
from salesmart.storage.scratch import materialize, materialize_with_metrics

_CATEGORY_COLUMNS = ("category", "sub_category")
# Prior for a feature's above-chance label agreement, which is all there is to use until it has been seen twice.
_PRIOR_AGREEMENT = 0.05


def suggest_categories(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``suggested_category`` and ``suggested_sub_category`` to ``products``, using pairs seen in ``train_df``.

    Products with no known feature get the most frequent pair. Suggestions are null if ``train_df`` is empty.
    """
    label = struct(*_CATEGORY_COLUMNS).alias("pair")
    class_size = col("size")
    class_counts, metrics = materialize_with_metrics(
        train_df.groupBy(label).agg(count("*").cast("double").alias("size")),
        n=F.sum(class_size),
        chance=F.sum(class_size * class_size) / F.pow(F.sum(class_size), 2),
        **{
            name: max_by(f"pair.{name}", struct(class_size, "pair"))
            for name in _CATEGORY_COLUMNS
        },
    )
    counts = materialize(
        train_df.select(label, _explode_features())
        .groupBy("clue", "pair")
        .agg(count("*").alias("n"))
    )
    priors = class_counts.select("pair", (class_size / metrics["n"]).alias("share"))
    weights = lookup_join(counts, priors, "pair").join(
        _compute_feature_weights(counts, metrics["chance"]), "clue"
    )

    score = log(F.max("share")) + F.sum(
        log1p(col("n") * col("strength") / col("share"))
    )
    candidates = skew_aware_join(
        products.select("product_id", _explode_features()), materialize(weights), "clue"
    )
    scores = candidates.groupBy("product_id", "pair").agg(
        F.round(score, 9).alias("score")
    )
    predictions = first_per_key(scores, ["product_id"], [desc("score"), "pair"])
    suggestions = [
        coalesce(f"pair.{name}", lit(metrics[name])).alias(f"suggested_{name}")
        for name in _CATEGORY_COLUMNS
    ]
    return products.join(predictions, "product_id", "left").select(
        *products.columns, *suggestions
    )


def impute_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for products that the refresh drops because their category is missing.

    Complete products whose id ends in 0 are held out from training and also scored, for validation.
    """
    shop = Shop(spark, data_dir)
    dropped = drop_incomplete(shop.raw("raw_products"), ["product_id"]).drop(
        *_CATEGORY_COLUMNS
    )
    dropped = first_per_key(dropped, ["product_id"]).join(
        shop.products, "product_id", "left_anti"
    )
    row_kind = when(col("category").isNull(), "missing").when(
        col("product_id").endswith("0"), "holdout"
    )
    products = materialize(shop.products.unionByName(dropped, allowMissingColumns=True))
    suggested = suggest_categories(
        products.filter(row_kind.isNull()), products.filter(row_kind.isNotNull())
    )
    return suggested.select(
        "product_id",
        row_kind.alias("row_kind"),
        *_CATEGORY_COLUMNS,
        "suggested_category",
        "suggested_sub_category",
    )


def _explode_features() -> Column:
    words = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(r"(\p{L}{2,})")
    )
    price_bucket = concat(lit("price band "), floor(log2(finite("list_price"))))
    return explode(array_union(words, array_compact(array(price_bucket)))).alias("clue")


def _compute_feature_weights(counts: DataFrame, baseline: float | None) -> DataFrame:
    """Return the informative features, each with the weight of one observation relative to the class priors.

    ``baseline`` is the probability that two random products share a label. A feature's agreement above that
    baseline gives the method-of-moments estimate for a Dirichlet prior on its label distribution.
    """
    n = col("n").cast("double")
    baseline = lit(baseline)
    n_pairs = F.sum(n) * (F.sum(n) - 1) / 2
    n_agreeing = F.sum(n * (n - 1)) / 2
    agreement = (
        try_divide(n_agreeing - baseline * n_pairs, 1 - baseline) + _PRIOR_AGREEMENT
    ) / (n_pairs + 1)
    odds = agreement / greatest(1 - agreement, lit(1e-6))
    return (
        counts.groupBy("clue").agg(odds.alias("strength")).filter(col("strength") > 0)
    )
