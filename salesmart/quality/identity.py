"""Identity resolution for customers who appear under multiple ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, when

from salesmart.functions import total_or_zero
from salesmart.operators.components import connected_components
from salesmart.operators.lookup import lookup_join
from salesmart.operators.near_match import find_single_edit_matches
from salesmart.operators.records import top_n_per_key
from salesmart.plans.shop import Shop
from salesmart.storage.scratch import materialize


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Map each ``customer_id`` to a ``group_id``, the smallest id connected to it through shared emails or phones."""
    contacts = materialize(
        customers.select("customer_id", lower("email").alias("email"), "phone")
    )
    unpivoted_df = contacts.unpivot(
        "customer_id", ["email", "phone"], "kind", "contact"
    ).dropna()
    # Link customers who share a contact to the smallest id among them, which connects them with one edge each.
    hubs = unpivoted_df.groupBy("kind", "contact").agg(
        F.min("customer_id").alias("hub"), count("*").alias("holders")
    )
    edges = (
        lookup_join(unpivoted_df, hubs.filter(col("holders") > 1), ["kind", "contact"])
        .select("customer_id", "hub")
        .dropna()
    )
    components = connected_components(edges).toDF("customer_id", "root")
    return contacts.join(components, "customer_id", "left").select(
        "customer_id", coalesce("root", "customer_id").alias("group_id")
    )


def find_similar_names(customers: DataFrame) -> DataFrame:
    """Return customers whose name is within one edit of another's in the same city, with the best match.

    Matching is case-insensitive. Customers with the same name and city are grouped first, so even a very
    common name is compared only once.
    """
    blocking_keys = ["country", "city"]
    name_keys = [*blocking_keys, "name"]
    customer_names = customers.select(
        "customer_id",
        "customer_name",
        *blocking_keys,
        lower("customer_name").alias("name")
    )
    customer_names = materialize(customer_names.dropna(subset=blocking_keys)).filter(
        col("name") != ""
    )

    lowest_two_ids = top_n_per_key(
        customer_names, name_keys, ["customer_id"], 2
    ).groupBy(name_keys)
    lowest_two_ids = lowest_two_ids.agg(
        F.min("customer_id").alias("first_id"), F.max("customer_id").alias("second_id")
    )
    name_groups = materialize(
        lowest_two_ids.join(
            customer_names.groupBy(name_keys).agg(count("*").alias("n_same")), name_keys
        )
    )
    fuzzy_matches = (
        find_single_edit_matches(name_groups, "first_id", "name", blocking_keys)
        .join(name_groups.select(col("first_id").alias("other"), "n_same"), "other")
        .groupBy("first_id")
        .agg(F.sum("n_same").alias("n_near"), F.min("other").alias("nearest_id"))
    )
    matched_groups = (
        name_groups.join(fuzzy_matches, "first_id", "left")
        .withColumn("n_similar", col("n_same") - 1 + coalesce("n_near", lit(0)))
        .filter(col("n_similar") > 0)
    )
    has_exact_match = col("n_same") > 1
    exact_match_id = when(
        col("customer_id") == col("first_id"), col("second_id")
    ).otherwise(col("first_id"))
    return (
        lookup_join(customer_names, matched_groups, name_keys)
        .dropna(subset=["n_similar"])
        .select(
            "customer_id",
            "customer_name",
            "n_similar",
            when(has_exact_match, exact_match_id)
            .otherwise(col("nearest_id"))
            .alias("best_match_id"),
            when(has_exact_match, 0).otherwise(1).alias("edits"),
        )
    )


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate customers: same city, and names with an edit distance of at most one."""
    return find_similar_names(Shop(spark, data_dir).customers)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are transitively linked by email or phone, and sum the profit of each group."""
    shop = Shop(spark, data_dir)
    customer_profits = (
        shop.orders().groupBy("customer_id").agg(F.sum("profit").alias("profit"))
    )
    members = materialize(
        resolve_customer_identities(shop.customers).join(
            customer_profits, "customer_id", "left"
        )
    )
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_size"), total_or_zero("profit").alias("group_profit")
    )
    return lookup_join(members, group_totals, "group_id").select(
        "customer_id", "group_id", "group_size", "group_profit"
    )
