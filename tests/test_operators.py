"""Test the generic operators against plain Python reference results on skewed data."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    spark_partition_id,
    when,
)

from salesmart.operators.headers import (
    clean_header,
    header_to_name,
    lowercase_column_names,
    normalize_column_names,
)
from salesmart.operators.lookup import skew_aware_join, lookup_join
from salesmart.operators.ordered import (
    SLICE_COLUMN,
    cumulative_counts,
    percentiles,
    assign_range_slices,
    with_next_non_null,
    with_previous_non_null,
    with_running_sums,
)
from salesmart.operators.records import drop_incomplete, first_per_key, top_n_per_key
from salesmart.operators.sampling import sample_by_strata
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows


def generate_skewed_rows(n=600):
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", "hot", "hot", "a", "b", None, f"rare {position}"]),
            position,
            rng.randint(-500, 500),
        )
        for position in range(n)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups


def test_header_normalization_matches_in_python_and_spark(spark):
    expected = {
        " Sub-Category (new) ": "Sub_Category_new",
        "a  b": "a__b",
        "\tNet.Price %\n": "Net.Price_%",
    }
    assert {header: header_to_name(header) for header in expected} == expected
    headers_df = make_df(spark, "header string", [(header,) for header in expected])
    assert (
        dict(headers_df.select("header", clean_header("header")).collect()) == expected
    )


def test_column_renaming_preserves_values_and_rejects_collisions(spark):
    df = make_df(spark, "a string, b string", [("X", "Y")])
    renamed_df = lowercase_column_names(
        normalize_column_names(df.toDF("Order ID", "Ship-Mode"))
    )
    assert renamed_df.first().asDict() == {"order_id": "X", "ship_mode": "Y"}
    with pytest.raises(ValueError, match="'a b' and 'A-B'"):
        normalize_column_names(df.toDF("a b", "A-B"))


def test_drop_incomplete_drops_null_and_nan_but_keeps_empty_strings(spark):
    df = make_df(
        spark,
        "id string, amount double",
        [("", 1.0), (None, 1.0), ("a", None), ("b", math.nan)],
    )
    assert collect_rows(drop_incomplete(df, ["id", "amount"])) == [("", 1.0)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_whole_rows_regardless_of_partitioning(spark, partitions):
    df = make_df(
        spark,
        "id string, a string, b int",
        [("k", None, 1), ("k", "y", 2), ("k", "x", 9), ("K", None, None)],
    )
    assert_same_rows(
        first_per_key(df.repartition(partitions), ["id"]).collect(),
        [("k", "x", 9), ("K", None, None)],
    )


def test_top_n_per_key_assigns_consecutive_ranks(spark):
    rows = generate_skewed_rows()
    result_df = top_n_per_key(
        make_df(spark, "key string, at int, amount int", rows),
        ["key"],
        [desc("amount"), "at"],
        3,
    )
    expected = [
        (key, position, amount, rank)
        for key, group in group_by_key(rows).items()
        for rank, (position, amount) in enumerate(
            sorted(group, key=lambda row: -row[1])[:3], 1
        )
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.usefixtures("without_broadcasts", "without_coalescing")
@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_distributes_hot_key_and_preserves_rows(spark, hot_key):
    join_key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 5000)
    df = spark.range(0, 200_000, numPartitions=32).withColumn("key", join_key)
    lookup_df = spark.range(4000).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("value")
    )
    is_mismatch = ~col("value").eqNullSafe(when(col("key") < 4000, -col("key")))
    stats_df = (
        lookup_join(df, lookup_df, "key")
        .groupBy(spark_partition_id())
        .agg(count("*"), count_if(is_mismatch))
    )
    _, partition_sizes, mismatch_counts = zip(*stats_df.collect())
    assert (sum(partition_sizes), sum(mismatch_counts)) == (200_000, 0)
    assert max(partition_sizes) < 200_000 / 4


@pytest.mark.usefixtures("without_broadcasts")
def test_skew_aware_join_matches_plain_inner_join(spark):
    left_df = spark.range(0, 5000, numPartitions=8).withColumn(
        "key", least(col("id") % 10, lit(3))
    )
    right_df = make_df(
        spark, "key bigint, tag string", [(3, "a"), (3, "b"), (1, "c"), (None, "d")]
    )
    assert_same_rows(
        skew_aware_join(left_df, right_df, "key").collect(),
        left_df.join(right_df, "key").collect(),
    )


@pytest.mark.usefixtures("without_coalescing")
def test_running_sums_accumulate_across_slices(spark):
    rows = generate_skewed_rows()
    sliced_df = assign_range_slices(
        make_df(spark, "key string, at int, amount int", rows), ["key"], ["at"]
    )
    assert sliced_df.filter("key = 'hot'").select(SLICE_COLUMN).distinct().count() > 2
    expected = [
        (key, position, running_sum, sum(amount for _, amount in group))
        for key, group in group_by_key(rows).items()
        for (position, _), running_sum in zip(
            group, accumulate(amount for _, amount in group)
        )
    ]
    sums_df = with_running_sums(sliced_df, ["key"], ["at"], ["amount"])
    assert_same_rows(
        sums_df.select("key", "at", "running_amount", "overall_amount").collect(),
        expected,
    )
    assignments = sums_df.select(
        "key", SLICE_COLUMN, spark_partition_id(), "running_amount"
    ).collect()
    slice_ids, partition_ids = zip(
        *[row[1:3] for row in assignments if row.key == "hot"]
    )
    assert len(set(partition_ids)) == len(set(slice_ids))


@pytest.mark.usefixtures("without_coalescing")
@pytest.mark.parametrize("one_value_in", [2, 70])
def test_previous_and_next_non_null_cross_slices_but_not_groups(spark, one_value_in):
    rows = [
        (key, position, None if position % one_value_in else amount)
        for key, position, amount in generate_skewed_rows()
    ]
    sliced_df = assign_range_slices(
        make_df(spark, "key string, at int, amount int", rows), ["key"], ["at"]
    )
    result_df = with_next_non_null(
        with_previous_non_null(sliced_df, ["key"], ["at"], "amount", "before"),
        ["key"],
        ["at"],
        "amount",
        "after",
    )

    def first_non_null(group):
        return next((amount for _, amount in group if amount is not None), None)

    expected = [
        (
            key,
            position,
            first_non_null(reversed(group[:i])),
            first_non_null(group[i + 1 :]),
        )
        for key, group in group_by_key(rows).items()
        for i, (position, _) in enumerate(group)
    ]
    assert_same_rows(
        result_df.select("key", "at", "before", "after").collect(), expected
    )


def test_percentiles_are_exact(spark):
    rows = generate_skewed_rows()
    percents = {"low": 1, "median": 50, "high": 95, "last": 100}
    counts_df = cumulative_counts(
        make_df(spark, "key string, at int, amount int", rows), ["key"], "amount"
    )
    sorted_amounts = {
        key: sorted(amount for _, amount in group)
        for key, group in group_by_key(rows).items()
    }
    expected = [
        (
            key,
            *[
                amounts[math.ceil(len(amounts) * percent / 100) - 1]
                for percent in percents.values()
            ],
        )
        for key, amounts in sorted_amounts.items()
    ]
    assert_same_rows(
        counts_df.groupBy("key").agg(*percentiles("amount", percents)).collect(),
        expected,
    )


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark):
    def sample(rows, seed):
        return sample_by_strata(
            make_df(spark, "key string, at int, amount int", rows),
            ["key"],
            "at",
            10,
            seed,
        ).collect()

    rows = generate_skewed_rows()
    stratum_sizes = Counter(key for key, *_ in rows)
    sampled_rows = sample(rows, seed=0)
    assert Counter(row.key for row in sampled_rows) == {
        key: math.ceil(n / 10) for key, n in stratum_sizes.items()
    }
    assert sum(row.weight for row in sampled_rows) == pytest.approx(len(rows))
    assert (
        set(sample(rows[::-1], seed=0))
        == set(sampled_rows)
        != set(sample(rows, seed=1))
    )
