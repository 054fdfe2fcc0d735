"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import lit

from salesmart.jobs import JOBS
from salesmart.operators.baskets import Baskets
from salesmart.operators.centrality import CooccurrenceGraph
from salesmart.operators.lookup import lookup_join
from salesmart.plans.fact import fact_year_slice, order_line_fact
from salesmart.plans.steps import project_fact
from salesmart.reports.profit import profit_by_year
from tests.building import make_customer, make_order_line, make_product


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_shop, plan_of):
    plan = plan_of(profit_by_year(spark, small_shop))
    [read_schema] = re.findall("ReadSchema: struct<(.*)>", plan)
    assert (
        read_schema == "row_id:bigint,order_id:string,order_date:string,profit:double"
    )
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_orders_are_partially_deduplicated_before_shuffle(spark, small_shop, plan_of):
    assert "row_number(), 1, Partial" in plan_of(profit_by_year(spark, small_shop))


def test_year_filter_uses_partition_pruning(spark, small_shop, plan_of):
    assert re.search(
        r"PartitionFilters: .*year#\d+ = 2023",
        plan_of(fact_year_slice(spark, small_shop)),
    )


def test_small_dimensions_are_broadcast(spark, small_shop, plan_of):
    assert set(re.findall(r"\w+Join\b", plan_of(project_fact(spark, small_shop)))) == {
        "BroadcastHashJoin"
    }


def test_huge_dimension_uses_sort_merge_join(spark, plan_of):
    plan = plan_of(lookup_join(spark.range(10), spark.range(10**12), "id"))
    assert set(re.findall(r"\w+Join\b", plan)) == {"SortMergeJoin"}


@pytest.mark.usefixtures("without_broadcasts")
def test_large_dimensions_use_shuffled_hash_join_with_salted_guest_account(
    spark, large_shop, plan_of
):
    plan = plan_of(project_fact(spark, large_shop))
    assert re.search(
        r"ShuffledHashJoin\nLeft keys \[2\]: \[customer_id#\d+, _salt", plan
    )


@pytest.mark.parametrize(
    "job",
    ["project_fact", "clean_names", "profit_rollup", "repair_order_keys", "scan_json"],
)
def test_plan_avoids_python_udfs_and_non_equi_joins(spark, small_shop, plan_of, job):
    assert not re.search(
        "Python|MapInArrow|Cartesian|NestedLoop", plan_of(JOBS[job](spark, small_shop))
    )


@pytest.fixture
def samples(spark, monkeypatch):
    """Record each DataFrame that sample() is called on during a test."""
    sampled_dfs, df_class = [], type(spark.range(0))
    original_sample = df_class.sample
    monkeypatch.setattr(
        df_class,
        "sample",
        lambda df, *args, **kwargs: sampled_dfs.append(df)
        or original_sample(df, *args, **kwargs),
    )
    return sampled_dfs


@pytest.mark.usefixtures("without_broadcasts")
def test_both_fact_join_keys_are_sampled_in_one_pass(spark, small_shop, samples):
    project_fact(spark, small_shop)
    assert len(samples) == 1


@pytest.mark.usefixtures("without_broadcasts")
def test_edges_are_not_resampled_across_iterations(spark, samples):
    graph = CooccurrenceGraph(
        Baskets(
            spark.range(60).selectExpr("floor(sqrt(id)) AS basket", "id % 20 AS item"),
            "basket",
            "item",
        )
    )
    samples.clear()
    for _ in range(3):
        graph.with_inflow(graph.items(), lit(1))
    assert len(samples) == 2


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "job", ["profit_by_year_category", "profit_rollup", "monthly_profit_trend"]
)
def test_profit_is_aggregated_before_product_join(
    spark, small_shop, plan_of, samples, job
):
    plan = plan_of(JOBS[job](spark, small_shop))
    assert (
        re.search(
            r"HashAggregate\nInput .*\nKeys \[2\]: \[[^,]+, product_id#\d+\]", plan
        )
        and not samples
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_order_line_deduplication_adds_no_extra_shuffle(
    spark, shop_of, shuffled_columns
):
    lines = [
        make_order_line(n, "A", customer_id="C1" if n % 4 else None) for n in range(400)
    ]
    data_dir = shop_of(
        raw_orders=lines * 2,
        raw_customers=[make_customer("C1")],
        raw_products=[make_product("P1")],
    )
    fact_df = order_line_fact(spark, data_dir)
    assert sum("price" in columns for columns in shuffled_columns) == 2
    expected = [(n, "Ann Lee" if n % 4 else None, "Office") for n in range(400)]
    assert (
        sorted(fact_df.select("row_id", "customer_name", "category").collect())
        == expected
    )
