"""Tests for incremental table updates: affected rows and partitions, and idempotency."""

import pytest

from salesmart.changes.customers import apply_updates, backfill_late_arriving_customers
from salesmart.changes.orders import backfill_year, merge_corrections
from salesmart.changes.summary import correct_fact_and_summary
from salesmart.plans.dimensions import CUSTOMER_DIMENSION
from salesmart.plans.fact import ORDER_FACT, build_scratch_warehouse
from salesmart.plans.shop import Shop
from salesmart.plans.summary import PROFIT_SUMMARY, write_profit_summary
from tests.building import (
    make_correction,
    make_customer,
    make_df,
    make_order_line,
    make_product,
    update,
)
from tests.comparing import assert_same_rows, files_by_year

LINES = [
    make_order_line(1, "A", order_date="1/1/2021", profit=1.0),
    make_order_line(2, "B", order_date="1/1/2022", profit=2.0),
    make_order_line(3, "C", order_date="1/1/2023", profit=4.0, customer_id="C9"),
    make_order_line(4, "D", order_date=None, profit=8.0),
]
CORRECTIONS = [
    make_correction(1, "B", is_cancelled=True),
    make_correction(2, "B", order_date="1/1/2023", profit=-4.0, customer_id="C9"),
    make_correction(3, "D", is_cancelled=True),
    make_correction(4, "E", order_date="1/1/2025", profit=16.0),
    make_correction(5, None),
]


@pytest.fixture
def stocked(spark, shop_of):
    data_dir = shop_of(
        raw_orders=LINES,
        raw_customers=[make_customer("C1")],
        raw_products=[make_product("P1")],
    )
    return build_scratch_warehouse(Shop(spark, data_dir))


def collect_table_rows(warehouse, table, *columns):
    return warehouse.table(table).select(*columns).collect()


def test_merge_upserts_and_deletes_orders_without_rewriting_other_partitions(
    spark, stocked
):
    files_before = files_by_year(stocked.table(ORDER_FACT))["2021"]
    for _ in range(2):
        merge_corrections(stocked, make_df(spark, "order_corrections", CORRECTIONS))
        expected = [
            ("A", 2021, 1.0),
            ("B", 2023, -4.0),
            ("C", 2023, 4.0),
            ("E", 2025, 16.0),
        ]
        assert_same_rows(
            collect_table_rows(stocked, ORDER_FACT, "order_id", "year", "profit"),
            expected,
        )
    assert files_by_year(stocked.table(ORDER_FACT))["2021"] == files_before


def test_summary_update_drops_empty_groups_keeps_zero_totals_and_is_idempotent(
    spark, stocked
):
    files_before = files_by_year(write_profit_summary(stocked))["2021"]
    for _ in range(2):
        correct_fact_and_summary(
            stocked, make_df(spark, "order_corrections", CORRECTIONS)
        )
        expected = [(2021, "C1", 1.0), (2023, "C9", 0.0), (2025, "C1", 16.0)]
        assert_same_rows(
            collect_table_rows(
                stocked, PROFIT_SUMMARY, "year", "customer_id", "total_profit"
            ),
            expected,
        )
    assert files_by_year(stocked.table(PROFIT_SUMMARY))["2021"] == files_before


@pytest.mark.usefixtures("without_broadcasts")
def test_summary_update_shuffles_stored_totals_once(spark, stocked, shuffled_columns):
    write_profit_summary(stocked)
    shuffled_columns.clear()
    affected_df = correct_fact_and_summary(
        stocked, make_df(spark, "order_corrections", CORRECTIONS)
    )
    group_shuffles = [
        columns
        for columns in shuffled_columns
        if columns & {"year", "group"} and "order_id" not in columns
    ]
    assert len(group_shuffles) == 1
    expected = [(2022, 2.0), (2023, 4.0), (2025, None), (None, 8.0)]
    assert_same_rows(
        affected_df.select("group.year", "previous_profit").collect(), expected
    )


def test_backfill_loads_late_orders_for_target_year_only(spark, stocked):
    files_before = files_by_year(stocked.table(ORDER_FACT))
    late_lines = [
        make_order_line(5, "F", profit=32.0),
        make_order_line(6, "G", order_date="1/1/2022"),
        make_order_line(7, "A", profit=64.0),
    ]
    metrics_df = backfill_year(
        stocked, make_df(spark, "raw_orders", LINES + late_lines), 2023
    )
    expected = [
        (2021, 1, 1, 1.0, 1.0),
        (2022, 1, 1, 2.0, 2.0),
        (2023, 1, 2, 4.0, 36.0),
        (None, 1, 1, 8.0, 8.0),
    ]
    assert_same_rows(metrics_df.collect(), expected)
    files_after = files_by_year(stocked.table(ORDER_FACT))
    assert [
        year for year in files_before if files_before[year] != files_after[year]
    ] == ["2023"]


def test_customer_upsert_is_idempotent(spark, stocked):
    updates_df = make_df(
        spark,
        "customer_updates",
        [update(2, "C1", "Bo Ray!"), update(1, "C1"), update(3, "C2")],
    )
    assert dict(apply_updates(stocked, updates_df).collect()) == {
        "C1": "updated",
        "C2": "inserted",
    }
    assert apply_updates(stocked, updates_df).isEmpty()
    names = collect_table_rows(
        stocked, CUSTOMER_DIMENSION, "customer_id", "customer_name"
    )
    assert_same_rows(names, [("C1", "Bo Ray"), ("C2", "Ann Lee")])


def test_late_arriving_customers_backfill_only_unmatched_orders(spark, stocked):
    updates_df = make_df(
        spark,
        "customer_updates",
        [update(1, "C9", "Bo Ray"), update(2, "C1", "New Name")],
    )
    assert_same_rows(
        backfill_late_arriving_customers(stocked, updates_df).collect(), [("C",)]
    )
    assert backfill_late_arriving_customers(stocked, updates_df).isEmpty()
    expected = [("A", "Ann Lee"), ("B", "Ann Lee"), ("C", "Bo Ray"), ("D", "Ann Lee")]
    assert_same_rows(
        collect_table_rows(stocked, ORDER_FACT, "order_id", "customer_name"), expected
    )
