"""Tests on small synthetic datasets with hand-calculated expected results."""

import pytest
from pyspark.errors import PySparkException

from salesmart.changes.impact import correction_impact
from salesmart.quality.deliveries import duplicate_input_files
from salesmart.quality.keys import repair_order_keys
from salesmart.quality.reconciliation import profit_reconciliation
from salesmart.reports.customers import customer_profit_bridge
from salesmart.reports.profit import profit_by_year
from tests.building import make_correction, make_customer, make_order_line, make_product
from tests.comparing import assert_same_rows


def test_correction_impact_reports_profit_changes_by_year(spark, shop_of):
    data_dir = shop_of(
        raw_orders=[
            make_order_line(1, "A", profit=10.0),
            make_order_line(2, "B", profit=20.0),
            make_order_line(3, "C", profit=40.0),
        ],
        order_corrections=[
            make_correction(1, "A", profit=99.0),
            make_correction(2, "A", profit=13.0),
            make_correction(3, "B", order_date="1/1/2024", profit=21.0),
            make_correction(4, "C", is_cancelled=True),
            make_correction(5, "new", profit=5.0),
            make_correction(6, "never there", is_cancelled=True),
        ],
    )
    expected = [
        (2023, "amended", 1, 3.0),
        (2023, "moved_out", 1, -20.0),
        (2024, "moved_in", 1, 21.0),
        (2023, "cancelled", 1, -40.0),
        (2023, "added", 1, 5.0),
    ]
    assert_same_rows(correction_impact(spark, data_dir).collect(), expected)


def test_profit_bridge_classifies_customers_year_over_year(spark, shop_of):
    orders = [
        ("C1", 2021, 1.0),
        ("C1", 2022, 2.0),
        ("C2", 2021, 4.0),
        ("C2", 2023, 8.0),
        ("C3", 2023, 16.0),
    ]
    lines = [
        make_order_line(
            n, str(n), customer_id=customer_id, order_date=f"1/1/{year}", profit=profit
        )
        for n, (customer_id, year, profit) in enumerate(orders)
    ]
    expected = [
        (2021, "new", 2, 0.0, 5.0),
        (2022, "retained", 1, 1.0, 2.0),
        (2022, "lost", 1, 4.0, 0.0),
        (2023, "returned", 1, 0.0, 8.0),
        (2023, "new", 1, 0.0, 16.0),
        (2023, "lost", 1, 2.0, 0.0),
    ]
    assert_same_rows(
        customer_profit_bridge(spark, shop_of(raw_orders=lines)).collect(), expected
    )


def test_duplicate_file_detection_is_per_feed_and_ignores_empty_files(spark, shop_of):
    data_dir = shop_of(
        order_files=[
            ("c", "[é]"),
            ("a", "[é]"),
            ("b", "[é]"),
            ("d", "[é] "),
            ("e", ""),
            ("f", ""),
            ("g", None),
        ],
        product_files=[("z", "[é]")],
    )
    expected = [("order_files", "b", "a", 4), ("order_files", "c", "a", 4)]
    assert_same_rows(duplicate_input_files(spark, data_dir).collect(), expected)


def test_foreign_key_is_repaired_only_if_match_is_unique(spark, shop_of):
    orders = [
        (" c1", "P1", 1.0),
        (" c1", "P1", 2.0),
        ("ab", "p1", 4.0),
        ("C9", "P1", 8.0),
        ("c2", "P1", 16.0),
    ]
    data_dir = shop_of(
        raw_orders=[
            make_order_line(
                n,
                f"O{n}",
                customer_id=customer_id,
                product_id=product_id,
                profit=profit,
            )
            for n, (customer_id, product_id, profit) in enumerate(orders)
        ],
        raw_customers=[
            make_customer("C1"),
            make_customer("Ab"),
            make_customer("AB"),
            make_customer("C2", None),
        ],
        raw_products=[make_product("P1")],
    )
    expected = [
        ("customer", " c1", "C1", 1, 2, 3.0),
        ("customer", "ab", None, 2, 1, 4.0),
    ]
    assert_same_rows(
        repair_order_keys(spark, data_dir).collect(),
        [*expected, ("product", "p1", "P1", 1, 1, 4.0)],
    )


def test_reconciliation_preserves_extreme_profit_values(spark, shop_of):
    lines = [
        make_order_line(1, "A", profit=1e25),
        make_order_line(2, "B"),
        make_order_line(3, "A", profit=1e-20),
        *[make_order_line(4, "A", profit=0.0)] * 2500,
    ]
    totals_by_outcome = {
        row.fate: row[2:]
        for row in profit_reconciliation(spark, shop_of(raw_orders=lines)).collect()
    }
    assert totals_by_outcome == {
        "kept": (2, 1e25, 1e25),
        "extra_line": (2, 1e-20, 0.0),
        "repeat": (2499, 0.0, 0.0),
    }


def test_amount_overflow_fails_job(spark, shop_of):
    with pytest.raises(PySparkException, match="1.0E36 is too large"):
        profit_by_year(
            spark, shop_of(raw_orders=[make_order_line(1, "A", profit=1e36)])
        ).collect()
