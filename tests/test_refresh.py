"""End-to-end tests for the warehouse refresh."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from salesmart.plans.fact import ORDER_FACT
from salesmart.plans.landing import FEEDS, land_customer_workbooks, land_products_csv
from salesmart.plans.refresh import (
    TABLES,
    compute_control_totals,
    full_refresh,
    refresh,
    refresh_from_files,
)
from salesmart.plans.run_log import ROW_COUNT_COLUMNS, REFRESH_LOG
from salesmart.plans.summary import PROFIT_SUMMARY
from tests.building import (
    make_customer,
    make_df,
    make_order_line,
    make_product,
    make_sheet_xml,
    make_workbook,
    write_files,
)
from tests.comparing import assert_same_rows, collect_rows, sql_rows


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_reports_match_reference_sql_on_ingested_rows(spark, request, shop_of, shop):
    data_dir = request.getfixturevalue(shop)
    ingested_dir = shop_of(
        raw_orders=sql_rows("SELECT * FROM land_orders_json", data_dir),
        raw_products=collect_rows(land_products_csv(spark, data_dir)),
        raw_customers=collect_rows(land_customer_workbooks(spark, data_dir)),
    )
    expected = sql_rows(
        "SELECT * EXCLUDE line_no FROM export_profit_reports", ingested_dir
    )
    assert_same_rows(full_refresh(spark, data_dir).collect(), expected)


def test_deduplication_breaks_ties_on_other_columns_for_equal_or_null_row_ids(
    spark, shop_of
):
    records = [
        ("A", 1, 7),
        ("A", 1, 5),
        ("A", None, 1),
        ("B", None, 30),
        ("B", None, 20),
        ("B", None, None),
    ]
    orders_json = json.dumps(
        [dict(zip(("Order ID", "Row ID", "Profit"), record)) for record in records]
    )
    reports_df = full_refresh(spark, shop_of(order_files=[("a.json", orders_json)]))
    assert [row.total_profit for row in reports_df.collect()] == [25.0] * 4


def test_refresh_is_idempotent_even_with_schema_inference(spark, warehouse, small_shop):
    input_dirs = [feed.unpack(spark, small_shop) for feed in FEEDS]
    refresh_from_files(warehouse, *input_dirs)
    totals = collect_rows(compute_control_totals(warehouse))
    fact_rows = collect_rows(warehouse.table(ORDER_FACT))
    profits = {name: profit for name, _, profit in totals}
    assert (
        set(profits) == set(TABLES) and profits[ORDER_FACT] == profits[PROFIT_SUMMARY]
    )

    refresh_from_files(warehouse, *input_dirs, infer=True)
    assert_same_rows(compute_control_totals(warehouse).collect(), totals)
    assert_same_rows(warehouse.table(ORDER_FACT).collect(), fact_rows)


def test_resumed_run_skips_completed_tables_and_new_run_overwrites_them(
    spark, warehouse
):
    orders_df = make_df(spark, "raw_orders", [make_order_line(1, "A", profit=2.0)])
    products_df = make_df(spark, "raw_products", [make_product("P1")])
    customers_df = make_df(spark, "raw_customers", [make_customer("C1")])
    with pytest.raises(AnalysisException):
        refresh(
            warehouse,
            orders_df.drop("order_date"),
            products_df,
            customers_df,
            run_id="monday",
        )
    assert not warehouse.has(ORDER_FACT)

    files_before_resume = warehouse.table("refined_customers").inputFiles()
    warehouse.replace("orders", orders_df)
    refresh(warehouse, orders_df, products_df, customers_df, run_id="monday")
    assert warehouse.table("refined_customers").inputFiles() == files_before_resume
    assert warehouse.table(PROFIT_SUMMARY).first().total_profit == 2.0

    refresh(
        warehouse,
        orders_df.withColumn("profit", lit(3.0)),
        products_df,
        customers_df,
        run_id="tuesday",
    )
    assert warehouse.table(PROFIT_SUMMARY).first().total_profit == 3.0


def test_schema_inference_keeps_numeric_looking_ids_as_strings(warehouse, tmp_path):
    orders = [
        make_order_line(1, "2023.10", customer_id="7", product_id="1.10"),
        make_order_line(2, "2023.1", customer_id="GC-1"),
    ]
    sheet = make_sheet_xml(
        ["Customer ID", "Customer Name", "email", "phone", "Country"]
    )
    files = {
        "orders.json": json.dumps(orders, default=str),
        "products.csv": "Product ID,Category,Sub-Category\n1.10,Office,Pens\n1.1,Garden,Pots",
        "customers.xlsx": make_workbook(
            {"WorkSheet": sheet + '<row><c><v>7</v></c><c t="str"><v>Ann</v></c></row>'}
        ),
    }
    input_dir = write_files(tmp_path, files)
    refresh_from_files(
        warehouse, *[f"{input_dir}/{name}" for name in files], infer=True
    )
    fact_df = warehouse.table(ORDER_FACT).select(
        "order_id", "customer_name", "category"
    )
    assert_same_rows(
        fact_df.collect(), [("2023.10", "Ann", "Office"), ("2023.1", None, None)]
    )


def test_refresh_log_records_every_run_and_step_errors(spark, warehouse):
    orders_df = make_df(
        spark,
        "raw_orders",
        [
            make_order_line(1, "A"),
            make_order_line(2, "A"),
            make_order_line(3, "A"),
            make_order_line(4, None),
        ],
    )
    dimension_dfs = make_df(spark, "raw_products", [make_product("P1")]), make_df(
        spark, "raw_customers", [make_customer("C1")]
    )
    refresh(warehouse, orders_df, *dimension_dfs, logged=True)
    with pytest.raises(AnalysisException):
        refresh(
            warehouse,
            orders_df.drop("order_date").limit(2),
            *dimension_dfs,
            logged=True,
        )
    entries = {
        (row.run_no, row.table_name): row
        for row in warehouse.table(REFRESH_LOG).collect()
    }
    assert len(entries) == 13 and all(
        row.seconds > 0 and row.started_at for row in entries.values()
    )
    assert [entries[1, ORDER_FACT][name] for name in ROW_COUNT_COLUMNS] == [
        4,
        1,
        2,
        1,
        0,
    ]
    assert [entries[2, "orders"][name] for name in ROW_COUNT_COLUMNS] == [2, 0, 0, 2, 4]
    assert [key for key, row in entries.items() if row.outcome == "failed"] == [
        (2, ORDER_FACT)
    ]
    assert "order_date" in entries[2, ORDER_FACT].error


@pytest.mark.usefixtures("without_broadcasts")
def test_order_line_shuffles_exclude_entered_at_and_customer_name(
    spark, warehouse, shuffled_columns
):
    orders_df = make_df(
        spark,
        "raw_orders",
        [make_order_line(2, "A"), make_order_line(1, "A", profit=3.0)],
    )
    products_df = make_df(spark, "raw_products", [make_product("P1")])
    customers_df = make_df(spark, "raw_customers", [make_customer("C1")])
    refresh(warehouse, orders_df, products_df, customers_df)
    line_shuffles = [columns for columns in shuffled_columns if "price" in columns]
    assert line_shuffles and not any(
        columns & {"entered_at", "customer_name"} for columns in line_shuffles
    )
    assert collect_rows(
        warehouse.table(ORDER_FACT).select("customer_name", "profit")
    ) == [("Ann Lee", 3.0)]
