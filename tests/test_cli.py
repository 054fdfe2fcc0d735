"""End-to-end CLI tests covering the warehouse lifecycle. All shop and customer data is synthetic."""

import json
import re
from pathlib import Path

import pyarrow.orc as orc
import pyarrow.parquet as pq
import pytest

from salesmart.cli import main
from salesmart.jobs import JOBS
from tests.building import (
    make_arrow_table,
    make_correction,
    make_customer,
    make_order_line,
    make_product,
    make_sheet_xml,
    update,
    make_workbook,
    write_files,
)


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner bound to one warehouse. Each call first drops its catalog entries to simulate a new process."""

    def run(name, *flags, **options):
        spark.sql("DROP DATABASE IF EXISTS command_line CASCADE")
        all_options = {
            "warehouse": tmp_path / "warehouse",
            "database": "command_line",
            **options,
        }
        main(
            [
                name,
                *[f"--{option}={value}" for option, value in all_options.items()],
                *flags,
            ]
        )

    return run


def read_exported_lines(output_dir, report):
    return [
        row
        for part in sorted((output_dir / report).glob("*.csv"))
        for row in part.read_text().splitlines()
    ]


def test_lists_every_job_with_description(capsys):
    main(["list"])
    entries = [
        row.split(maxsplit=1)
        for row in capsys.readouterr().out.splitlines()
        if row.startswith(" ")
    ]
    assert [name for name, _ in entries] == list(JOBS)


def test_readme_describes_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"- `{name}`: " not in readme] == []


@pytest.mark.usefixtures("spark")
def test_run_writes_job_output(shop_of, tmp_path):
    main(
        [
            "run",
            "--job=profit_by_year",
            f"--data={shop_of(raw_orders=[make_order_line(1, 'A')])}",
            f"--output={tmp_path}/result",
        ]
    )
    assert pq.read_table(tmp_path / "result").to_pylist() == [
        {"year": 2023, "total_profit": 1.0}
    ]


def test_check_refresh_correct_and_export_end_to_end(
    command, shop_of, tmp_path, capsys
):
    order = {
        "Row ID": 1,
        "Order ID": "A",
        "Order Date": "1/2/2022",
        "Customer ID": "C2",
        "Profit": 12345678.005,
    }
    sheet = make_sheet_xml(["Customer ID", "Customer Name"], ["C1", "Ann Lee"])
    unreadable_files = {
        "cut off.json": "[{",
        "nothing.json": "",
        "_x.json": json.dumps(order),
    }
    source_dirs = {
        "orders": write_files(
            tmp_path / "orders", {"a.json": json.dumps(order), **unreadable_files}
        ),
        "products": write_files(
            tmp_path / "products",
            {"a.csv": "Product ID,Category,Sub-Category\nP1,Office,Pens"},
        ),
        "customers": write_files(
            tmp_path / "customers", {"a.xlsx": make_workbook({"WorkSheet": sheet})}
        ),
    }
    changes_dir = shop_of(
        raw_orders=[make_order_line(3, "late", order_date="1/1/2021")],
        order_corrections=[make_correction(1, "B", profit=2.0)],
        customer_updates=[update(1, "C2", "Bo Ray")],
    )
    command("check", **source_dirs)
    statuses = re.findall(r"\| *([^|]+\.json)\| *(\w+)", capsys.readouterr().out)
    assert dict(statuses) == {
        "cut off.json": "malformed",
        "nothing.json": "empty",
        "_x.json": "hidden",
    }
    command("refresh", **source_dirs)
    command("correct-orders", data=changes_dir)
    command("update-customers", data=changes_dir)
    command("backfill", data=changes_dir, year=2021)
    command("export", output=tmp_path / "reports")
    assert read_exported_lines(tmp_path / "reports", "customer_year") == [
        "customer_id,customer_name,year,total_profit",
        "C2,Bo Ray,2022,12345678.01",
        "C1,Ann Lee,2023,2.00",
        "C1,Ann Lee,2021,1.00",
    ]
    assert "2022,null,12345678.01" in read_exported_lines(
        tmp_path / "reports", "year_category"
    )


def test_refresh_applies_source_options_and_erasure_removes_pii(
    spark, command, shop_of, tmp_path, capsys
):
    orders = [
        {"Order ID": key, "Customer ID": key, "Product ID": "P1", "Profit": 1.5}
        for key in ("C1", "C2")
    ]
    sheet = make_sheet_xml(
        ["Customer ID", "Customer Name"], ["C1", "Ann Lee"], ["C2", "Bo Ray"]
    )
    source_dirs = {
        "orders": write_files(
            tmp_path / "orders", {"a.json": "\n".join(map(json.dumps, orders))}
        ),
        "products": write_files(
            tmp_path / "products", {"a.csv": 'a,b,c\nP1,"5"", or \\",Pens'}
        ),
        "customers": write_files(
            tmp_path / "customers", {"a.xlsx": make_workbook({"Draft": sheet})}
        ),
    }
    command(
        "refresh",
        "--table-format=orc",
        "--json-lines",
        '--csv-escape="',
        "--sheets",
        "Final",
        "Draft",
        **source_dirs,
    )
    fact_df = spark.table("command_line.detailed_orders").select(
        "customer_name", "category"
    )
    assert sorted(fact_df.collect()) == [
        ("Ann Lee", '5", or \\'),
        ("Bo Ray", '5", or \\'),
    ]
    command("log", "--table-format=orc")
    assert capsys.readouterr().out.count("succeeded") == 7

    command(
        "erase-customers",
        "--table-format=orc",
        data=shop_of(raw_orders=[make_order_line(1, "C1")]),
        since="2023-03-06",
    )
    command("export", "--table-format=orc", output=tmp_path / "reports")
    assert read_exported_lines(tmp_path / "reports", "customer")[1:] == [
        "C1,Ann Lee,1.50",
        "C2,null,1.50",
    ]
    warehouse_dump = str(
        [
            orc.read_table(path).to_pylist()
            for path in (tmp_path / "warehouse").rglob("*.orc")
        ]
    )
    assert warehouse_dump.count("Ann Lee") == 4 and "Bo Ray" not in warehouse_dump


def test_follow_runs_every_stream(spark, command, tmp_path):
    tables = {
        "raw_orders": [make_order_line(1, "A")],
        "raw_customers": [make_customer("C1")],
        "raw_products": [make_product("P1")],
        "order_corrections": [make_correction(1, "A")],
        "customer_updates": [update(1, "C2")],
    }
    for name, rows in tables.items():
        pq.write_to_dataset(
            make_arrow_table(name, rows), tmp_path / "data" / f"{name}.parquet"
        )
    command("refresh-from-tables", data=tmp_path / "data")
    command(
        "follow",
        stream="order-files",
        data=write_files(tmp_path / "inbox", {"a.json": '{"Row ID": 1}'}),
    )
    for stream in (
        "fact",
        "customers",
        "category-profit",
        "customer-profit",
        "weekly-profit",
        "quick-changes",
    ):
        command("follow", stream=stream, data=tmp_path / "data")
    expected = {
        "live_orders": 1,
        "live_detailed_orders": 1,
        "refined_customers": 2,
        "live_profit_by_year_category": 1,
        "live_profit_by_customer_year": 1,
        "live_weekly_profit": 7,
        "quick_corrections": 1,
    }
    assert {
        name: spark.table(f"command_line.{name}").count() for name in expected
    } == expected
