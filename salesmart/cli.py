"""Retail sales analytics on Spark: keep a warehouse up to date, and run reports, checks and models."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.changes.customers import apply_updates, backfill_late_arriving_customers
from salesmart.changes.erasure import (
    PII_TABLES,
    active_customers,
    erase_inactive_customer_pii,
)
from salesmart.changes.orders import backfill_year
from salesmart.changes.summary import correct_fact_and_summary
from salesmart.jobs import JOBS, JOBS_BY_TOPIC
from salesmart.plans.dimensions import PRODUCT_DIMENSION
from salesmart.plans.fact import ORDER_FACT
from salesmart.plans.landing import Feeds, configure_feeds
from salesmart.plans.refresh import compute_control_totals, refresh, refresh_from_files
from salesmart.plans.run_log import REFRESH_LOG
from salesmart.plans.summary import rebuild_summary_years, write_profit_summary
from salesmart.quality.deliveries import validate_files
from salesmart.reports.export import export_reports
from salesmart.session import build_session
from salesmart.sources import read_table, stream_table
from salesmart.sources.files import UNREADABLE_STATUSES, list_all_files, stream_files
from salesmart.sources.workbooks import DEFAULT_SHEETS
from salesmart.storage import Warehouse
from salesmart.streaming.landing import land_arriving_orders
from salesmart.streaming.matches import match_quick_corrections
from salesmart.streaming.sinks import run_stream
from salesmart.streaming.totals import (
    maintain_corrected_customer_profit,
    maintain_profit_by_year_category,
)
from salesmart.streaming.upserts import (
    LIVE_ORDER_FACT,
    maintain_customer_dimension,
    maintain_order_fact,
)
from salesmart.streaming.windows import maintain_weekly_profit

STREAMS = (
    "order-files",
    "fact",
    "customers",
    "category-profit",
    "customer-profit",
    "weekly-profit",
    "quick-changes",
)

# A command's options are derived from its function signature. Parameters without a default are required.
_OPTIONS = {
    "warehouse": {"help": "folder that holds the tables"},
    "data": {"help": "folder that holds the input"},
    "orders": {"help": "JSON order files: a file, a folder or a glob pattern"},
    "products": {"help": "CSV product files"},
    "customers": {"help": "XLSX customer workbooks"},
    "output": {"help": "folder to write to"},
    "job": {
        "choices": JOBS,
        "metavar": "JOB",
        "help": "a job named by the command list",
    },
    "stream": {"choices": STREAMS, "help": "what to keep current"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "year": {"type": int, "help": "year of the order date"},
    "infer": {
        "action": "store_true",
        "help": "keep every column of the files, with inferred types",
    },
    "cache": {
        "action": "store_true",
        "help": "hold the fact in memory while the reports are made",
    },
    "run_id": {
        "help": "repeat this after a stop to skip the tables that were finished"
    },
    "since": {
        "type": date.fromisoformat,
        "help": "customers without a line entered from this day on (UTC) are erased",
    },
}
# Additional options for commands that take these parameters.
_EXTRA_OPTIONS = {
    "warehouse": {
        "database": {
            "default": "salesmart",
            "help": "name of the warehouse in the catalog",
        },
        "table_format": {
            "default": "parquet",
            "help": "format of the tables' files, such as parquet or orc",
        },
    },
    "feeds": {
        "json_lines": {
            "action": "store_true",
            "help": "the order files have one object on each line",
        },
        "csv_escape": {
            "default": "\\",
            "help": "what escapes a quote in the product files; a quote if they double it",
        },
        "sheets": {
            "nargs": "+",
            "default": DEFAULT_SHEETS,
            "help": "the customers' sheet, and others to fall back on",
        },
    },
}


def list_jobs() -> None:
    """List the jobs that can be run on a folder of raw tables."""
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:<34}{_get_docstring_summary(job)}")


def run_job(
    spark: SparkSession, job: str, data: str, output: str | None = None
) -> None:
    """Run one job on a folder of raw tables. Show its first rows, or write all as Parquet to a new folder."""
    result = JOBS[job](spark, data)
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def check(
    warehouse: Warehouse, orders: str, products: str, customers: str, feeds: Feeds
) -> None:
    """Count the delivered files by status, and copy the unreadable ones to the table quarantined_files."""
    file_listings = [
        list_all_files(warehouse.spark, path) for path in (orders, products, customers)
    ]
    file_statuses = validate_files(warehouse, dict(zip(feeds, file_listings)))
    _show(
        file_statuses.groupBy("source_table", "status")
        .count()
        .orderBy("source_table", "status")
    )
    _show(
        file_statuses.filter(file_statuses["status"].isin(*UNREADABLE_STATUSES))
        .drop("n_records")
        .orderBy("source_table", "file_name")
    )


def refresh_files(
    warehouse: Warehouse,
    orders: str,
    products: str,
    customers: str,
    feeds: Feeds,
    infer: bool = False,
    run_id: str | None = None,
) -> None:
    """Rebuild all seven tables from delivered files."""
    refresh_from_files(
        warehouse, orders, products, customers, feeds, infer, run_id, logged=True
    )
    _show(compute_control_totals(warehouse))


def refresh_tables(warehouse: Warehouse, data: str, run_id: str | None = None) -> None:
    """Rebuild all seven tables from raw Parquet tables."""
    inputs = [
        read_table(warehouse.spark, data, name)
        for name in ("raw_orders", "raw_products", "raw_customers")
    ]
    refresh(warehouse, *inputs, run_id=run_id, logged=True)
    _show(compute_control_totals(warehouse))


def show_log(warehouse: Warehouse) -> None:
    """Show the latest steps of past refreshes."""
    _show(warehouse.table(REFRESH_LOG).orderBy("started_at", ascending=False))


def export(warehouse: Warehouse, output: str, cache: bool = False) -> None:
    """Write the four profit reports as ordered CSV, replacing an earlier export."""
    with warehouse.cached(ORDER_FACT) if cache else nullcontext():
        export_reports(warehouse.table(ORDER_FACT), output)


def correct_orders(warehouse: Warehouse, data: str) -> None:
    """Merge order corrections into the fact and the profit aggregate."""
    correct_fact_and_summary(
        warehouse, read_table(warehouse.spark, data, "order_corrections")
    )
    _show(compute_control_totals(warehouse))


def update_customers(warehouse: Warehouse, data: str) -> None:
    """Apply customer updates to the dimension, and backfill orders with late-arriving customers."""
    updates = read_table(warehouse.spark, data, "customer_updates")
    outcomes = apply_updates(warehouse, updates)
    backfill_late_arriving_customers(warehouse, updates)
    write_profit_summary(warehouse)
    _show(outcomes.groupBy("outcome").count())


def backfill(warehouse: Warehouse, data: str, year: int) -> None:
    """Rebuild one year of the fact and the profit aggregate from the raw orders."""
    yearly_totals = backfill_year(
        warehouse, read_table(warehouse.spark, data, "raw_orders"), year
    )
    rebuild_summary_years(warehouse, [year])
    _show(yearly_totals.orderBy("year"))


def erase(warehouse: Warehouse, data: str, since: date) -> None:
    """Erase the names and contact details of customers without recent orders. This can't be undone."""
    active_ids = active_customers(
        read_table(warehouse.spark, data, "raw_orders"),
        datetime.combine(since, time(), UTC),
    )
    erase_inactive_customer_pii(
        warehouse, active_ids, [*PII_TABLES, *filter(warehouse.has, [LIVE_ORDER_FACT])]
    )
    _show(compute_control_totals(warehouse))


def follow(
    warehouse: Warehouse, stream: str, data: str, every: str | None = None
) -> None:
    """Bring a live table up to date with the files that have arrived since its stream last ran."""
    spark = warehouse.spark
    read_stream = partial(stream_table, warehouse.spark, data)
    match stream:
        case "order-files":
            start_query = partial(land_arriving_orders, stream_files(spark, data))
        case "fact":
            start_query = partial(maintain_order_fact, read_stream("raw_orders"))
        case "customers":
            start_query = partial(
                maintain_customer_dimension, read_stream("customer_updates")
            )
        case "category-profit":
            start_query = partial(
                maintain_profit_by_year_category, read_stream("raw_orders")
            )
        case "customer-profit":
            orders = warehouse.table(ORDER_FACT)
            start_query = partial(
                maintain_corrected_customer_profit,
                read_stream("order_corrections"),
                orders,
            )
        case "weekly-profit":
            products = warehouse.table(PRODUCT_DIMENSION)
            historical_lines = read_table(spark, data, "raw_orders")
            start_query = partial(
                maintain_weekly_profit,
                read_stream("raw_orders"),
                products,
                historical_lines,
            )
        case "quick-changes":
            start_query = partial(
                match_quick_corrections,
                read_stream("raw_orders"),
                read_stream("order_corrections"),
            )
        case _:
            raise ValueError(f"There is no stream {stream}")
    run_stream(
        spark,
        partial(
            start_query, warehouse, trigger={"processingTime": every} if every else None
        ),
    )


COMMANDS = {
    "list": list_jobs,
    "run": run_job,
    "check": check,
    "refresh": refresh_files,
    "refresh-from-tables": refresh_tables,
    "log": show_log,
    "export": export,
    "correct-orders": correct_orders,
    "update-customers": update_customers,
    "backfill": backfill,
    "erase-customers": erase,
    "follow": follow,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark's own settings come from ``spark-submit`` or its configuration files."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    command = COMMANDS[options.pop("command")]
    if "warehouse" in options:
        warehouse_args = map(options.pop, _EXTRA_OPTIONS["warehouse"])
        options["warehouse"] = Warehouse(
            build_session(), options["warehouse"], *warehouse_args
        )
    if "sheets" in options:
        options["feeds"] = configure_feeds(
            **{name: options.pop(name) for name in _EXTRA_OPTIONS["feeds"]}
        )
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = build_session()
    command(**options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=_get_docstring_summary(function),
        )
        for option, parameter in inspect.signature(function).parameters.items():
            if option in _OPTIONS:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    required=required,
                    **_OPTIONS[option],
                )
            for extra_option, settings in _EXTRA_OPTIONS.get(option, {}).items():
                subparser.add_argument(
                    f"--{extra_option.replace('_', '-')}", **settings
                )
    return parser


def _get_docstring_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _show(df: DataFrame) -> None:
    df.show(40, truncate=60)
