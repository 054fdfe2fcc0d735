"""The full refresh, which builds seven tables from three inputs."""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from salesmart.functions import total
from salesmart.operators.headers import lowercase_column_names
from salesmart.operators.records import sortable_columns
from salesmart.plans.dimensions import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    REQUIRED_CUSTOMER_COLUMNS,
    REQUIRED_PRODUCT_COLUMNS,
    customer_dimension,
    product_dimension,
)
from salesmart.plans.fact import ORDER_FACT, read_dimensions
from salesmart.plans.landing import (
    CUSTOMER_FEED,
    FEEDS,
    ORDER_FEED,
    PRODUCT_FEED,
    Feeds,
)
from salesmart.plans.orders import LINE_FACT_COLUMNS, build_order_fact
from salesmart.plans.run_log import RunLog
from salesmart.plans.summary import PROFIT_SUMMARY, summarize_profit
from salesmart.reports.profit import REPORTS, union_reports
from salesmart.session import run_concurrently
from salesmart.storage import Warehouse

log = logging.getLogger(__name__)

TABLES = (
    *(feed.table for feed in FEEDS),
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    ORDER_FACT,
    PROFIT_SUMMARY,
)
PROFIT_COLUMNS = {ORDER_FACT: "profit", PROFIT_SUMMARY: "total_profit"}

# Maps each derived table to its source table and required columns. Rows missing a required value are dropped.
_SOURCES = {
    CUSTOMER_DIMENSION: (CUSTOMER_FEED.table, REQUIRED_CUSTOMER_COLUMNS),
    PRODUCT_DIMENSION: (PRODUCT_FEED.table, REQUIRED_PRODUCT_COLUMNS),
    ORDER_FACT: (ORDER_FEED.table, ("order_id",)),
    PROFIT_SUMMARY: (ORDER_FACT, ()),
}


def refresh(
    warehouse: Warehouse,
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    run_id: str | None = None,
    logged: bool = False,
) -> None:
    """Overwrite the three raw tables, the two dimensions, the order fact and the profit aggregate.

    Each table is swapped in only after it is fully written, so an interrupted refresh is safe to retry.
    A retry with the same ``run_id`` skips the tables that were already completed.
    If ``logged`` is set, each executed step is recorded in the warehouse's ``refresh_log`` table.
    """
    _refresh(
        warehouse, [lambda: orders, lambda: products, lambda: customers], run_id, logged
    )


def refresh_from_files(
    warehouse: Warehouse,
    orders_path: str,
    products_path: str,
    customers_path: str,
    feeds: Feeds = FEEDS,
    infer: bool = False,
    run_id: str | None = None,
    logged: bool = False,
) -> None:
    """Run :func:`refresh` on JSON orders, CSV products and customer workbooks.

    Each path can be a file of any size or a directory. ``feeds`` configures how they are read; see
    :func:`salesmart.plans.landing.configure_feeds`. Tables are written in the warehouse's format.
    If ``infer`` is set, the raw tables and dimensions keep every column in the source files.
    """
    paths = (orders_path, products_path, customers_path)
    readers = [
        partial(feed.read, warehouse.spark, path, infer)
        for feed, path in zip(feeds, paths)
    ]
    _refresh(warehouse, readers, run_id, logged)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts for all seven tables, plus the fact and aggregate profit totals, which must reconcile."""
    table_totals = [
        warehouse.table(table_name).agg(
            lit(table_name).alias("table_name"),
            count("*").alias("n_rows"),
            total(PROFIT_COLUMNS.get(table_name, lit(None))).alias("total_profit"),
        )
        for table_name in TABLES
    ]
    return reduce(DataFrame.unionByName, table_totals)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all seven tables from the source files and run the four profit reports on the order fact."""
    warehouse = Warehouse.scratch(spark)
    input_dirs = run_concurrently(
        spark, *[partial(feed.unpack, spark, data_dir) for feed in FEEDS]
    )
    refresh_from_files(warehouse, *input_dirs)
    fact_table_name = warehouse.sql_name(ORDER_FACT)
    return union_reports(
        {report.name: spark.sql(report.sql(fact_table_name)) for report in REPORTS}
    )


def _refresh(
    warehouse: Warehouse,
    readers: Sequence[Callable[[], DataFrame]],
    run_id: str | None,
    logged: bool,
) -> None:
    run_log = RunLog(warehouse) if logged else None

    def write_table(
        name: str, build: Callable[[], DataFrame], **write_options: object
    ) -> DataFrame:
        if run_id is not None and warehouse.written_by(name, run_id):
            log.info("Keeping %s, which run %s has already written", name, run_id)
            return warehouse.table(name)
        with (
            run_log.step(name, *_SOURCES.get(name, (name,)))
            if run_log
            else nullcontext()
        ):
            return warehouse.replace(name, build(), run_id=run_id, **write_options)

    def ingest_and_refine(
        read: Callable[[], DataFrame],
        name: str,
        refine: Callable[[DataFrame], DataFrame],
    ) -> None:
        raw_df = write_table(_SOURCES[name][0], read)
        write_table(name, lambda: refine(raw_df))

    read_orders, read_products, read_customers = readers
    run_concurrently(
        warehouse.spark,
        lambda: write_table(ORDER_FEED.table, read_orders),
        lambda: ingest_and_refine(read_products, PRODUCT_DIMENSION, product_dimension),
        lambda: ingest_and_refine(
            read_customers, CUSTOMER_DIMENSION, customer_dimension
        ),
    )
    fact = write_table(
        ORDER_FACT,
        lambda: _build_fact_from_raw_orders(warehouse),
        partition_by=["year"],
    )
    write_table(
        PROFIT_SUMMARY,
        lambda: summarize_profit(fact),
        partition_by=["year"],
        keep_schema=True,
    )


def _build_fact_from_raw_orders(warehouse: Warehouse) -> DataFrame:
    """Build the order fact, using the other columns as tie-breakers since ``row_id`` may be missing or duplicated."""
    orders = lowercase_column_names(warehouse.table(ORDER_FEED.table))
    order_by = sorted(sortable_columns(orders), key=lambda name: name != "row_id")
    # Sort keys after the last fact column cannot affect the output row, so drop them to shuffle less data.
    while order_by[-1] not in LINE_FACT_COLUMNS:
        order_by.pop()
    return build_order_fact(orders, *read_dimensions(warehouse), order_by)
