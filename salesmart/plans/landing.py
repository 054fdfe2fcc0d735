"""Landing layer: ingest source files into raw tables, changing only their headers."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit, lower, posexplode
from pyspark.sql.types import StringType

from salesmart.functions.columns import quoted
from salesmart.session import run_concurrently
from salesmart.sources.archives import read_archive, unpack
from salesmart.sources.csv_files import CsvFormat
from salesmart.sources.json_files import JsonFormat
from salesmart.sources.schemas import FileFormat, as_struct
from salesmart.sources.tables import CUSTOMER_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA
from salesmart.sources.workbooks import DEFAULT_SHEETS, WorkbookFormat
from salesmart.storage import Warehouse

_DESCRIPTION_SCHEMA = "table_name string, column_name string, data_type string, n_rows bigint, n_filled bigint"


@dataclass(frozen=True)
class Feed:
    """A source feed, defined by its target raw table, archive, schema and file format."""

    table: str
    archive: str
    schema: str
    file_format: FileFormat

    def read(self, spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
        """Load all readable files using the feed's schema, or with all their columns if ``infer`` is set.

        Ids, dates and the feed's other string columns stay strings even with schema inference, so that
        ``2023.10`` is not read as ``2023.1``.
        """
        string_columns = {
            field.name
            for field in as_struct(self.schema)
            if field.dataType == StringType()
        }
        # Source files are small and uneven in size. Rebalance to write well-sized output files.
        return self.file_format.read(
            spark, path, None if infer else self.schema, string_columns
        ).hint("rebalance")

    def unpack(self, spark: SparkSession, data_dir: str) -> str:
        """Extract the feed's archived files to a scratch directory and return its path."""
        return unpack(read_archive(spark, data_dir, self.archive))


class Feeds(NamedTuple):
    """A shop's order, product and customer feeds."""

    orders: Feed
    products: Feed
    customers: Feed


def configure_feeds(
    json_lines: bool = False,
    csv_escape: str = "\\",
    sheets: Sequence[str] = DEFAULT_SHEETS,
) -> Feeds:
    """Create the feeds with the given JSON Lines setting, CSV escape character and worksheet names."""
    return Feeds(
        Feed("orders", "order_files", ORDER_SCHEMA, JsonFormat(json_lines)),
        Feed(
            "products",
            "product_files",
            PRODUCT_SCHEMA,
            CsvFormat(csv_escape, by_position=True),
        ),
        Feed(
            "customers",
            "customer_workbooks",
            CUSTOMER_SCHEMA,
            WorkbookFormat(tuple(sheets)),
        ),
    )


FEEDS = configure_feeds()
ORDER_FEED, PRODUCT_FEED, CUSTOMER_FEED = FEEDS


def ingest_feed(warehouse: Warehouse, feed: Feed, path: str) -> DataFrame:
    """Overwrite a feed's raw table with the records from the files at ``path``. Unreadable files are skipped."""
    return warehouse.replace(feed.table, feed.read(warehouse.spark, path))


def describe_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, the table's row count and its non-null count."""
    column_names, data_types = zip(*df.dtypes)
    non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in column_names)
    counts = df.selectExpr(
        "count(*) AS n_rows", f"array({non_null_counts_sql}) AS filled"
    )
    return counts.select(
        "n_rows", posexplode("filled").alias("position", "n_filled")
    ).select(
        lit(table_name).alias("table_name"),
        lower(get(lit(list(column_names)), "position")).alias("column_name"),
        get(lit(list(data_types)), "position").alias("data_type"),
        "n_rows",
        "n_filled",
    )


def land_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a directory of JSON order files into the raw order table and return the table."""
    return ingest_feed(
        Warehouse.scratch(spark), ORDER_FEED, ORDER_FEED.unpack(spark, data_dir)
    )


def land_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a directory of CSV product files into the raw product table and return the table."""
    return ingest_feed(
        Warehouse.scratch(spark), PRODUCT_FEED, PRODUCT_FEED.unpack(spark, data_dir)
    )


def land_customer_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a directory of customer workbooks into the raw customer table and return the table."""
    return ingest_feed(
        Warehouse.scratch(spark), CUSTOMER_FEED, CUSTOMER_FEED.unpack(spark, data_dir)
    )


def land_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three feeds with inferred schemas and describe the stored columns.

    No table is created for a feed if none of its files has a header.
    """
    warehouse = Warehouse.scratch(spark)

    def ingest_and_describe(feed: Feed) -> DataFrame:
        raw_df = feed.read(spark, feed.unpack(spark, data_dir), infer=True)
        if not raw_df.columns:
            return spark.createDataFrame([], _DESCRIPTION_SCHEMA)
        return describe_columns(feed.table, warehouse.replace(feed.table, raw_df))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *[partial(ingest_and_describe, feed) for feed in FEEDS]
        ),
    )
