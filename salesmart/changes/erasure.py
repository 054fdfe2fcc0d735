"""Erase the PII (names and contact details) of inactive customers."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from salesmart.functions import total
from salesmart.functions.columns import quoted
from salesmart.operators.lookup import lookup_join
from salesmart.operators.records import union_with_source_label
from salesmart.plans.dimensions import CUSTOMER_DIMENSION
from salesmart.plans.fact import ORDER_FACT, build_scratch_warehouse
from salesmart.plans.landing import CUSTOMER_FEED
from salesmart.plans.refresh import PROFIT_COLUMNS
from salesmart.plans.shop import Shop
from salesmart.plans.summary import PROFIT_SUMMARY, write_profit_summary
from salesmart.session import run_concurrently
from salesmart.storage import Warehouse
from salesmart.storage.scratch import materialize

PII_COLUMNS = ("customer_name", "email", "phone", "address")
PII_TABLES = (CUSTOMER_FEED.table, CUSTOMER_DIMENSION, ORDER_FACT, PROFIT_SUMMARY)


def active_customers(order_lines: DataFrame, since: datetime) -> DataFrame:
    """Return each non-null ``customer_id`` with an order line entered at or after ``since``, flagged ``is_active``."""
    recent_lines = order_lines.filter(
        (col("entered_at") >= lit(since)) & col("customer_id").isNotNull()
    )
    return materialize(
        recent_lines.select("customer_id", lit(True).alias("is_active")).distinct()
    )


def erase_inactive_customer_pii(
    warehouse: Warehouse, active_ids: DataFrame, tables: Sequence[str] = PII_TABLES
) -> None:
    """Set the PII columns to null in all rows of ``tables`` that don't belong to :func:`active_customers`.

    No rows are deleted and no other values change, so the operation is idempotent. Previous table versions are
    also purged, so that no erased value remains in their files.
    """

    def erase_table_pii(table: str) -> None:
        existing = warehouse.table(table)
        masked_columns = {
            column: when(col("_is_active"), col(quoted(column)))
            for column in _get_pii_columns(existing)
        }
        masked = lookup_join(
            existing, active_ids.toDF("customer_id", "_is_active"), "customer_id"
        ).withColumns(masked_columns)
        result = masked.select(*map(quoted, existing.columns))
        warehouse.replace(
            table, result, warehouse.partition_columns(table), keep_schema=True
        )
        warehouse.forget_previous(table)

    run_concurrently(
        warehouse.spark, *[partial(erase_table_pii, table) for table in tables]
    )


def erase_inactive_customers(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2023, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Erase inactive customers' PII from the stored tables, and return the PII value counts before and after."""
    shop = Shop(spark, data_dir)
    warehouse = build_scratch_warehouse(shop)
    active_ids = active_customers(shop.raw_orders, since)
    warehouse.replace(CUSTOMER_FEED.table, shop.raw("raw_customers"))
    write_profit_summary(warehouse)
    stats_before = materialize(
        _compute_customer_audit_stats(warehouse, "values_before").drop(
            "n_rows", "total_profit"
        )
    )
    erase_inactive_customer_pii(warehouse, active_ids)
    metric_columns = ("n_rows", "values_before", "values_after", "total_profit")
    return (
        stats_before.unionByName(
            _compute_customer_audit_stats(warehouse, "values_after"),
            allowMissingColumns=True,
        )
        .groupBy("table_name", "customer_id")
        .agg(*[F.max(name).alias(name) for name in metric_columns])
        .join(active_ids, "customer_id", "left")
        .fillna({"is_active": False})
        .select("table_name", "customer_id", "is_active", *metric_columns)
    )


def _get_pii_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.lower() in PII_COLUMNS]


def _compute_customer_audit_stats(
    warehouse: Warehouse, pii_count_column: str
) -> DataFrame:
    """Return the row count, profit and non-null PII value count (as ``pii_count_column``) per table and customer."""

    def compute_table_stats(table: str) -> DataFrame:
        df = warehouse.table(table)
        return df.groupBy("customer_id").agg(
            count("*").alias("n_rows"),
            sum(map(count, _get_pii_columns(df))).alias(pii_count_column),
            total(PROFIT_COLUMNS.get(table, lit(None))).alias("total_profit"),
        )

    return union_with_source_label(
        {table: compute_table_stats(table) for table in PII_TABLES}, "table_name"
    )
