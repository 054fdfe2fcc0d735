"""Apply order changes to the fact table. Partitions with no changed orders are never rewritten."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from salesmart.changes.log import get_latest_corrections
from salesmart.functions import total
from salesmart.plans.fact import ORDER_FACT, read_dimensions, build_scratch_warehouse
from salesmart.plans.orders import (
    FACT_COLUMNS,
    enrich_orders,
    select_first_order_lines,
    cast_order_columns,
)
from salesmart.plans.shop import Shop
from salesmart.storage import Warehouse
from salesmart.storage.scratch import materialize
from salesmart.storage.warehouse import Partition, partition_filter


def collect_distinct_years(df: DataFrame) -> set[int | None]:
    """Collect the distinct years in ``df``. Years have four digits, so the result is small enough for the driver."""
    return {row.year for row in df.select("year").distinct().collect()}


def replace_orders(
    warehouse: Warehouse,
    table: str,
    order_ids: DataFrame,
    new_rows: DataFrame,
    affected_partitions: Mapping[Partition, bool] | None = None,
) -> None:
    """Delete the orders in ``order_ids`` from all partitions of a fact table, and insert ``new_rows``.

    Partitions with only inserts are appended to. If the ids in ``new_rows`` are a subset of ``order_ids``, the
    operation is idempotent, even after a partial failure. Neither DataFrame may read from the target table.

    ``affected_partitions`` maps every partition with deletes or inserts to whether it has deletes. Pass it if
    already known, to avoid a full table scan.
    """
    existing = warehouse.table(table)
    partition_columns = warehouse.partition_columns(table)
    new_rows = new_rows.select(existing.columns)
    if affected_partitions is None:
        deletes = existing.join(order_ids, "order_id", "left_semi").select(
            *partition_columns, lit(True).alias("is_stale")
        )
        changes = deletes.union(new_rows.select(*partition_columns, lit(False)))
        partition_rows = (
            changes.groupBy(*partition_columns).agg(bool_or("is_stale")).collect()
        )
        affected_partitions = {
            tuple(partition): is_stale for *partition, is_stale in partition_rows
        }
    stale_partitions = [
        partition for partition, is_stale in affected_partitions.items() if is_stale
    ]
    stale_filter = partition_filter(partition_columns, stale_partitions)
    if stale_partitions:
        unchanged = (
            existing.filter(stale_filter)
            .join(order_ids, "order_id", "left_anti")
            .select(existing.columns)
        )
        warehouse.replace_partitions(
            table,
            unchanged.union(
                new_rows.filter(stale_filter).hint("rebalance", *partition_columns)
            ),
            stale_partitions,
        )
    if len(affected_partitions) > len(stale_partitions):
        warehouse.append(
            table, new_rows.filter(~stale_filter).hint("rebalance", *partition_columns)
        )


def build_corrected_orders(
    warehouse: Warehouse, corrections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ids of all corrected orders, and the new fact rows for those that are not cancelled."""
    enriched = enrich_orders(
        cast_order_columns(get_latest_corrections(corrections)),
        *read_dimensions(warehouse),
        corrections,
    )
    latest = materialize(enriched.select(*FACT_COLUMNS, "is_cancelled"))
    return latest.select("order_id"), latest.filter(~col("is_cancelled")).drop(
        "is_cancelled"
    )


def merge_corrections(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Merge each order's latest correction into the fact table as a delete, update or insert.

    A correction always overwrites the stored row, so apply batches in chronological order, or pass the whole log.
    """
    replace_orders(
        warehouse, ORDER_FACT, *build_corrected_orders(warehouse, corrections)
    )


def backfill_year(warehouse: Warehouse, raw_orders: DataFrame, year: int) -> DataFrame:
    """Rebuild one year of the fact table from the raw orders, to include late-arriving order lines.

    Return the order count and profit of every stored year, before and after the backfill.
    """

    def compute_yearly_totals(suffix: str) -> DataFrame:
        by_year = warehouse.table(ORDER_FACT).groupBy("year")
        return by_year.agg(
            count("*").alias(f"orders_{suffix}"),
            total("profit").alias(f"profit_{suffix}"),
        )

    totals_before = materialize(compute_yearly_totals("before"))
    # An order's first line determines its year, so select that line before filtering by year.
    orders = cast_order_columns(select_first_order_lines(raw_orders)).filter(
        col("year") == year
    )
    rebuilt = enrich_orders(orders, *read_dimensions(warehouse), raw_orders)
    warehouse.replace_years(ORDER_FACT, rebuilt.select(*FACT_COLUMNS), [year])
    return (
        totals_before.unionByName(
            compute_yearly_totals("after"), allowMissingColumns=True
        )
        .groupBy("year")
        .agg(
            *[
                F.max(name).alias(name)
                for name in (
                    "orders_before",
                    "orders_after",
                    "profit_before",
                    "profit_after",
                )
            ]
        )
        .fillna(0, ["orders_before", "orders_after"])
    )


def merge_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order fact, merge corrected, new and cancelled orders into it, and return the merged table."""
    shop = Shop(spark, data_dir)
    warehouse = build_scratch_warehouse(shop)
    merge_corrections(warehouse, shop.raw("order_corrections"))
    return warehouse.table(ORDER_FACT)
