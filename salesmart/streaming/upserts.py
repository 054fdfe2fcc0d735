"""Streaming upserts that maintain one row per key in a warehouse table.

An existing row is replaced only by one with higher precedence, so the upserts are idempotent and
independent of batch order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, make_date, struct, when, year
from pyspark.sql.streaming import StreamingQuery

from salesmart.changes.log import get_latest_updates, change_version
from salesmart.changes.orders import replace_orders
from salesmart.operators.records import first_per_key
from salesmart.operators.sizing import fits_broadcast
from salesmart.plans.dimensions import CUSTOMER_DIMENSION, PRODUCT_DIMENSION
from salesmart.plans.fact import create_warehouse_with_dimensions
from salesmart.plans.orders import (
    FACT_COLUMNS,
    enrich_orders,
    select_first_order_lines,
    cast_order_columns,
)
from salesmart.plans.shop import Shop
from salesmart.storage import Warehouse
from salesmart.storage.scratch import (
    materialize,
    materialize_with_distinct_values,
    materialize_with_metrics,
)
from salesmart.storage.warehouse import Partition, partition_filter, collect_partitions
from salesmart.streaming.replay import replay
from salesmart.streaming.sinks import (
    BUCKET_COLUMN,
    Trigger,
    bucket_for_keys,
    start_foreach_batch,
)

LIVE_ORDER_FACT = "live_detailed_orders"

_MONTH_PARTITION_COLUMNS = ["year", "month"]


def upsert_order_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert a batch of raw lines into ``live_detailed_orders``, the order fact table with each order's ``row_id``.

    The table is partitioned by year and month, so replacing an order rewrites only one monthly partition.
    """
    dimensions = [
        warehouse.reload(name) for name in (CUSTOMER_DIMENSION, PRODUCT_DIMENSION)
    ]

    def build_fact_rows(orders: DataFrame, *extra_columns: str) -> DataFrame:
        enriched = enrich_orders(cast_order_columns(orders), *dimensions, lines)
        return enriched.select(
            "row_id",
            *FACT_COLUMNS,
            F.month("order_date").alias("month"),
            *extra_columns,
        )

    incoming = select_first_order_lines(lines)
    if not warehouse.has(LIVE_ORDER_FACT):
        warehouse.replace(
            LIVE_ORDER_FACT,
            build_fact_rows(incoming).hint("rebalance", *_MONTH_PARTITION_COLUMNS),
            _MONTH_PARTITION_COLUMNS,
        )
        return
    existing = warehouse.table(LIVE_ORDER_FACT)
    existing_keys = existing.select(
        "order_id",
        col("row_id").alias("stored_row_id"),
        make_date(*_MONTH_PARTITION_COLUMNS, lit(1)).alias("stored_month"),
    )
    if fits_broadcast(lines.select("order_id")):
        # For a small batch, prefilter with a broadcast semi join to avoid shuffling the whole table.
        existing_keys = existing_keys.join(
            lines.select("order_id"), "order_id", "left_semi"
        )
    should_upsert = col("stored_row_id").isNull() | (
        col("row_id") < col("stored_row_id")
    )
    # Join while the batch is still partitioned by order, so only the rows to upsert reach the dimension joins.
    upserts = build_fact_rows(
        incoming.join(existing_keys, "order_id", "left").filter(should_upsert),
        "stored_row_id",
        "stored_month",
    )
    replace_orders(warehouse, LIVE_ORDER_FACT, *_stage_changes(existing, upserts))


def upsert_customer_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert a batch of updates into the customer dimension, recording ``changed_at`` and ``change_id`` on each row.

    If the dimension is unpartitioned, the first batch partitions it by bucket. Later batches rewrite only affected buckets.
    """
    bucket = bucket_for_keys(warehouse, CUSTOMER_DIMENSION, "customer_id")
    existing = warehouse.reload(CUSTOMER_DIMENSION)
    incoming, metrics = materialize_with_metrics(
        get_latest_updates(updates).withColumn(BUCKET_COLUMN, bucket),
        buckets=collect_set(BUCKET_COLUMN),
    )
    is_partitioned = warehouse.partition_columns(CUSTOMER_DIMENSION) == [BUCKET_COLUMN]
    existing = (
        existing.filter(col(BUCKET_COLUMN).isin(metrics["buckets"]))
        if is_partitioned
        else existing.withColumn(BUCKET_COLUMN, bucket)
    )
    candidates = existing.join(incoming, "customer_id", "left_semi").unionByName(
        incoming, allowMissingColumns=True
    )
    latest = first_per_key(candidates, ["customer_id"], [change_version().desc()])
    unchanged = existing.join(incoming, "customer_id", "left_anti")
    merged = unchanged.unionByName(latest, allowMissingColumns=True).hint(
        "rebalance", BUCKET_COLUMN
    )
    if is_partitioned:
        warehouse.replace_partitions(
            CUSTOMER_DIMENSION,
            merged,
            [(bucket_id,) for bucket_id in metrics["buckets"]],
        )
    else:
        warehouse.replace(CUSTOMER_DIMENSION, merged, [BUCKET_COLUMN])


def maintain_order_fact(
    lines: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Start a streaming upsert of raw lines into ``live_detailed_orders``, using the warehouse's dimensions."""
    return start_foreach_batch(
        lines,
        lambda batch, _: upsert_order_lines(warehouse, batch),
        warehouse,
        LIVE_ORDER_FACT,
        trigger,
    )


def maintain_customer_dimension(
    updates: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Start a streaming upsert of customer updates into the warehouse's customer dimension."""
    return start_foreach_batch(
        updates,
        lambda batch, _: upsert_customer_updates(warehouse, batch),
        warehouse,
        CUSTOMER_DIMENSION,
        trigger,
    )


def stream_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw order lines into an order fact table. The result matches the batch build."""
    shop = Shop(spark, data_dir)
    warehouse = create_warehouse_with_dimensions(shop)
    replay(lambda lines: maintain_order_fact(lines, warehouse), shop.raw_orders)
    return warehouse.reload(LIVE_ORDER_FACT).select(*FACT_COLUMNS)


def stream_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer updates into the dimension, and return it with the time of each row's last change."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        CUSTOMER_DIMENSION,
        shop.customers.withColumn("changed_at", lit(None).cast("timestamp")),
    )
    replay(
        lambda updates: maintain_customer_dimension(updates, warehouse),
        shop.raw("customer_updates"),
    )
    return warehouse.reload(CUSTOMER_DIMENSION).select(
        *shop.customers.columns, "changed_at"
    )


def _stage_changes(
    existing: DataFrame, upserts: DataFrame
) -> tuple[DataFrame, DataFrame, dict[Partition, bool]]:
    """Stage the replaced order ids and upserts in scratch tables, and flag which affected partitions need deletes."""
    is_update = col("stored_row_id").isNotNull()
    new_month = struct(*_MONTH_PARTITION_COLUMNS)
    old_month = struct(year("stored_month"), F.month("stored_month"))
    upserts, months = materialize_with_distinct_values(
        upserts,
        losing=when(is_update, old_month),
        moved_to=when(is_update, new_month),
        gaining=new_month,
    )
    replaced_ids = upserts.filter(is_update).select("order_id")
    months_with_deletes = months["losing"]
    if months_with_deletes:
        # Few upserts replace an existing order. Sorted and stored separately, their ids are small enough to avoid a shuffle.
        replaced_ids = materialize(replaced_ids.sortWithinPartitions("order_id"))
    if months_to_check := months["moved_to"] - months_with_deletes:
        # An interrupted rewrite can leave an order in both its old and new partitions.
        duplicates = existing.filter(
            partition_filter(_MONTH_PARTITION_COLUMNS, months_to_check)
        ).join(replaced_ids, "order_id", "left_semi")
        months_with_deletes.update(
            collect_partitions(duplicates, _MONTH_PARTITION_COLUMNS)
        )
    return (
        replaced_ids,
        upserts,
        {
            tuple(month): month in months_with_deletes
            for month in months_with_deletes | months["gaining"]
        },
    )
