"""Incrementally maintained profit totals for orders that later rows can update or cancel.

Spark's streaming aggregations don't support retractions. A journal therefore records every version that has ranked
highest for its order, and each micro-batch updates the totals using only its new and superseded versions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    desc,
    lit,
    stack,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from salesmart.changes.log import change_version
from salesmart.functions import to_money
from salesmart.operators.lookup import lookup_join
from salesmart.operators.records import drop_incomplete, first_per_key
from salesmart.plans.dimensions import PRODUCT_DIMENSION
from salesmart.plans.orders import cast_order_columns
from salesmart.plans.shop import Shop
from salesmart.storage import Warehouse
from salesmart.storage.scratch import materialize_with_metrics
from salesmart.streaming.journal import Journal
from salesmart.streaming.replay import replay
from salesmart.streaming.sinks import (
    BUCKET_COLUMN,
    Trigger,
    bucket_for_keys,
    initial_snapshot_stream,
    start_foreach_batch,
)

LIVE_PROFIT_BY_YEAR_CATEGORY = "live_profit_by_year_category"
LIVE_PROFIT_BY_CUSTOMER_YEAR = "live_profit_by_customer_year"


def maintain_profit_by_year_category(
    lines: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain ``live_profit_by_year_category`` from a stream of raw order lines and the product dimension."""
    totals = LiveTotals(warehouse, LIVE_PROFIT_BY_YEAR_CATEGORY, ["year", "category"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        categories_df = warehouse.reload(PRODUCT_DIMENSION).select(
            "product_id", "category"
        )
        ranked_df = cast_order_columns(batch_df).withColumns(
            {"rank": bitwise_not("row_id"), "is_cancelled": lit(False)}
        )
        totals.apply(lookup_join(ranked_df, categories_df, "product_id"), batch_id)

    valid_lines_df = drop_incomplete(lines, ["order_id"]).select(
        "row_id", "order_id", "order_date", "product_id", "profit"
    )
    return start_foreach_batch(
        valid_lines_df, process_batch, warehouse, totals.table, trigger
    )


def maintain_corrected_customer_profit(
    corrections: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Maintain ``live_profit_by_customer_year`` from a stream of corrections.

    ``orders`` is the initial snapshot, with one row per order. It is read only when the stream first starts.
    """
    totals = LiveTotals(
        warehouse, LIVE_PROFIT_BY_CUSTOMER_YEAR, ["customer_id", "year"]
    )
    snapshot_df = orders.select(
        "order_id", *totals.keys, to_money("profit").alias("profit")
    )
    versions_df = cast_order_columns(
        drop_incomplete(corrections, ["order_id"])
    ).unionByName(
        initial_snapshot_stream(snapshot_df, warehouse, totals.table),
        allowMissingColumns=True,
    )
    # Snapshot rows have a null change timestamp, so they rank below every correction.
    ranked_df = versions_df.select(
        *snapshot_df.columns, change_version().alias("rank"), "is_cancelled"
    ).fillna(False, "is_cancelled")
    return start_foreach_batch(
        ranked_df, totals.apply, warehouse, totals.table, trigger
    )


class LiveTotals:
    """An aggregate table of ``n_orders`` and ``total_profit``, grouped and hash-partitioned by ``keys``."""

    def __init__(self, warehouse: Warehouse, table: str, keys: Sequence[str]):
        self.warehouse = warehouse
        self.table = table
        self.keys = keys
        self._journal = Journal(warehouse, table, BUCKET_COLUMN)
        self._bucket_of_order = bucket_for_keys(warehouse, table, "order_id")
        self._bucket_of_total = bucket_for_keys(warehouse, table, *keys)

    def apply(self, versions_df: DataFrame, batch_id: int) -> None:
        """Update the totals to reflect the highest-``rank`` version of each order, excluding cancelled orders.

        The deltas depend only on this batch and earlier ones, so a retry produces the same deltas.
        """
        rank = col("rank")
        columns = ["rank", *self.keys, "profit", "is_cancelled"]
        incoming_df, incoming_metrics = materialize_with_metrics(
            _select_top_ranked_versions(
                versions_df.select("order_id", *columns)
            ).withColumn(BUCKET_COLUMN, self._bucket_of_order),
            buckets=collect_set(BUCKET_COLUMN),
        )
        # Semi-join to the batch's orders first, so a small batch can be broadcast and the journal isn't shuffled.
        history_df = self._journal.before(
            batch_id, incoming_metrics["buckets"], incoming_df
        ).join(incoming_df, "order_id", "left_semi")
        current_df = _select_top_ranked_versions(history_df).select(
            "order_id", struct(*columns).alias("rival")
        )
        upserts_df = incoming_df.join(current_df, "order_id", "left").filter(
            col("rival").isNull() | (rank > col("rival.rank"))
        )
        weighted_versions = stack(
            lit(2), lit(1), struct(*columns), lit(-1), "rival"
        ).alias("weight", "version")
        weighted_df = upserts_df.select(
            "order_id", BUCKET_COLUMN, weighted_versions
        ).dropna(subset="version")
        changes_df, change_metrics = materialize_with_metrics(
            weighted_df.select("order_id", BUCKET_COLUMN, "weight", "version.*"),
            buckets=collect_set(self._bucket_of_total),
        )
        self._journal.record(
            changes_df.filter(col("weight") > 0).select(incoming_df.columns), batch_id
        )
        self._publish(
            changes_df.filter(~col("is_cancelled")),
            set(change_metrics["buckets"]),
            batch_id,
        )

    def _publish(self, changes_df: DataFrame, buckets: set[int], batch_id: int) -> None:
        weight, profit = col("weight"), col("profit")
        deltas_df = changes_df.select(
            *self.keys,
            weight.alias("n_orders"),
            when(profit.isNull(), 0).otherwise(weight).alias("n_profits"),
            when(weight < 0, -profit).otherwise(profit).alias("profit"),
            self._bucket_of_total.alias(BUCKET_COLUMN),
        )
        if not self.warehouse.has(self.table):
            self.warehouse.replace(
                self.table, self._totals(deltas_df, batch_id), [BUCKET_COLUMN]
            )
            return
        # Each row stores the last batch ID applied to its bucket, so a retry skips buckets that are already updated.
        published_df = self.warehouse.table(self.table).filter(
            col(BUCKET_COLUMN).isin(buckets)
        )
        pending_buckets = buckets - set(
            published_df.filter(col("batch_id") == batch_id)
            .agg(collect_set(BUCKET_COLUMN))
            .collect()[0][0]
        )
        merged_df = deltas_df.unionByName(
            published_df.select(deltas_df.columns)
        ).filter(col(BUCKET_COLUMN).isin(pending_buckets))
        self.warehouse.replace_partitions(
            self.table,
            self._totals(merged_df, batch_id),
            [(bucket,) for bucket in pending_buckets],
        )

    def _totals(self, amounts_df: DataFrame, batch_id: int) -> DataFrame:
        totals_df = amounts_df.groupBy(*self.keys, BUCKET_COLUMN).agg(
            F.sum("n_orders").alias("n_orders"),
            when(F.sum("n_profits") > 0, F.sum("profit").cast("double")).alias(
                "total_profit"
            ),
            F.sum("n_profits").alias("n_profits"),
            F.sum("profit").alias("profit"),
            lit(batch_id).cast("long").alias("batch_id"),
        )
        return totals_df.filter(col("n_orders") > 0).hint("rebalance", BUCKET_COLUMN)


def stream_profit_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw order lines as a stream and return the final totals per year and category."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(PRODUCT_DIMENSION, shop.products)
    replay(
        lambda lines: maintain_profit_by_year_category(lines, warehouse),
        shop.raw_orders,
    )
    return warehouse.reload(LIVE_PROFIT_BY_YEAR_CATEGORY).select(
        "year", "category", "n_orders", "total_profit"
    )


def stream_corrected_customer_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corrections as a stream and return the final totals per customer and year."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    orders = shop.orders()
    raw_corrections = shop.raw("order_corrections")
    replay(
        lambda corrections: maintain_corrected_customer_profit(
            corrections, orders, warehouse
        ),
        raw_corrections,
    )
    return warehouse.reload(LIVE_PROFIT_BY_CUSTOMER_YEAR).select(
        "customer_id", "year", "n_orders", "total_profit"
    )


def _select_top_ranked_versions(versions_df: DataFrame) -> DataFrame:
    return first_per_key(versions_df, ["order_id"], [desc("rank")])
