"""Streaming ingestion of JSON order files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions import total
from salesmart.operators.lookup import lookup_join
from salesmart.plans.landing import ORDER_FEED
from salesmart.sources.archives import read_archive
from salesmart.sources.files import escape_glob
from salesmart.sources.json_files import JsonFormat
from salesmart.storage import Warehouse
from salesmart.storage.scratch import materialize
from salesmart.streaming.replay import replay_files
from salesmart.streaming.sinks import Trigger, start_foreach_batch

LIVE_ORDERS = "live_orders"


def land_arriving_orders(
    files: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Ingest each new file into ``live_orders`` exactly once, tagging its records with the file name.

    Each micro-batch overwrites its own partition, so retries are idempotent.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: the file source already listed these paths on the driver, and its options cap their number.
        paths = [escape_glob(file.path) for file in batch_df.select("path").collect()]
        records_df = JsonFormat().read_with_file_ids(
            warehouse.spark, paths, ORDER_FEED.schema
        )
        enriched_df = lookup_join(
            records_df, materialize(batch_df.select("file_id", "file_name")), "file_id"
        )
        output_df = enriched_df.withColumn("batch_id", lit(batch_id)).select(
            warehouse.table(LIVE_ORDERS).columns
        )
        warehouse.replace_partitions(LIVE_ORDERS, output_df, [(batch_id,)])

    if not warehouse.has(LIVE_ORDERS):
        empty_df = warehouse.spark.createDataFrame(
            [], f"file_name string, {ORDER_FEED.schema}, batch_id int"
        )
        warehouse.replace(LIVE_ORDERS, empty_df.limit(0), ["batch_id"])
    return start_foreach_batch(files, ingest_batch, warehouse, LIVE_ORDERS, trigger)


def stream_land_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order files into a raw table and return the record count, order count and total profit per file."""
    warehouse = Warehouse.scratch(spark)
    archive_df = read_archive(spark, data_dir, ORDER_FEED.archive)
    replay_files(lambda files: land_arriving_orders(files, warehouse), archive_df)
    return (
        warehouse.reload(LIVE_ORDERS)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_records"),
            count_distinct("order_id").alias("n_orders"),
            total("profit").alias("total_profit"),
        )
    )
