"""Helpers for running streaming queries that write to a warehouse.

Each query's checkpoint is stored in the warehouse next to its target table, so a restart resumes where it left off.
By default, a query processes the available data and then stops. Any other Spark trigger can be passed, such as
``{"processingTime": "1 minute"}``.
"""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesmart.session import session_settings, get_shuffle_partitions
from salesmart.storage import Warehouse
from salesmart.storage.folders import exists, make_folder, list_folder
from salesmart.storage.scratch import short_lived_scratch

Trigger = Mapping[str, object] | None

BUCKET_COLUMN = "bucket"
BATCHES_PER_COMPACTION = 100

# State kept for arbitrarily late data won't fit on the executor heap, so use RocksDB. Session settings take precedence.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark launches one task per new file in a micro-batch just to look up its size.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def state_folder(warehouse: Warehouse, table: str) -> str:
    """Return the folder holding the checkpoint and metadata of the stream that writes to ``table``."""
    return f"{warehouse.location}/{table}/stream"


def bucket_for_keys(warehouse: Warehouse, table: str, *keys: str) -> Column:
    """Return the hash bucket of ``keys``, used to partition a table so each batch touches only its own keys' buckets.

    The bucket count is fixed to the session's shuffle partition count when the table's stream first starts.
    """
    folder = f"{state_folder(warehouse, table)}/buckets"
    if not list_folder(warehouse.spark, folder):
        make_folder(
            warehouse.spark, f"{folder}/{get_shuffle_partitions(warehouse.spark)}"
        )
    return pmod(F.hash(*keys), lit(int(list_folder(warehouse.spark, folder)[0])))


def initial_snapshot_stream(
    df: DataFrame, warehouse: Warehouse, table: str
) -> DataFrame:
    """Snapshot the static ``df`` when the table's stream first starts, and emit it in the first micro-batch."""
    folder = f"{state_folder(warehouse, table)}/opening"
    if not exists(warehouse.spark, f"{folder}/_complete"):
        df.write.parquet(folder, mode="overwrite")
        make_folder(warehouse.spark, f"{folder}/_complete")
    return warehouse.spark.readStream.schema(df.schema).parquet(folder)


def append_batch(
    warehouse: Warehouse, table: str, df: DataFrame, partition_by: str, batch_id: int
) -> None:
    """Append a micro-batch to a partitioned table, periodically compacting the resulting small files."""
    warehouse.append(table, df.hint("rebalance", partition_by), [partition_by])
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        warehouse.compact(table)


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    table: str,
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch``. A restart may retry the last one."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    with _session_defaults(df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return (
            _writer(df, warehouse, table, trigger)
            .outputMode(output_mode)
            .foreachBatch(process_with_cleanup)
            .start()
        )


def run_stream(spark: SparkSession, start_query: Callable[[], StreamingQuery]) -> None:
    """Start a streaming query and block until it finishes or fails. Stop the query if interrupted."""
    with _session_defaults(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        query = start_query()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _writer(
    df: DataFrame, warehouse: Warehouse, table: str, trigger: Trigger
) -> DataStreamWriter:
    checkpoint = f"{state_folder(warehouse, table)}/checkpoint"
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    )


def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    return session_settings(
        spark,
        {
            name: value
            for name, value in settings.items()
            if not spark.conf.get(name, None)
        },
    )
