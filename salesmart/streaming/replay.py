"""Replay stored data through a streaming job, for backfills or testing.

Each row is randomly assigned to one of several deliveries. The job is started once per delivery and stops
after processing the available data, so each subsequent run resumes from the previous run's checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, floor, lit, pmod, rand, xxhash64
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.sizing import useful_partitions
from salesmart.session import session_settings
from salesmart.sources.archives import archived_name, unpack
from salesmart.sources.files import stream_files
from salesmart.storage.folders import find_glob_match, exists, make_folder, move
from salesmart.storage.scratch import new_scratch_path
from salesmart.streaming.sinks import run_stream

DEFAULT_NUM_DELIVERIES = 3


def replay(
    start_query: Callable[..., StreamingQuery],
    *tables: DataFrame,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Call ``start_query`` with one stream per table and run the query until all rows are processed."""
    spark = tables[0].sparkSession
    folders, streams = [], []
    for table in tables:
        folder = new_scratch_path(spark, "replay")
        deliveries_df = table.withColumn(
            "delivery", floor(rand(seed=0) * num_deliveries)
        )
        deliveries_df.write.partitionBy("delivery").parquet(f"{folder}/waiting")
        input_path = make_folder(spark, f"{folder}/inbox")
        if not find_glob_match(spark, f"{folder}/waiting/delivery=*"):
            # Trigger one micro-batch even for empty input, so the job still creates its output tables.
            table.write.parquet(input_path, mode="append")
        folders.append(folder)
        streams.append(
            spark.readStream.schema(table.schema).parquet(
                input_path, recursiveFileLookup=True
            )
        )
    # Spark never coalesces state store partitions, and each adds overhead even when empty.
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(max(map(useful_partitions, tables)))},
    ):
        _deliver(spark, folders, num_deliveries, lambda: start_query(*streams))


def replay_files(
    start_query: Callable[[DataFrame], StreamingQuery],
    files: DataFrame,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Call ``start_query`` with a stream of an archive's files and run the query until all are processed."""
    spark = files.sparkSession
    folder = new_scratch_path(spark, "replay")
    # Hash the file name so that a retried task can't assign the same file to two deliveries.
    delivery_id = pmod(xxhash64("file_name"), num_deliveries)
    unpack(files, f"{folder}/waiting", subfolder=concat(lit("delivery="), delivery_id))
    stream = stream_files(spark, make_folder(spark, f"{folder}/inbox"))
    _deliver(
        spark,
        [folder],
        num_deliveries,
        lambda: start_query(stream.withColumn("file_name", archived_name("file_name"))),
    )


def _deliver(
    spark: SparkSession,
    folders: Sequence[str],
    num_deliveries: int,
    start_query: Callable[[], StreamingQuery],
) -> None:
    for delivery_id in range(num_deliveries):
        for folder in folders:
            staging_path = f"{folder}/waiting/delivery={delivery_id}"
            if exists(spark, staging_path):
                move(spark, staging_path, f"{folder}/inbox/{delivery_id}")
        run_stream(spark, start_query)
