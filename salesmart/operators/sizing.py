"""DataFrame size checks based on Spark's optimizer statistics. None of them triggers a job."""

from pyspark.sql import DataFrame

from salesmart.session import get_shuffle_partitions

# Size estimates are in compressed bytes; the data takes 10-20x as much memory in a hash table.
_HASHED_BYTES_PER_TASK = 8 * 2**20
_MIN_BYTES_PER_PARTITION = 16 * 2**20


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame is within Spark's auto-broadcast join threshold."""
    return estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def fits_hash_join(rows: DataFrame) -> bool:
    """Return whether each shuffle partition fits in task memory, assuming evenly distributed rows."""
    return estimate_size_bytes(rows) <= _HASHED_BYTES_PER_TASK * get_shuffle_partitions(
        rows.sparkSession
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition stored data across all cores for expensive processing, unless the scan already uses them all."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    uses_all_cores = (
        estimate_size_bytes(rows)
        >= num_cores * _get_sql_conf(rows).filesMaxPartitionBytes()
    )
    return rows if uses_all_cores else rows.repartition(num_cores)


def useful_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at the larger of one per core and one per 16 MB."""
    spark = rows.sparkSession
    partitions_by_size = estimate_size_bytes(rows) // _MIN_BYTES_PER_PARTITION
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, partitions_by_size),
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For stored data, it is based on file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
