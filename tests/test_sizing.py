"""Test partition sizing for stream replay, where each task reports to the application on every partition."""

from salesmart.operators.sizing import useful_partitions
from salesmart.session import session_settings


def test_partition_count_exceeds_core_count_only_for_large_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    ids_per_megabyte = 2**17
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(20 * cores)}):
        partition_counts = [
            useful_partitions(spark.range(size * cores * ids_per_megabyte))
            for size in (0, 16, 48, 1000)
        ]
    assert partition_counts == [cores, cores, 3 * cores, 20 * cores]
