"""Permanent streaming state, stored in a warehouse table rather than in executor state stores."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from salesmart.storage import Warehouse
from salesmart.streaming.sinks import append_batch


class Journal:
    """An append-only log of rows tagged with their batch ID, partitioned by one column to allow partition pruning.

    A retried batch appends its rows again, so readers must tolerate duplicates.
    """

    def __init__(self, warehouse: Warehouse, table: str, partition_by: str):
        self._warehouse = warehouse
        self._partition_by = partition_by
        self.table = f"{table}_journal"

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the journal."""
        tagged_df = df.withColumn("batch_id", lit(batch_id).cast("long"))
        append_batch(
            self._warehouse, self.table, tagged_df, self._partition_by, batch_id
        )

    def before(
        self, batch_id: int, partitions: Collection[int], template_df: DataFrame
    ) -> DataFrame:
        """Return rows from earlier batches in the given partitions, with the columns of ``template_df``."""
        if not self._warehouse.has(self.table):
            return template_df.limit(0)
        predicate = col(self._partition_by).isin(list(partitions)) & (
            col("batch_id") < batch_id
        )
        return (
            self._warehouse.table(self.table)
            .filter(predicate)
            .select(template_df.columns)
        )
