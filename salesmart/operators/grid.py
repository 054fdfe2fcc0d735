"""2D edge partitioning for propagating values through a graph without shuffling one row per edge."""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, pmod, when, xxhash64

from salesmart.operators.lookup import KeyFrequencies, lookup_join
from salesmart.operators.sizing import estimate_size_bytes, fits_broadcast
from salesmart.storage.scratch import new_scratch_path, write_bucketed

# Without this, Spark shuffles tables that are bucketed by only one of the join keys. It does not affect results.
GRID_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_EDGE_BYTES_PER_CELL = 64 * 2**20
_HASHED_BYTES_PER_CELL = 32 * 2**20


class GridLookup:
    """A reusable join of node values onto materialized edges by source, for later aggregation by target.

    Edges are bucketed once into a square grid with one task per cell. The source determines the grid row and the
    target the grid column. Each value is therefore replicated across one row and each sum aggregated from one column,
    regardless of node degree. Edges of a skewed source are spread over all rows. Run under ``GRID_SETTINGS``.
    """

    def __init__(self, frequencies: KeyFrequencies, source_col: str, target_col: str):
        self._usage = frequencies
        self._source = source_col
        self._target = target_col
        self._spark = frequencies.rows.sparkSession
        n_cells = max(
            self._spark.sparkContext.defaultParallelism,
            estimate_size_bytes(frequencies.rows) / _EDGE_BYTES_PER_CELL,
        )
        self.side = math.ceil(math.sqrt(n_cells))
        # Allocate the path now so it outlives the scratch space of the step that writes to it.
        self._path = new_scratch_path(self._spark, "grid")

    def __call__(self, lookup_df: DataFrame) -> DataFrame:
        """Left-join the edges to ``lookup_df``, which must have at most one row per source."""
        edges, source_col = self._usage.rows, self._source
        if fits_broadcast(lookup_df) or fits_broadcast(edges):
            return lookup_join(edges, lookup_df, source_col, self._usage)
        cast_df = lookup_df.withColumn(
            source_col, col(source_col).try_cast(edges.schema[source_col].dataType)
        )
        row_labels = F.slice(
            self._labels, _hash_bucket(source_col, self.side) * self.side + 1, self.side
        )
        cells = explode(when(col("_fanout") > 1, self._labels).otherwise(row_labels))
        replicated = (
            self._usage.with_fanout(cast_df, source_col)
            .withColumn("_cell", cells)
            .drop("_fanout")
        )
        if estimate_size_bytes(lookup_df) <= self.side * _HASHED_BYTES_PER_CELL:
            replicated = replicated.hint("shuffle_hash")
        return self._cells.join(replicated, [source_col, "_cell"], "left").drop("_cell")

    @cached_property
    def _cells(self) -> DataFrame:
        default_index = _hash_bucket(
            self._source, self.side
        ) * self.side + _hash_bucket(self._target, self.side)
        cell_index = when(
            col("_fanout") > 1, _hash_bucket(self._target, self.side**2)
        ).otherwise(default_index)
        edges = self._usage.with_fanout(self._usage.rows, self._source)
        labelled_edges = edges.withColumn("_cell", get(self._labels, cell_index)).drop(
            "_fanout"
        )
        return write_bucketed(labelled_edges, ["_cell"], self._path, self.side**2)

    @cached_property
    def _labels(self) -> Column:
        """One integer label per cell, chosen so that each hashes to a different bucket."""
        n_cells = self.side**2
        candidates = self._spark.range(64 * n_cells, numPartitions=1)
        bucket_labels = candidates.groupBy(pmod(F.hash("id"), lit(n_cells))).agg(
            F.min("id").alias("label")
        )
        return lit(sorted(row.label for row in bucket_labels.collect())).cast(
            "array<bigint>"
        )


def _hash_bucket(node_col: str, n_buckets: int) -> Column:
    return pmod(xxhash64(node_col), lit(n_buckets)).cast("int")
