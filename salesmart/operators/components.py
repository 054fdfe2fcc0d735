"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the length of the longest path. Each step is a per-node minimum and a
lookup join, so no task ever holds an entire component or adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from salesmart.operators.lookup import KeyFrequencies, lookup_join
from salesmart.storage.scratch import (
    iterate_until_done,
    materialize,
    materialize_with_metrics,
)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = edge_list.columns
    oriented = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = iterate_until_done(
        _contract_edges, materialize(oriented.filter(col("high") != col("low")))
    )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _contract_edges(edges: DataFrame) -> tuple[DataFrame, bool]:
    frequencies = KeyFrequencies(edges, "low", "high")
    edges, metrics = materialize_with_metrics(
        _small_star(_large_star(edges, frequencies), frequencies),
        moved=count_if("moved"),
    )
    return edges, not metrics["moved"]


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, frequencies: KeyFrequencies) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges).toDF("low", "lowest"), "low", frequencies
    )
    return joined.select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, frequencies: KeyFrequencies) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    is_not_min = col("low") != col("lowest")
    return (
        lookup_join(edges, _find_min_neighbours(edges), "high", frequencies)
        .groupBy(when(is_not_min, col("low")).otherwise(col("high")), "lowest")
        .agg(bool_or(col("moved") | is_not_min))
        .toDF("high", "low", "moved")
    )
