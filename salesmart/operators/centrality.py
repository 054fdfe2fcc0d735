"""Weighted PageRank over the item co-occurrence graph."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack

from salesmart.operators.baskets import Baskets
from salesmart.operators.grid import GRID_SETTINGS, GridLookup
from salesmart.operators.lookup import KeyFrequencies, RepeatedLookup
from salesmart.session import session_settings, run_concurrently
from salesmart.storage.scratch import (
    iterate_until_done,
    materialize,
    materialize_with_metrics,
)

_MAX_ITERATIONS = 200
_LARGEST_PAIRED_BASKET = 8


class CooccurrenceGraph:
    """A graph with one edge between two items for each basket they share.

    Small baskets are expanded into an edge list. A larger basket instead acts as a hyperedge, or *pool*: its items'
    values are summed and the total is joined back to each item. In both cases the row count is linear in basket size.
    """

    def __init__(self, baskets: Baskets):
        pairs, entries = baskets.split(_LARGEST_PAIRED_BASKET)
        both_directions = stack(lit(2), "a", "b", "b", "a").alias("item", "other")
        self._listed, self._pooled = run_concurrently(
            pairs.sparkSession,
            lambda: materialize(
                pairs.groupBy("a", "b")
                .agg(F.count("*").alias("n"))
                .select(both_directions, "n")
            ),
            lambda: materialize(entries),
        )
        pool_frequencies = KeyFrequencies(self._pooled, "item", "basket")
        self._listed_with_items = GridLookup(
            KeyFrequencies(self._listed, "item"), "item", "other"
        )
        self._pooled_with_items = RepeatedLookup(pool_frequencies, "item")
        self._pooled_with_pools = RepeatedLookup(pool_frequencies, "basket")

    def items(self) -> DataFrame:
        """Return each ``item`` that may have an edge, with ``n_pools``, the number of pools that contain it."""
        endpoints = self._listed.unionByName(self._pooled, allowMissingColumns=True)
        return endpoints.groupBy("item").agg(F.count("basket").alias("n_pools"))

    def with_inflow(self, items: DataFrame, value: Column) -> DataFrame:
        """Add ``inflow``, the edge-weighted sum of the neighbours' ``value``, to the output of :meth:`items`."""
        values = items.select("item", value.alias("value"))
        edge_messages = self._listed_with_items(values).select(
            "other", col("n") * col("value")
        )
        pool_totals = (
            self._pooled_with_items(values)
            .groupBy("basket")
            .agg(F.sum("value").alias("value"))
        )
        pool_messages = self._pooled_with_pools(pool_totals).select("item", "value")
        inflows = (
            pool_messages.union(edge_messages)
            .groupBy("item")
            .agg(F.sum("value").alias("inflow"))
        )
        return items.join(inflows, "item").withColumn(
            "inflow", col("inflow") - col("n_pools") * value
        )


def page_rank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Compute the PageRank ``score`` and weighted degree (``strength``) of each ``item`` that shares a basket.

    The graph is undirected, so the PageRank system is symmetric and the conjugate gradient method solves it in far
    fewer passes than power iteration. The Chronopoulos and Gear (1989) variant needs one pass per iteration. It stops
    once the residual guarantees that every score is within the relative ``tolerance`` of its exact value.
    """
    graph = CooccurrenceGraph(baskets)
    with session_settings(baskets.tiles.sparkSession, GRID_SETTINGS):
        return _solve_page_rank(graph, damping, tolerance)


def _solve_page_rank(
    graph: CooccurrenceGraph, damping: float, tolerance: float
) -> DataFrame:
    strength, score, residual, residual_image = map(
        col, ("strength", "score", "residual", "image")
    )
    degrees = graph.with_inflow(materialize(graph.items()), lit(1)).withColumnRenamed(
        "inflow", "strength"
    )
    nodes, graph_metrics = materialize_with_metrics(
        degrees.filter(strength > 0), size=F.count("*"), strength=F.sum(strength)
    )
    if not graph_metrics["size"]:
        return nodes.select("item", "strength", lit(0.0).alias("score"))

    # Normalized strength is the solution without teleportation, so the initial residual has a closed form.
    teleport = (1 - damping) / graph_metrics["size"]
    initial_score, zero = strength / graph_metrics["strength"], lit(0.0)
    state = nodes.withColumns(
        {
            "score": initial_score,
            "residual": teleport - (1 - damping) * initial_score,
            "direction": zero,
            "direction_image": zero,
        }
    )
    previous_norm = step_size = float("inf")
    iterations = count(1)

    def run_iteration(state: DataFrame) -> tuple[DataFrame, bool]:
        nonlocal previous_norm, step_size
        if next(iterations) > _MAX_ITERATIONS:
            raise RuntimeError(
                f"PageRank did not reach a tolerance of {tolerance} in {_MAX_ITERATIONS} steps"
            )
        propagated = graph.with_inflow(state, residual / strength)
        state, metrics = materialize_with_metrics(
            propagated.withColumn("image", residual - damping * col("inflow")).drop(
                "inflow"
            ),
            norm=F.sum(residual * residual / strength),
            curvature=F.sum(residual * residual_image / strength),
            residual=F.max(F.abs(residual)),
            residual_per_link=F.max(F.abs(residual) / strength),
            score_per_link=F.min(score / strength),
        )
        # Either convergence criterion alone bounds the relative error of all scores.
        if (
            metrics["residual"] <= tolerance * teleport
            or metrics["residual_per_link"]
            <= tolerance * (1 - damping) * metrics["score_per_link"]
        ):
            return state.select("item", "strength", "score"), True
        momentum = metrics["norm"] / previous_norm
        step_size = metrics["norm"] / (
            metrics["curvature"] - momentum * metrics["norm"] / step_size
        )
        previous_norm = metrics["norm"]
        direction = residual + momentum * col("direction")
        direction_image = residual_image + momentum * col("direction_image")
        updates = {
            "score": score + step_size * direction,
            "residual": residual - step_size * direction_image,
        }
        return (
            state.withColumns(
                {**updates, "direction": direction, "direction_image": direction_image}
            ),
            False,
        )

    return iterate_until_done(run_iteration, state)
