"""Exact Jaccard self-join on documents' word shingles, using prefix filtering under several global orders.

Spark groups sets by their prefix shingles under the first order and shuffles potentially similar sets into tiles
of bounded size. Each tile intersects the filters of all orders and verifies the remaining candidates (see
``shingles``). Candidate pairs are never materialized as rows.

All operators here split words on ASCII whitespace and lowercase A-Z. A document's set is its distinct shingles of
``width`` words, or its whole word sequence if that is shorter. Two documents match if their sets' intersection is
at least ``percent`` percent of their union; null and blank texts never match. Rows with a null id are dropped,
rows are deduplicated by id, and other columns have no effect.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from salesmart.llm.corpus import deduplicate_by_doc_id, stored_result, select_doc_texts
from salesmart.llm.shingles import (
    build_shingle_sets,
    find_similar_pairs_in_tile,
    find_spanning_edges_in_tile,
)
from salesmart.operators.components import connected_components
from salesmart.operators.lookup import skew_aware_join, lookup_join
from salesmart.session import get_shuffle_partitions
from salesmart.storage.scratch import materialize, materialize_with_metrics

# Tile size in shingles. Each set counts as at least _MIN_SET_WEIGHT shingles.
TILE_WEIGHT = 2**19
_MIN_SET_WEIGHT = 1024


@stored_result
def jaccard_components(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    orders: int = 3,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    Exact duplicates are joined only once. Each set is then compared with one likely match, the hub of one of its
    prefix shingles, which connects near-duplicate clusters of any size in linear time. This repeats while long
    posting lists remain and keep shrinking. A final pass compares all unconnected sets that share a prefix shingle,
    so no match is missed.
    """
    duplicate_map, sets = _shingle_distinct_texts(docs, percent, width, orders)
    entries = materialize(
        _filter_unresolved_entries(_build_prefix_index(sets), percent)
    )
    components = sets.filter(size("shared") > 0).select(
        "doc_id", col("doc_id").alias("component")
    )
    entry_counts = [math.inf, math.inf]
    for iteration in count(1):
        components = _merge_components(
            components, sets, _assign_hub_tiles(entries, tile_weight), percent
        )
        entries, metrics = materialize_with_metrics(
            _filter_unresolved_entries(
                entries.drop("component").join(components, "doc_id"),
                percent,
                iteration,
                entries,
            ),
            entries=F.count("*"),
            heaviest=F.max("list_weight"),
        )
        entry_counts.append(metrics["entries"])
        if (
            not entry_counts[-1]
            or metrics["heaviest"] <= tile_weight
            or 2 * entry_counts[-1] > entry_counts[-3]
        ):
            break
    if entry_counts[-1]:
        components = _merge_components(
            components, sets, _assign_all_pairs_tiles(entries, tile_weight), percent
        )
    set_components = sets.select("doc_id", "size").join(components, "doc_id", "left")
    component = when(
        col("size") > 0, coalesce("component", "representative")
    ).otherwise(col("doc_id"))
    return lookup_join(
        duplicate_map,
        set_components.withColumnRenamed("doc_id", "representative"),
        "representative",
    ).select("doc_id", col("size").alias("n_shingles"), component.alias("component_id"))


@stored_result
def jaccard_pairs(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    orders: int = 3,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return all matching pairs of distinct texts: ``doc_id``, the larger ``other_id``, ``n_common`` and ``n_union``.

    Each text is represented by its smallest id; :func:`map_exact_duplicates` gives the mapping. Near-duplicate
    clusters produce quadratically many pairs, so prefer :func:`jaccard_components` unless you need the pairs.
    """
    _, sets = _shingle_distinct_texts(docs, percent, width, orders)
    tile_assignments = _assign_all_pairs_tiles(
        materialize(_filter_unresolved_entries(_build_prefix_index(sets), percent)),
        tile_weight,
    )
    schema = "doc_id long, other_id long, n_common long, n_union long"
    return (
        _group_sets_by_tile(sets, tile_assignments)
        .applyInArrow(lambda tile: find_similar_pairs_in_tile(tile, percent), schema)
        .distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_components` cluster, preserving all columns."""
    duplicates = jaccard_components(docs, percent, width).filter(
        col("doc_id") != col("component_id")
    )
    unique_docs = deduplicate_by_doc_id(docs)
    return unique_docs.join(
        duplicates, unique_docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def map_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``representative``, the smallest id among documents with identical text."""
    return _assign_representatives(select_doc_texts(docs))


def _assign_representatives(texts: DataFrame) -> DataFrame:
    digest = unhex(sha2(coalesce("text", lit("")), 256))
    digests = materialize(texts.select("doc_id", digest.alias("digest")))
    representatives = digests.groupBy("digest").agg(
        F.min("doc_id").alias("representative")
    )
    return materialize(lookup_join(digests, representatives, "digest").drop("digest"))


def _shingle_distinct_texts(
    docs: DataFrame, percent: int, width: int, orders: int
) -> tuple[DataFrame, DataFrame]:
    if not 0 < percent <= 100 or width < 1 or orders < 1:
        raise ValueError(
            "The percentage must be from 1 to 100, and width and orders at least 1"
        )
    texts = select_doc_texts(docs)
    duplicate_map = _assign_representatives(texts)
    distinct_texts = texts.join(
        duplicate_map.filter(col("doc_id") != col("representative")),
        "doc_id",
        "left_anti",
    )
    return duplicate_map, build_shingle_sets(distinct_texts, width, percent, orders)


def _set_weight() -> Column:
    return greatest("size", lit(_MIN_SET_WEIGHT))


def _build_prefix_index(sets: DataFrame) -> DataFrame:
    """Explode each set's first prefix into one row per shingle. ``rest`` counts the set's shingles from that one on."""
    first_prefix = posexplode(sets["prefixes"][0]).alias("place", "shingle")
    exploded = sets.withColumn("n_shared", size("shared")).select(
        "doc_id", "size", "n_shared", first_prefix
    )
    n_remaining = col("n_shared") - col("place")
    return exploded.select(
        "shingle",
        "doc_id",
        "size",
        n_remaining.alias("rest"),
        col("doc_id").alias("component"),
    )


def _filter_unresolved_entries(
    entries: DataFrame,
    percent: int,
    iteration: int = 0,
    materialized_entries: DataFrame | None = None,
) -> DataFrame:
    """Keep entries whose shingle could be the first one shared by a matching pair in different components.

    Such a pair shares at most ``rest`` shingles, which bounds the size of the other set. Each entry is annotated
    with its posting list's weight and hub. The hub is initially the set with the loosest relative size bound, and
    a pseudorandom set in later iterations.
    """
    entries = entries.select("shingle", "doc_id", "size", "rest", "component")
    scaled_size_bound = (100 + percent) * col("rest").cast("long") - percent * col(
        "size"
    )
    hub_score = (
        xxhash64("doc_id", lit(iteration))
        if iteration
        else scaled_size_bound / col("size")
    )
    posting_stats = entries.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_split"),
        F.min("size").alias("least_size"),
        F.max(scaled_size_bound).alias("most_room"),
        max_by("doc_id", hub_score).alias("hub"),
        F.sum(_set_weight()).alias("list_weight"),
    )
    return (
        skew_aware_join(
            entries, posting_stats.filter("is_split"), "shingle", materialized_entries
        )
        .filter(
            (scaled_size_bound >= percent * col("least_size"))
            & (col("most_room") >= percent * col("size"))
        )
        .select(*entries.columns, "hub", "list_weight")
    )


def _assign_hub_tiles(entries: DataFrame, tile_weight: int) -> DataFrame:
    """Hash-partition sets into tiles, replicating the hub of each set's heaviest posting list to the same tile."""
    hub_assignments, metrics = materialize_with_metrics(
        entries.filter(col("doc_id") != col("hub"))
        .groupBy("doc_id", "size")
        .agg(max_by("hub", "list_weight").alias("hub")),
        weight=F.sum(_set_weight()),
    )
    n_tiles = max(
        get_shuffle_partitions(entries.sparkSession),
        math.ceil(2 * (metrics["weight"] or 0) / tile_weight),
    )
    tile = pmod(xxhash64("doc_id"), lit(n_tiles))
    return hub_assignments.withColumn("tile", tile).select(
        explode(array("doc_id", "hub")).alias("doc_id"), "tile"
    )


def _assign_all_pairs_tiles(entries: DataFrame, tile_weight: int) -> DataFrame:
    """Assign tiles so that every pair of sets in a posting list shares one, unless already known to be connected.

    Overlapping posting lists are pooled under the smallest hub of any of their sets, to avoid shuffling a set once
    per shingle. A pool larger than a tile is split into groups, with one tile per pair of groups. Groups of the
    pool's ``bulk`` (its largest component, if that exceeds one group) are paired only with non-bulk groups.
    """
    min_hubs = entries.groupBy("doc_id").agg(F.min("hub").alias("pool"))
    pools = (
        entries.join(min_hubs, "doc_id")
        .groupBy("shingle")
        .agg(F.min("pool").alias("pool"))
    )
    members = materialize(
        lookup_join(entries, pools, "shingle")
        .select("pool", "doc_id", "size", "component")
        .distinct()
    )
    component_sizes = members.groupBy("pool", "component").agg(
        (2 * F.sum(_set_weight()) / tile_weight).alias("groups")
    )
    bulk_groups = when(F.max("groups") > 1, F.max("groups")).otherwise(0)
    pool_splits = component_sizes.groupBy("pool").agg(
        when(bulk_groups > 0, F.max(struct("groups", "component"))["component"]).alias(
            "bulk"
        ),
        ceil(bulk_groups).alias("in_bulk"),
        greatest(ceil(F.sum("groups") - bulk_groups), lit(1)).alias("outside"),
    )
    is_bulk = col("component") == col("bulk")
    non_bulk_groups = col("outside")
    doc_hash = xxhash64("doc_id")
    n_replicas = when(is_bulk, non_bulk_groups).otherwise(
        non_bulk_groups + col("in_bulk")
    )
    replicated = lookup_join(members, materialize(pool_splits), "pool").select(
        "doc_id",
        "pool",
        when(is_bulk, non_bulk_groups + pmod(doc_hash, "in_bulk"))
        .otherwise(pmod(doc_hash, non_bulk_groups))
        .alias("own"),
        explode(sequence(lit(0), n_replicas - 1)).alias("other"),
    )
    tile = xxhash64("pool", least("own", "other"), greatest("own", "other"))
    return replicated.select("doc_id", tile.alias("tile"))


def _group_sets_by_tile(sets: DataFrame, tile_assignments: DataFrame) -> GroupedData:
    return (
        sets.filter(size("shared") > 0)
        .join(tile_assignments.distinct(), "doc_id")
        .groupBy("tile")
    )


def _merge_components(
    components: DataFrame, sets: DataFrame, tile_assignments: DataFrame, percent: int
) -> DataFrame:
    """Merge components that are connected by a matching pair within any tile."""
    tiles = _group_sets_by_tile(sets.join(components, "doc_id"), tile_assignments)
    edges = tiles.applyInArrow(
        lambda tile: find_spanning_edges_in_tile(tile, percent),
        "component long, linked long",
    )
    roots = connected_components(edges).toDF("component", "root")
    with_roots = lookup_join(components, roots, "component")
    return materialize(
        with_roots.select("doc_id", coalesce("root", "component").alias("component"))
    )
