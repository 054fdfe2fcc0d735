"""Exact k-nearest-neighbour search over binary codes using multi-index hashing (Norouzi et al., 2012).

Each code is split into m 16-bit segments, with one hash table per segment. Two codes that differ in fewer than
``m * (r + 1)`` bits differ in at most ``r`` bits in some segment. Once all tables have been probed up to radius
``r``, a query's result is therefore final if its k-th verified distance is below that bound.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_length,
    col,
    count,
    explode,
    get,
    lit,
    nanvl,
    pmod,
    rpad,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from salesmart.functions.columns import ColumnOrName, as_column
from salesmart.llm.arrays import counts_to_offsets, expand_counts, portions, run_lengths
from salesmart.llm.corpus import stored_result
from salesmart.llm.words import text_bytes
from salesmart.operators.lookup import skew_aware_join
from salesmart.operators.records import top_n_per_key
from salesmart.storage.scratch import materialize, materialize_with_metrics

SEGMENT_BITS = 16
# Maximum number of codes per shard (one set of hash tables) and of queries per task.
ROWS_PER_SHARD = 2**20
QUERIES_PER_BLOCK = 2**16

# Maximum number of probes or candidates a task holds in memory at once.
_MAX_CHUNK_ELEMENTS = 2**19
_NEIGHBOURS_SCHEMA = "code binary, neighbour_id long, distance int"
_NEIGHBOUR_ORDER_COLUMNS = ["distance", "neighbour_id"]


def binary_quantize(vector: ColumnOrName) -> Column:
    """Encode a vector as a binary code with one bit set per positive coordinate. Null or empty vectors yield null."""
    vector = as_column(vector)

    def to_hex_digit(offset: Column) -> Column:
        bits = [
            when(nanvl(get(vector, offset + bit), lit(0)) > 0, 8 >> bit).otherwise(0)
            for bit in range(4)
        ]
        return F.hex(sum(bits))

    offsets = sequence(lit(0), (size(vector) - 1).bitwiseOR(7), lit(4))
    return when(
        size(vector) > 0, unhex(array_join(transform(offsets, to_hex_digit), ""))
    )


@stored_result
def nearest_codes(
    rows: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = ROWS_PER_SHARD
) -> DataFrame:
    """Return each query's ``k`` nearest rows by Hamming distance, excluding its own id. Ties go to the smaller id.

    Both inputs need an integer ``id`` and a binary ``code``; other columns are ignored. Rows with a null in either
    are dropped, duplicate ids keep their smallest code, and shorter codes are zero-padded. Returns ``query_id``,
    ``rank`` (1-based), ``neighbour_id`` and ``distance``. A query has fewer than ``k`` results only if there are
    not enough rows.

    Rows are indexed in shards of bounded size. Each pass probes all shards at the next radius for the pending
    queries and merges the results. Identical queries are searched once, and only the ``k + 1`` smallest ids per
    code can appear in a result, so heavily duplicated codes add no search cost.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for")
    rows, queries = (
        materialize(_deduplicate_codes_by_id(df)) for df in (rows, queries)
    )
    max_bits = rows.union(queries).agg(F.max(bit_length("code"))).first()[0] or 1
    n_segments = math.ceil(max_bits / SEGMENT_BITS)
    padded_code = rpad("code", n_segments * SEGMENT_BITS // 8, lit(b"\0"))
    rows, queries = rows.withColumn("code", padded_code), queries.withColumn(
        "code", padded_code
    )
    nearest = _search_knn(
        top_n_per_key(rows, ["code"], ["id"], k + 1).drop("place"),
        queries,
        k + 1,
        n_segments,
        shard_rows,
    )
    matches = skew_aware_join(queries.toDF("query_id", "code"), nearest, "code")
    non_self_matches = matches.filter(col("query_id") != col("neighbour_id"))
    ranked = top_n_per_key(
        non_self_matches, ["query_id"], _NEIGHBOUR_ORDER_COLUMNS, k, "rank"
    )
    return ranked.select("query_id", "rank", "neighbour_id", "distance")


def _deduplicate_codes_by_id(rows: DataFrame) -> DataFrame:
    return (
        rows.select(col("id").cast("long"), "code")
        .dropna()
        .groupBy("id")
        .agg(F.min("code").alias("code"))
    )


def _search_knn(
    rows: DataFrame, queries: DataFrame, k: int, n_segments: int, shard_rows: int
) -> DataFrame:
    """Return the ``k`` nearest rows for each distinct query ``code``."""
    rows, row_metrics = materialize_with_metrics(rows, n=count("*"))
    n_shards = math.ceil(row_metrics["n"] / shard_rows)
    max_distance = lit(n_segments * SEGMENT_BITS)
    nearest = rows.select(
        "code", col("id").alias("neighbour_id"), lit(0).alias("distance")
    ).limit(0)
    pending = queries.select("code", max_distance.alias("bound")).distinct()
    for radius in range(SEGMENT_BITS + 1):
        pending, pending_metrics = materialize_with_metrics(pending, n=count("*"))
        if not pending_metrics["n"] or not n_shards:
            break
        matches = _probe_shards(
            rows, n_shards, pending, pending_metrics["n"], radius, k
        )
        nearest = materialize(
            top_n_per_key(
                nearest.union(matches), ["code"], _NEIGHBOUR_ORDER_COLUMNS, k
            ).drop("place")
        )
        query_stats = nearest.groupBy("code").agg(
            count("*").alias("n"), F.max("distance").alias("furthest")
        )
        pending = (
            pending.join(query_stats, "code", "left")
            .filter(~col("n").eqNullSafe(row_metrics["n"]))
            .select(
                "code",
                when(col("n") == k, col("furthest"))
                .otherwise(max_distance)
                .alias("bound"),
            )
            .filter(col("bound") >= n_segments * (radius + 1))
        )
    return nearest


def _probe_shards(
    rows: DataFrame,
    n_shards: int,
    queries: DataFrame,
    n_queries: int,
    radius: int,
    k: int,
) -> DataFrame:
    """Probe every shard with every query block, using enough blocks to keep all cores busy."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(n_queries / QUERIES_PER_BLOCK),
        min(n_queries, parallelism // n_shards),
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        bucketed = df.withColumn(bucket_col, pmod(F.hash("code"), lit(n_buckets)))
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        ).groupBy("shard", "block")

    tiles = group_by_tile(rows, "shard", n_shards, "block", n_blocks).cogroup(
        group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    )
    return tiles.applyInArrow(
        lambda shard, block: _probe_shard(shard, block, radius, k), _NEIGHBOURS_SCHEMA
    )


def _probe_shard(rows: pa.Table, queries: pa.Table, radius: int, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows within its bound whose minimum segment distance is ``radius``."""
    ids = rows["id"].to_numpy()
    bounds = queries["bound"].to_numpy()
    top_k_chunks = [np.zeros((3, 0), np.int64)]
    if len(rows) and len(queries):
        codes = _split_code_segments(rows)
        query_codes = _split_code_segments(queries)
        for segment in range(codes.shape[1]):
            # Any row closer than this was already found in an earlier table or at a smaller radius.
            pending_idx = np.flatnonzero(bounds >= codes.shape[1] * radius + segment)
            for query_idx, row_idx in _iter_candidates(
                codes[:, segment], query_codes[pending_idx, segment], radius
            ):
                query_idx = pending_idx[query_idx]
                segment_distances = np.bitwise_count(
                    codes[row_idx] ^ query_codes[query_idx]
                )
                distances = segment_distances.sum(axis=1, dtype=np.int64)
                within_bound = np.flatnonzero(distances <= bounds[query_idx])
                unseen = within_bound[
                    segment_distances[within_bound].argmin(axis=1) == segment
                ]
                top_k_chunks.append(
                    _top_k_per_query(
                        np.stack(
                            (ids[row_idx[unseen]], distances[unseen], query_idx[unseen])
                        ),
                        k,
                    )
                )
    neighbour_ids, distances, query_idx = _top_k_per_query(np.hstack(top_k_chunks), k)
    columns = [
        queries["code"].take(query_idx),
        neighbour_ids,
        distances.astype(np.int32),
    ]
    return pa.table(columns, ["code", "neighbour_id", "distance"])


def _split_code_segments(table: pa.Table) -> np.ndarray:
    return (
        text_bytes(table["code"].combine_chunks())[0]
        .view(np.uint16)
        .reshape(len(table), -1)
    )


def _iter_candidates(
    row_segments: np.ndarray, query_segments: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Probe a hash table and yield the query and row indices of segments that differ in exactly ``radius`` bits."""
    values = np.arange(2**SEGMENT_BITS)
    flip_masks = values[np.bitwise_count(values) == radius]
    hash_table = np.argsort(row_segments, kind="stable")
    bucket_sizes = np.bincount(row_segments, minlength=len(values))
    bucket_starts = counts_to_offsets(bucket_sizes)
    for query_chunk in portions(
        np.full(len(query_segments), len(flip_masks)), _MAX_CHUNK_ELEMENTS
    ):
        probes = (query_segments[query_chunk, None] ^ flip_masks).ravel()
        hits = np.flatnonzero(bucket_sizes[probes])
        buckets = probes[hits]
        query_idx = query_chunk.start + hits // len(flip_masks)
        for hit_chunk in portions(bucket_sizes[buckets], _MAX_CHUNK_ELEMENTS):
            hit_idx, offsets = expand_counts(bucket_sizes[buckets[hit_chunk]])
            yield query_idx[hit_chunk][hit_idx], hash_table[
                bucket_starts[buckets[hit_chunk]][hit_idx] + offsets
            ]


def _top_k_per_query(matches: np.ndarray, k: int) -> np.ndarray:
    """Keep each query's top ``k`` matches by distance, then id. Each array column is (id, distance, query)."""
    matches = matches[:, np.lexsort(matches)]
    return matches[:, expand_counts(run_lengths(matches[2]))[1] < k]
