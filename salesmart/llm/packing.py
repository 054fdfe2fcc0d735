"""Pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. A lower
bound from dual feasible functions identifies the partitions that are provably optimal. The rest are paired up to
exchange pieces and are repacked.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    pmod,
    row_number,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from salesmart.llm.corpus import (
    deduplicate_by_key,
    restore_columns,
    stash_columns,
    low_footprint_conf,
)
from salesmart.session import get_shuffle_partitions
from salesmart.storage.scratch import materialize, materialize_with_metrics

PIECES_PER_PARTITION = 8192

# Partitions are paired within blocks of this many consecutive partition ids.
_NEIGHBOURHOOD_SIZE = 256
# Number of staircase functions evaluated for the lower bound.
_NUM_DUAL_FEASIBLE_FUNCTIONS = 20
_PLACEMENT_SCHEMA = "doc_id long, piece int, length long, partition int, bin long, offset long, bins long, bound long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    max_repack_rounds: int = 4,
    partition_pieces: int = PIECES_PER_PARTITION,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Sequences are filled contiguously from offset 0.

    A piece is keyed by ``doc_id`` and ``piece`` and has a ``length`` from 1 to ``capacity``, as produced by
    :func:`~salesmart.llm.tokens.tokenize_into_pieces`; any other length raises an error. Rows with a null in either
    key column are dropped, and duplicate keys keep the shortest row. Input columns are preserved unless an added
    column has the same name.

    Each row includes an optimality certificate: its ``partition``, the number of sequences that partition uses
    (``partition_sequences``) and a lower bound on that number (``partition_bound``). Repacking continues while it
    reduces the sequence count, for at most ``max_repack_rounds`` rounds. Each round can double a partition's size.
    """
    length = col("length")
    with low_footprint_conf(pieces.sparkSession):
        pieces = deduplicate_by_key(
            materialize(pieces), ["doc_id", "piece"], least="length"
        )
    n_pieces, n_valid = pieces.agg(
        count("*"), count_if(length.between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_partitions = max(1, math.ceil(n_pieces / partition_pieces))
    partitioned = pieces.select(
        col("doc_id").cast("long"),
        col("piece").cast("int"),
        length.cast("long"),
        pmod(F.hash("doc_id", "piece"), lit(n_partitions)).alias("partition"),
    )
    placements = materialize(
        _group_by_partition_id(partitioned, "partition").applyInArrow(
            lambda rows: _pack_partition(rows, capacity), _PLACEMENT_SCHEMA
        )
    )
    prev_sequence_count = math.inf
    for iteration in range(max_repack_rounds):
        partition_stats, metrics = materialize_with_metrics(
            placements.select("partition", "bins", "bound").distinct(),
            sequences=F.sum("bins"),
            with_gap=count_if(col("bins") > col("bound")),
        )
        if metrics["with_gap"] < 2 or metrics["sequences"] == prev_sequence_count:
            break
        placements = _repack_partition_pairs(
            placements, partition_stats, iteration, capacity
        )
        prev_sequence_count = metrics["sequences"]
    return _join_placements(pieces, placements)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_pieces` output to one row per sequence: ``length``, ``ids``, ``doc_ids``, ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    pieces = col("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .withColumn(
            "ids", aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids))
        )
        .withColumns({"doc_ids": pieces["doc_id"], "offsets": pieces["offset"]})
        .drop("pieces")
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin and offset, placing pieces longest first into the fullest bin that fits them."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    residuals = []
    bins_by_residual = defaultdict(list)
    n_bins = 0
    sizes = lengths.tolist()
    for piece in np.argsort(-lengths, kind="stable").tolist():
        best_fit_idx = bisect_left(residuals, sizes[piece])
        if best_fit_idx == len(residuals):
            residual = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_idx]
        bins[piece], offsets[piece], residual = (
            bin_id,
            capacity - residual,
            residual - sizes[piece],
        )
        if not bins_by_residual[residual]:
            insort(residuals, residual)
        bins_by_residual[residual].append(bin_id)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the pieces (Fekete and Schepers, 2001).

    A dual feasible function transforms sizes so that any feasible bin stays feasible, so the transformed volume
    also gives a bound. The identity and staircase functions are evaluated at every threshold: pieces below the
    threshold are dropped, and pieces that leave less free space than the threshold count as a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    steps = np.arange(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1)[:, None]
    quotients, remainders = np.divmod((steps + 1) * sizes, capacity)
    mapped_sizes = np.vstack(
        (sizes, np.where(remainders == 0, steps * sizes, quotients * capacity))
    )
    mapped_capacity = mapped_sizes[:, -1:]
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    cumulative_volume = np.cumsum(mapped_sizes * counts, axis=1)
    medium_volume = (
        cumulative_volume[:, capacity - thresholds]
        - cumulative_volume[:, thresholds - 1]
    )
    n_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    return int((n_large - (-medium_volume // mapped_capacity)).max())


def _group_by_partition_id(df: DataFrame, partition_col: str) -> GroupedData:
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), partition_col
    ).groupBy(partition_col)


def _repack_partition_pairs(
    placements: DataFrame, partition_stats: DataFrame, iteration: int, capacity: int
) -> DataFrame:
    """Repack partitions with an optimality gap in pairs that vary by iteration. Other partitions are unchanged."""
    block_start = col("partition") - col("partition") % _NEIGHBOURHOOD_SIZE
    rank = row_number().over(
        Window.partitionBy(block_start).orderBy(xxhash64("partition", lit(iteration)))
    )
    pair_id = ((block_start + rank - 1) / 2).cast("int")
    pairs = partition_stats.filter(col("bins") > col("bound")).select(
        "partition", pair_id.alias("pair")
    )
    repacked = _group_by_partition_id(
        placements.join(pairs, "partition"), "pair"
    ).applyInArrow(lambda rows: _repack_pair(rows, capacity), _PLACEMENT_SCHEMA)
    return materialize(
        repacked.unionByName(placements.filter(col("bins") == col("bound")))
    )


def _join_placements(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    added_columns = {
        "sequence_id": shiftleft(col("partition").cast("long"), 32) + col("bin"),
        "offset": col("offset"),
        "partition": col("partition"),
        "partition_sequences": col("bins"),
        "partition_bound": col("bound"),
    }
    return restore_columns(
        stash_columns(pieces, "doc_id", "piece").join(placements, ["doc_id", "piece"]),
        added_columns,
    )


def _sort_deterministically(rows: pa.Table) -> pa.Table:
    """Sort by key so that task retries produce the same result, since row order after a shuffle is not guaranteed."""
    return rows.sort_by([("doc_id", "ascending"), ("piece", "ascending")])


def _pack_partition(rows: pa.Table, capacity: int) -> pa.Table:
    rows = _sort_deterministically(rows)
    bins, offsets = best_fit_decreasing(rows["length"].to_numpy(), capacity)
    return _build_placement_table(
        rows, rows["partition"][0].as_py(), bins, offsets, capacity
    )


def _repack_pair(rows: pa.Table, capacity: int) -> pa.Table:
    """Move full bins to the first partition and the rest to the second, repacking the latter unless that adds bins."""
    rows = _sort_deterministically(rows)
    lengths, partitions, offsets = (
        rows[name].to_numpy() for name in ("length", "partition", "offset")
    )
    first, second = partitions.min(), partitions.max()
    _, bins = np.unique(
        2 * rows["bin"].to_numpy() + (partitions == second), return_inverse=True
    )
    if first == second:
        return _build_placement_table(rows, first, bins, offsets, capacity)
    is_full = np.bincount(bins, lengths) == capacity
    full_idx = np.flatnonzero(is_full[bins])
    partial_idx = np.flatnonzero(~is_full[bins])
    placements = best_fit_decreasing(lengths[partial_idx], capacity)
    if placements[0].max(initial=-1) + 1 > np.count_nonzero(~is_full):
        placements = bins[partial_idx], offsets[partial_idx]
    full_bins_table = _build_placement_table(
        rows.take(full_idx), first, bins[full_idx], offsets[full_idx], capacity
    )
    return pa.concat_tables(
        [
            full_bins_table,
            _build_placement_table(
                rows.take(partial_idx), second, *placements, capacity
            ),
        ]
    )


def _build_placement_table(
    rows: pa.Table, partition: int, bins: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.Table:
    used_bins, bins = np.unique(bins, return_inverse=True)
    return pa.table(
        {
            **{name: rows[name] for name in ("doc_id", "piece", "length")},
            "partition": np.full(len(rows), partition, np.int32),
            "bin": bins,
            "offset": offsets,
            "bins": np.full(len(rows), len(used_bins)),
            "bound": np.full(
                len(rows), bin_count_lower_bound(rows["length"].to_numpy(), capacity)
            ),
        }
    )
