"""Assign records to weighted shards using rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard is scored with a hash of the record key and the shard index, and the highest score wins. Adding a shard or
increasing its weight only moves records into that shard; retiring a shard only moves the records it held.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from salesmart.functions.columns import ColumnOrName, as_column, quoted
from salesmart.llm.corpus import given, restore_columns, stash_columns
from salesmart.operators.ordered import SLICE_COLUMN, with_running_sums
from salesmart.operators.records import sortable_columns
from salesmart.session import get_shuffle_partitions

_FRACTION_BITS = 52


def rendezvous_shard(key: ColumnOrName, weights: Sequence[float]) -> Column:
    """Return the shard index for a key. Keys are distributed in proportion to ``weights``.

    A shard's score is ``weight / -ln(u)`` for a hash ``u`` between 0 and 1 (Schindelhauer and Schomaker, 2005). Set
    a shard's weight to 0 to retire it. Keys are hashed as strings regardless of type, and null is a valid key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one of them positive"
        )
    key_string = as_column(key).cast("string")

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_string, shard), 64 - _FRACTION_BITS) + 0.5
        ) / 2**_FRACTION_BITS
        return struct((weight / -ln(uniform)).alias("bid"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, which shuffles each shard deterministically. Rows with duplicate or null keys are
    all kept; those with the same key share a shard and are ordered by their other columns. Existing ``shard`` and
    ``slot`` columns are replaced. Slots are computed per hash range, so no task processes an entire shard.
    """
    slice_bits = (16 * get_shuffle_partitions(df.sparkSession)).bit_length()
    key_hash = xxhash64(col(quoted(key)).cast("string"))
    sharded = stash_columns(
        df,
        rendezvous_shard(quoted(key), weights).alias("shard"),
        key_hash.alias("position"),
        shiftright(key_hash, 64 - slice_bits).alias(SLICE_COLUMN),
        lit(1).alias("rows"),
    )
    sort_columns = ["position", *map(given, sortable_columns(df))]
    numbered = with_running_sums(sharded, ["shard"], sort_columns, ["rows"])
    return restore_columns(
        numbered, {"shard": col("shard"), "slot": col("running_rows") - 1}
    )


def write_shards(
    df: DataFrame, key: str, weights: Sequence[float], output_dir: str
) -> None:
    """Write :func:`assign_shards` to a new ``output_dir``, partitioned by shard, with consecutive slots per file."""
    partitioned = assign_shards(df, key, weights).repartitionByRange("shard", "slot")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
