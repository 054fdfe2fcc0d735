"""Skew-aware joins for data where a few hot keys, such as a guest account, cover most rows."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

from salesmart.operators.records import first_per_key
from salesmart.operators.sizing import fits_broadcast, fits_hash_join
from salesmart.session import get_shuffle_partitions
from salesmart.storage.scratch import new_scratch_path, write_bucketed

# The fraction of rows sampled to detect hot keys, and the number of salts a hot key gets per average
# task's worth of rows. Both affect only load balancing, never the join result.
SAMPLE_FRACTION = 0.01
PIECES_PER_TASK = 8

JoinKey = str | Sequence[str]


class KeyFrequencies:
    """Key frequency estimates for a materialized DataFrame, sampled lazily once and reusable across joins."""

    def __init__(self, rows: DataFrame, *keys: JoinKey):
        self.rows = rows
        self._keys = [_get_key_columns(key) for key in keys]

    def fanouts(self, key: JoinKey) -> dict[int, int]:
        """Return salt counts by key hash for hot keys, those with over half of an average task's rows."""
        return self._fanouts.get(self._keys.index(_get_key_columns(key)), {})

    def with_fanout(self, rows: DataFrame, key: JoinKey) -> DataFrame:
        """Add ``_fanout``, the salt count for each row's key value, to any DataFrame with the key columns."""
        return _with_fanout(rows, _get_key_columns(key), self.fanouts(key))

    def salted_by(self, rows: DataFrame, key: JoinKey, column: str) -> DataFrame:
        """Add a ``_salt`` that spreads each hot key while co-locating its rows that have the same ``column`` value."""
        return (
            self.with_fanout(rows, key)
            .withColumn("_salt", pmod(F.hash(column), "_fanout"))
            .drop("_fanout")
        )

    @cached_property
    def _fanouts(self) -> dict[int, dict[int, int]]:
        """Salt counts per join key. Each key has at most twice as many hot values as there are shuffle partitions."""
        n_partitions = get_shuffle_partitions(self.rows.sparkSession)
        hashes = posexplode(array(*[xxhash64(*key) for key in self._keys])).alias(
            "key", "key_hash"
        )
        sample = self.rows.sample(SAMPLE_FRACTION, seed=0).select(hashes)
        counts = sample.groupingSets(
            [["key", "key_hash"], []], "key", "key_hash"
        ).count()
        top_counts = counts.orderBy(desc("count"), "key").take(
            2 * n_partitions * len(self._keys) + 1
        )
        fanouts = defaultdict(dict)
        for key, key_hash, n in top_counts[1:]:
            rows_per_task = top_counts[0]["count"] / len(self._keys) / n_partitions
            if 2 * n > rows_per_task:
                fanouts[key][key_hash] = math.ceil(PIECES_PER_TASK * n / rows_per_task)
        return fanouts


KeyFrequencySource = DataFrame | KeyFrequencies | None


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinKey,
    frequencies: KeyFrequencySource = None,
) -> DataFrame:
    """Left-join ``rows`` to ``lookup_df``, which must have at most one row per key.

    Skew is handled as in :func:`skew_aware_join`. If the lookup table is too large to broadcast but its partitions
    are small enough, a shuffle hash join is used to avoid sorting ``rows``.
    """
    use_hash_join = not fits_broadcast(lookup_df) and fits_hash_join(lookup_df)
    rows, lookup_df, keys = _salt_if_skewed(rows, lookup_df, on, frequencies)
    return rows.join(
        lookup_df.hint("shuffle_hash") if use_hash_join else lookup_df, keys, "left"
    ).drop("_salt")


def lookup_join_distinct(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinKey,
    frequencies: KeyFrequencies,
    id_col: str,
) -> DataFrame:
    """Join as in :func:`lookup_join` and deduplicate by ``id_col``. Rows with the same ID must be exact duplicates.

    Duplicates have the same key and salt, so the join co-locates them and deduplication needs no extra shuffle.
    """
    keys = _get_key_columns(on)
    replicated = _replicate_per_salt(lookup_df, rows, keys, frequencies.fanouts(keys))
    replicated = (
        replicated.hint("shuffle_hash") if fits_hash_join(lookup_df) else replicated
    )
    joined = frequencies.salted_by(rows, keys, id_col).join(
        replicated, [*keys, "_salt"], "left"
    )
    return first_per_key(joined, [*keys, "_salt", id_col], [id_col]).drop("_salt")


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinKey,
    frequencies: KeyFrequencySource = None,
) -> DataFrame:
    """Inner-join ``rows``, whose keys may be skewed, with ``lookup_df``.

    If either side is within ``spark.sql.autoBroadcastJoinThreshold`` this is a plain join: Spark broadcasts
    a small lookup table, and a small left side can't overload a task. Otherwise both sides are shuffled,
    and every hot key, including null, is salted across tasks in proportion to its frequency.

    Hot keys are detected eagerly by a job that samples ``frequencies``, which defaults to ``rows``. Pass the
    upstream table of ``rows`` if it is cheaper to scan, a static table if ``rows`` is a stream, or a
    :class:`KeyFrequencies` to share one sample across joins.
    """
    rows, lookup_df, keys = _salt_if_skewed(rows, lookup_df, on, frequencies)
    return rows.join(lookup_df, keys).drop("_salt")


class RepeatedLookup:
    """A :func:`lookup_join` for materialized rows that are joined repeatedly, such as edges in a graph algorithm.

    The first join that would shuffle the rows writes them salted and bucketed. Only lookup tables shuffle after that.
    """

    def __init__(self, frequencies: KeyFrequencies, on: JoinKey):
        self._usage = frequencies
        self._keys = _get_key_columns(on)
        # Allocate the path now so it outlives the scratch space of the step that writes to it.
        self._path = new_scratch_path(frequencies.rows.sparkSession, "buckets")

    def __call__(self, lookup_df: DataFrame) -> DataFrame:
        """Left-join the rows to ``lookup_df``, which must have at most one row per key."""
        rows, keys = self._usage.rows, self._keys
        if fits_broadcast(lookup_df) or fits_broadcast(rows):
            return lookup_join(rows, lookup_df, keys, self._usage)
        replicated = _replicate_per_salt(
            lookup_df, rows, keys, self._usage.fanouts(keys)
        )
        replicated = (
            replicated.hint("shuffle_hash") if fits_hash_join(lookup_df) else replicated
        )
        return self._buckets.join(replicated, [*keys, "_salt"], "left").drop("_salt")

    @cached_property
    def _buckets(self) -> DataFrame:
        salted = _add_salt(
            self._usage.rows, self._keys, self._usage.fanouts(self._keys)
        )
        return write_bucketed(salted, [*self._keys, "_salt"], self._path)


def _get_key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _salt_if_skewed(
    rows: DataFrame, lookup_df: DataFrame, on: JoinKey, frequencies: KeyFrequencySource
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of the join and the join keys, adding ``_salt`` if skew requires it."""
    keys = _get_key_columns(on)
    if not isinstance(frequencies, KeyFrequencies):
        frequencies = KeyFrequencies(rows if frequencies is None else frequencies, keys)
    if frequencies.rows.isStreaming:
        raise ValueError(
            "A stream can't be sampled; pass stored rows that use the keys as it does"
        )
    if fits_broadcast(lookup_df) or fits_broadcast(frequencies.rows):
        return rows, lookup_df, keys
    if fanouts := frequencies.fanouts(keys):
        return (
            _add_salt(rows, keys, fanouts),
            _replicate_per_salt(lookup_df, rows, keys, fanouts),
            [*keys, "_salt"],
        )
    return rows, lookup_df, keys


def _add_salt(
    rows: DataFrame, keys: Sequence[str], fanouts: Mapping[int, int]
) -> DataFrame:
    """Assign one ``_salt`` value to each row."""
    # Unlike a random salt, the partition ID is stable across task retries.
    salt = spark_partition_id() % col("_fanout")
    return _with_fanout(rows, keys, fanouts).withColumn("_salt", salt).drop("_fanout")


def _replicate_per_salt(
    lookup_df: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    fanouts: Mapping[int, int],
) -> DataFrame:
    """Replicate each row of ``lookup_df`` for every ``_salt`` value its key can have in ``rows``."""
    # Equal keys produce the same hash only if their data types match.
    cast_df = lookup_df.withColumns(
        {key: col(key).try_cast(rows.schema[key].dataType) for key in keys}
    )
    salts = explode(sequence(lit(0), col("_fanout") - 1))
    return (
        _with_fanout(cast_df, keys, fanouts).withColumn("_salt", salts).drop("_fanout")
    )


def _with_fanout(
    df: DataFrame, keys: Sequence[str], fanouts: Mapping[int, int]
) -> DataFrame:
    # Rounding fanouts up to powers of two groups the hashes into a few IN lists, which avoids a join.
    hashes_by_fanout = defaultdict(list)
    for key_hash, fanout in fanouts.items():
        hashes_by_fanout[1 << (fanout - 1).bit_length()].append(f"{key_hash}L")
    cases = " ".join(
        f"WHEN _key_hash IN ({', '.join(literals)}) THEN {fanout}"
        for fanout, literals in hashes_by_fanout.items()
    )
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    return hashed.withColumn(
        "_fanout", expr(f"CASE {cases} ELSE 1 END" if cases else "1")
    ).drop("_key_hash")
