"""Fuzzy matching of strings at edit distance 1, using blocking to avoid comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    stack,
    struct,
    xxhash64,
)

from salesmart.operators.lookup import KeyFrequencies, skew_aware_join, lookup_join
from salesmart.storage.scratch import materialize

# The fraction of blocking keys sampled to detect large blocks. It affects candidate generation, never the result.
_COUNTED_FRACTION = 0.1


def find_single_edit_matches(
    df: DataFrame,
    id_col: str,
    text_col: str,
    scope_cols: Sequence[str],
    max_gaps: int = 256,
    max_block_size: int = 64,
) -> DataFrame:
    """Return the pairs (``id_col``, ``other``) whose strings differ by one insertion, deletion or substitution.

    Rows match only if they agree on ``scope_cols``, and strings must be unique within each scope. Each match is
    returned in both directions. ``df`` is scanned eagerly and again later, so it should be materialized.

    Strings are blocked by pattern: a length, a wildcard gap, and the prefix and suffix around the gap. Strings one
    edit apart share a pattern. The gap initially covers half of the string, giving four patterns, and blocks of up to
    about ``max_block_size`` strings are compared pairwise. In larger blocks the gap is split into single characters,
    so the alphabet bounds the block size. Gaps are wider only for strings longer than ``max_gaps``, to keep their
    cost linear. Neither limit affects the result.
    """
    texts = df.select(
        id_col, text_col, struct(*scope_cols) if scope_cols else lit(0)
    ).toDF("id", "text", "scope")
    with_lengths = texts.withColumn(
        "length", explode(array(F.length("text"), F.length("text") + 1))
    ).filter("length > 0")
    blocks = _split_gaps(
        with_lengths.withColumns({"start": lit(0), "width": col("length")}), 2
    )

    sample_counts = blocks.sample(_COUNTED_FRACTION, seed=0).groupBy("pattern").count()
    hot_patterns = materialize(
        sample_counts.filter(col("count") > _COUNTED_FRACTION * max_block_size)
    )
    if hot_patterns.isEmpty():
        matches = _match_small_blocks(blocks)
    else:
        frequencies = KeyFrequencies(blocks, "pattern")
        small_blocks = lookup_join(blocks, hot_patterns, "pattern", frequencies).filter(
            col("count").isNull()
        )
        large_blocks = materialize(
            skew_aware_join(blocks, hot_patterns, "pattern", frequencies).drop(
                "pattern", "count"
            )
        )
        matches = _match_small_blocks(small_blocks).union(
            _match_large_blocks(large_blocks, max_gaps)
        )
    return matches.distinct().select(
        stack(lit(2), "a", "b", "b", "a").alias(id_col, "other")
    )


def _split_gaps(blocks: DataFrame, parts: int) -> DataFrame:
    """Split each gap into gaps of width ``ceil(length / parts)`` and compute the ``pattern`` hash for each."""
    length, start = col("length"), col("start")
    width = ceil(length / parts).cast("int")
    starts = sequence(start, least(start + col("width"), length) - 1, width)
    pattern = xxhash64(
        "scope",
        length,
        start,
        left("text", start),
        right("text", length - start - width),
    )
    return blocks.withColumn("start", explode(starts)).withColumns(
        {"width": width, "pattern": pattern}
    )


def _match_small_blocks(blocks: DataFrame) -> DataFrame:
    """Compare each full-length string with the preceding strings in its block, which include all shorter ones."""
    preceding = (
        Window.partitionBy("pattern")
        .orderBy("fills_gap", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Repartition first, or the window's shuffle would carry each string twice: as a column and inside the struct.
    partitioned = blocks.withColumn("fills_gap", _is_full_length()).repartition(
        "pattern"
    )
    return _verify_candidates(
        partitioned.withColumn(
            "earlier", collect_list(struct("id", "text", "scope")).over(preceding)
        )
        .filter("fills_gap")
        .select(
            "id", "text", "scope", inline("earlier").alias("b", "text_b", "scope_b")
        )
        .withColumnsRenamed({"id": "a", "text": "text_a", "scope": "scope_a"})
    )


def _match_large_blocks(blocks: DataFrame, max_gaps: int) -> DataFrame:
    """Match on narrower gaps. These produce many patterns per string, so only IDs are shuffled with them."""
    patterns = _split_gaps(blocks, max_gaps)
    full_length = patterns.filter(_is_full_length()).select(
        "pattern", col("id").alias("other")
    )
    candidates = (
        patterns.join(full_length.hint("shuffle_hash"), "pattern")
        .filter(col("id") != col("other"))
        .select(least("id", "other").alias("a"), greatest("id", "other").alias("b"))
        .distinct()
    )
    texts = blocks.select("id", "text", "scope").distinct()
    return _verify_candidates(
        candidates.join(texts.toDF("a", "text_a", "scope_a"), "a").join(
            texts.toDF("b", "text_b", "scope_b"), "b"
        )
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Check each candidate's scope and edit distance, since hash collisions and wide gaps allow false positives."""
    is_match = (col("scope_a") == col("scope_b")) & (
        levenshtein("text_a", "text_b", threshold=1) == 1
    )
    matches = candidates.filter((col("a") != col("b")) & is_match)
    return matches.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))


def _is_full_length() -> Column:
    return col("length") == F.length("text")
