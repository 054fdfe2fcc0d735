"""Detect and remove passages duplicated across documents, using a sparse suffix array (see ``suffixes``)."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from salesmart.llm.corpus import (
    given,
    deduplicate_by_doc_id,
    restore_columns,
    stash_columns,
    stored_result,
    select_doc_texts,
)
from salesmart.llm.suffixes import (
    BRANCHES_SCHEMA,
    KEYS_SCHEMA,
    SPANS_SCHEMA,
    SUFFIXES_SCHEMA,
    SamplingConfig,
    branch_off,
    compare_neighbours,
    suffix_keys,
    suffix_rows,
)
from salesmart.llm.words import PRESERVE_CASE, find_word_boundaries
from salesmart.operators.lookup import skew_aware_join
from salesmart.operators.sizing import repartition_if_small
from salesmart.storage.scratch import materialize

# A key with more suffixes than this is a hot key and is split into pieces that are sorted separately.
SUFFIXES_PER_PIECE = 256


@stored_result
def repeated_passages(
    docs: DataFrame, min_words: int = 50, piece_suffixes: int = SUFFIXES_PER_PIECE
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for each passage duplicated from documents with smaller ids.

    A word belongs to a passage if it is part of a sequence of ``min_words`` words that also occurs in such a
    document. Passages are maximal; ``start`` and the exclusive ``end`` are zero-based word offsets. Words are split
    on ASCII whitespace and compared with A-Z lowercased. Repetition within a single document is not reported, and
    null or short texts yield no passages. Rows with a null id are dropped, the rest are deduplicated by id, and
    other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word")
    texts = select_doc_texts(docs)
    sampling = SamplingConfig(min_words, max(1, min_words // 3))
    keys = materialize(
        repartition_if_small(texts).mapInArrow(
            partial(suffix_keys, sampling=sampling), KEYS_SCHEMA
        )
    )
    candidate_docs = texts.join(
        materialize(_find_shared_keys(keys, piece_suffixes)), "doc_id"
    )
    suffixes = materialize(
        candidate_docs.mapInArrow(
            partial(suffix_rows, sampling=sampling), SUFFIXES_SCHEMA
        )
    )
    spans = materialize(
        suffixes.filter(col("pieces") == 1)
        .unionByName(
            _split_hot_keys(
                suffixes.filter(col("pieces") > 1), sampling, piece_suffixes
            )
        )
        .repartition("key", pmod(xxhash64("doc_id", "place"), "pieces"))
        .sortWithinPartitions("key", "right", "left", "doc_id")
        .mapInArrow(partial(compare_neighbours, sampling=sampling), SPANS_SCHEMA)
    )
    return _merge_overlapping_spans(_resolve_repeated_spans(spans))


def cut_repeated_passages(
    docs: DataFrame, min_words: int = 50, passages: str | None = None
) -> DataFrame:
    """Remove each document's :func:`repeated_passages` from ``text``, preserving all other columns.

    The document with the smallest id keeps its copy of a passage. A passage's trailing whitespace is removed with
    it; all other text is unchanged. If ``passages`` is set, a column of that name lists the removed spans.
    """
    duplicate_spans = repeated_passages(docs, min_words)
    spans_by_doc = duplicate_spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("passages")
    )
    docs_with_spans = stash_columns(deduplicate_by_doc_id(docs), "doc_id").join(
        spans_by_doc, "doc_id", "left"
    )
    text, spans = given("text"), col("passages")
    cleaned_text = arrow_udf(_remove_passages, "binary")(
        when(spans.isNotNull(), text.cast("binary")), spans
    ).cast("string")
    extra_columns = {passages: coalesce(spans, array())} if passages else {}
    return restore_columns(
        docs_with_spans, {"text": coalesce(cleaned_text, text), **extra_columns}
    )


def _find_shared_keys(keys: DataFrame, piece_suffixes: int) -> DataFrame:
    """Collect each document's keys that also occur in another. Only their suffixes can match and need sorting."""
    n_pieces = ceil(F.sum("suffixes") / piece_suffixes).alias("pieces")
    shared_keys = (
        keys.groupBy("key")
        .agg(count("*").alias("holders"), n_pieces)
        .filter(col("holders") > 1)
    )
    key_list = collect_list(struct("key", "pieces"))
    return (
        skew_aware_join(keys, shared_keys, "key")
        .groupBy("doc_id")
        .agg(key_list.alias("shared"))
    )


def _split_hot_keys(
    hot_suffixes: DataFrame, sampling: SamplingConfig, piece_suffixes: int
) -> DataFrame:
    """Split hot keys by content. Salting resolves fewer matches locally, so it is reserved for keys that stay hot."""
    references = hot_suffixes.groupBy("key").agg(
        F.min(struct("doc_id", "place", "left", "right")).alias("model")
    )
    assign_subkeys = partial(branch_off, sampling=sampling)
    branches = materialize(
        skew_aware_join(hot_suffixes, references, "key").mapInArrow(
            assign_subkeys, BRANCHES_SCHEMA
        )
    )
    piece_counts = branches.groupBy("key").agg(
        ceil(count("*") / piece_suffixes).alias("pieces")
    )
    return skew_aware_join(branches, piece_counts, "key")


def _resolve_repeated_spans(spans: DataFrame) -> DataFrame:
    """Return confirmed duplicate spans, plus unresolved spans whose window hash occurs with a smaller ``doc_id``."""
    unresolved = spans.filter(col("window").isNotNull())
    id_bounds = unresolved.groupBy("window").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_spans = skew_aware_join(
        unresolved, id_bounds.filter(col("first_id") < col("last_id")), "window"
    )
    duplicates = shared_spans.filter(col("doc_id") > col("first_id")).select(
        spans.columns
    )
    return spans.filter(col("window").isNull()).union(duplicates)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_new", col("start") > prev_max_end)
        .withColumn("passage", count_if("is_new").over(doc_window))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage")
    )


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), passages.to_pylist())
    return pa.array(
        [spans and _remove_spans(text, spans) for text, spans in pairs], pa.binary()
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    word_starts = [
        *find_word_boundaries(text.translate(PRESERVE_CASE))[0].tolist(),
        len(text),
    ]
    boundaries = [
        0,
        *(word_starts[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
