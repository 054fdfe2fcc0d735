"""Benchmark decontamination: find exact and fuzzy matches of benchmark items to exclude from training data."""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, make_valid_utf8

from salesmart.llm.corpus import low_footprint_conf
from salesmart.llm.item_index import ItemIndex, find_item_matches, build_item_index
from salesmart.llm.words import STRIP_PUNCTUATION, Words, chunk_batches, split_words
from salesmart.operators.sizing import repartition_if_small
from salesmart.storage.scratch import materialize

# Items are indexed and sent to tasks in shards of this many characters. An index uses about 50 bytes per character.
MAX_CHARS_PER_SHARD = 2**21

# No-break space, inverted marks, guillemets, Unicode's general punctuation, and the CJK space, comma and full stop.
_UNICODE_PUNCTUATION_REGEX = r"[\x{a0}¡¿«»\x{2000}-\x{206f}\x{3000}-\x{3002}]"
_LEAKS_SCHEMA = "doc_id long, item_id long, distance long, start long, end long"


def find_benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    percent: int = 20,
    recall: float = 0.99,
    shard_characters: int = MAX_CHARS_PER_SHARD,
) -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) in documents, with up to ``percent`` percent of their words edited.

    Every item-sized window of every document is considered. Windows that share enough word pairs with the items to
    be candidates are embedded and hashed, with enough repetitions to reach the target ``recall`` on the most heavily
    edited copies (see ``cgk``). Each collision is verified using the exact edit distance of the full item, so exact
    copies are always found and there are no false positives. Case and punctuation are ignored.

    Returns one row per matching document and item: ``doc_id``, ``item_id``, the minimum word-level edit ``distance``,
    and the match's zero-based word offsets ``start`` and ``end`` (exclusive). Documents and items without words never
    match. Each row of ``docs`` is searched independently, regardless of its ID. Items are deduplicated, and other
    columns are ignored.

    Documents aren't shuffled. They are scanned once per benchmark shard.
    """
    if not 0 <= percent <= 33 or not 0 < recall < 1:
        raise ValueError(
            "The percentage must be from 0 to 33, and the recall between 0 and 1"
        )
    text = make_valid_utf8(col("text").cast("string")).alias("text")
    doc_texts = repartition_if_small(docs.select(col("doc_id").cast("long"), text))
    distinct_items = (
        items.select(col("item_id").cast("long"), text).dropna(subset="text").distinct()
    )
    leaks = docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA).limit(0)
    for shard in _iter_item_shards(distinct_items, shard_characters):
        index = build_item_index(
            _split_normalized_words(pa.array([item.text for item in shard])),
            percent,
            recall,
        )
        find_shard_leaks = partial(
            _find_leaks_in_batches,
            index=index,
            item_ids=[item.item_id for item in shard],
        )
        with low_footprint_conf(docs.sparkSession):
            leaks = leaks.union(
                materialize(doc_texts.mapInArrow(find_shard_leaks, _LEAKS_SCHEMA))
            )
    return leaks


def drop_contaminated(
    docs: DataFrame, items: DataFrame, percent: int = 20, recall: float = 0.99
) -> DataFrame:
    """Drop rows of ``docs`` whose ``doc_id`` is flagged by :func:`find_benchmark_leaks`, preserving all columns."""
    contaminated_ids = find_benchmark_leaks(docs, items, percent, recall).select(
        "doc_id"
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _iter_item_shards(items: DataFrame, max_chars: int) -> Iterator[list[Row]]:
    """Yield items in shards of at most ``max_chars`` characters, fetching one partition at a time to the driver.

    An oversized item gets its own shard.
    """
    total_chars = items.agg(F.sum(length("text") + 1)).first()[0] or 0
    sorted_items = items.repartitionByRange(
        total_chars // max_chars + 1, *items.columns
    ).sortWithinPartitions(*items.columns)
    shard, shard_chars = [], 0
    for item in sorted_items.toLocalIterator():
        if shard and shard_chars + len(item.text) >= max_chars:
            yield shard
            shard, shard_chars = [], 0
        shard.append(item)
        shard_chars += len(item.text) + 1
    if shard:
        yield shard


def _split_normalized_words(texts: pa.Array) -> Words:
    return split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_REGEX, " "
        ),
        STRIP_PUNCTUATION,
    )


def _find_leaks_in_batches(
    batches: Iterable[pa.RecordBatch], index: ItemIndex, item_ids: list[int]
) -> Iterator[pa.RecordBatch]:
    item_ids = pa.array(item_ids, pa.int64())
    for batch in chunk_batches(batches):
        doc_indices, item_indices, distance, start, end = find_item_matches(
            _split_normalized_words(batch["text"]), index
        ).T
        id_columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "item_id": item_ids.take(item_indices),
        }
        yield pa.record_batch(
            {**id_columns, "distance": distance, "start": start, "end": end}
        )
