"""Exact corpus-wide n-gram counts, joined back to the documents that contain the n-grams.

Documents are grouped into blocks of a few megabytes and exploded into ``(block, n-gram, count)`` entries. The entries
are partitioned by n-gram hash, and each partition is aggregated into a count table that is joined back to its
entries. Three optimizations limit shuffle size and skew:

* Counts are pre-aggregated per block, so even the most frequent n-gram has only one entry per block.
* The entries for each block and partition are shuffled as one row of compressed columns, at about six bytes per entry.
* A block is split into at most ``FAN_OUT`` partitions, so those rows don't shrink to single entries. If more are
  needed, entries are partially aggregated in bundles and repartitioned. Three stages are enough for any corpus.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from salesmart.llm.arrays import counts_to_offsets, compress_ints, run_starts, unpack
from salesmart.llm.words import BLOCK_BYTES, Words, chunk_batches, split_words
from salesmart.operators.sizing import repartition_if_small
from salesmart.session import session_settings, get_shuffle_partitions
from salesmart.storage.scratch import materialize

# Expected maximum number of entries per partition of the count table.
ENTRIES_PER_PARTITION = 2**20
FAN_OUT = 2048

# Returns a block's distinct n-grams in ascending order, and their contributions to the corpus counts.
NgramCounter = Callable[[Words], tuple[np.ndarray, np.ndarray]]
# Builds output rows from a block's doc_ids, its words and the corpus counts of its n-grams for each counter.
BlockSummarizer = Callable[[np.ndarray, Words, list[np.ndarray]], pa.Table]

_BLOCKS_SCHEMA = (
    "doc_ids binary, counts binary, vocabulary binary, words binary, n_words long"
)
_ENTRIES_SCHEMA = "part int, block long, wanted boolean, ngrams binary, counts binary"
_TOTALS_SCHEMA = "part int, block long, totals binary"

# Each block is a 1-2 MB row, so Parquet readers and writers must buffer far fewer rows than they do by default.
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "8"}
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(8 * 2**20),
}


def build_word_blocks(
    texts: DataFrame, counted: bool = True, wanted: bool = True
) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) rows and encode them as blocks of words.

    The blocks contribute to the corpus counts if ``counted``, and have those counts joined back if ``wanted``.
    """
    blocks = repartition_if_small(texts).mapInArrow(_encode_blocks, _BLOCKS_SCHEMA)
    return blocks.withColumns({"counted": lit(counted), "wanted": lit(wanted)})


def materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Assign block IDs and materialize the blocks, so they are stable across later stages and retries."""
    with session_settings(blocks.sparkSession, _SMALL_ROW_GROUP_OPTIONS):
        return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def summarize_with_counts(
    blocks: DataFrame,
    counters: Sequence[NgramCounter],
    summarizer: BlockSummarizer,
    schema: str,
) -> DataFrame:
    """Aggregate each counter over ``blocks``, apply ``summarizer`` to each ``wanted`` block and materialize the result.

    ``blocks`` must already be materialized.
    """
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_tasks = get_shuffle_partitions(blocks.sparkSession)
    partition_counts = _plan_partition_counts(
        n_tasks * max(1, math.ceil(n_words / ENTRIES_PER_PARTITION / n_tasks))
    )
    with session_settings(blocks.sparkSession, _SMALL_BATCH_CONF):
        entries_by_counter = [
            blocks.mapInArrow(
                partial(_emit_ngram_entries, tally=counter, parts=partition_counts[0]),
                _ENTRIES_SCHEMA,
            )
            for counter in counters
        ]
        totals_by_counter = [
            _compute_corpus_totals(entries, partition_counts).withColumn(
                "tally", lit(i)
            )
            for i, entries in enumerate(entries_by_counter)
        ]
        by_block = (
            blocks.filter("wanted")
            .groupBy("block")
            .cogroup(reduce(DataFrame.union, totals_by_counter).groupBy("block"))
        )
        return materialize(
            by_block.applyInArrow(
                lambda block, totals: _summarize_block(
                    block, totals, len(counters), summarizer
                ),
                schema,
            )
        )


def _plan_partition_counts(parts: int) -> list[int]:
    """Return per-stage partition counts that grow geometrically to ``parts``, by a factor of at most ``FAN_OUT``."""
    n_stages = max(1, math.ceil(math.log(parts, FAN_OUT)))
    return [round(parts ** (stage / n_stages)) for stage in range(1, n_stages + 1)]


def _compute_corpus_totals(
    entries: DataFrame, partition_counts: Sequence[int]
) -> DataFrame:
    """Compute and materialize the corpus-wide ``totals`` for each ``wanted`` row of ``entries``.

    The entries must already be split into ``partition_counts[0]`` hash ranges.
    """
    if len(partition_counts) == 1:
        by_partition = entries.repartitionById(
            get_shuffle_partitions(entries.sparkSession), "part"
        ).groupBy("part")
        return materialize(by_partition.applyInArrow(_count_and_join, _TOTALS_SCHEMA))
    bundles_per_partition = math.ceil(partition_counts[-1] / partition_counts[0])
    bundle_id = col("part").cast("long") * bundles_per_partition + pmod(
        xxhash64("block"), lit(bundles_per_partition)
    )
    by_bundle = entries.withColumn("bundle", bundle_id).groupBy("bundle")
    totals = _compute_corpus_totals(
        by_bundle.applyInArrow(
            lambda bundle: _aggregate_bundle(bundle, partition_counts[1]),
            _ENTRIES_SCHEMA,
        ),
        partition_counts[1:],
    )
    return materialize(
        by_bundle.cogroup(totals.groupBy("block")).applyInArrow(
            _join_bundle_totals, _TOTALS_SCHEMA
        )
    )


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, BLOCK_BYTES):
        words = split_words(batch["text"])
        encoded = pa.array(words.hashes).dictionary_encode()
        columns = {
            "doc_ids": batch["doc_id"],
            "counts": words.counts,
            "vocabulary": encoded.dictionary,
        }
        compressed = {
            name: [compress_ints(np.asarray(values))]
            for name, values in {**columns, "words": encoded.indices}.items()
        }
        yield pa.record_batch({**compressed, "n_words": [len(words.hashes)]})


def _decode_words(block: dict) -> Words:
    return Words(
        unpack(block["vocabulary"])[unpack(block["words"])],
        unpack(block["counts"]).view(np.int64),
    )


def _emit_ngram_entries(
    batches: Iterable[pa.RecordBatch], tally: NgramCounter, parts: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        ngrams, counts = tally(_decode_words(block))
        if len(ngrams):
            yield _partition_ngrams(
                ngrams,
                counts * block["counted"],
                parts,
                block["block"],
                block["wanted"],
            )


def _partition_ngrams(
    ngrams: np.ndarray, counts: np.ndarray, parts: int, block: int, wanted: bool
) -> pa.RecordBatch:
    """Split sorted n-grams and their counts by hash range, returning one row per non-empty partition."""
    partition_ids = ((ngrams >> 32) * np.uint64(parts) >> 32).astype(np.int32)
    starts = run_starts(partition_ids)
    deltas = np.diff(ngrams, prepend=np.uint64(0))
    deltas[starts] = ngrams[starts]
    return pa.record_batch(
        {
            "part": partition_ids[starts],
            "block": np.full(len(starts), block),
            "wanted": np.full(len(starts), wanted),
            "ngrams": [compress_ints(run) for run in np.split(deltas, starts[1:])],
            "counts": [compress_ints(run) for run in np.split(counts, starts[1:])],
        }
    )


class _CountTable:
    """The distinct ``ngrams`` in a group of entry rows, and their aggregated ``counts``."""

    def __init__(self, entries: pa.Table):
        runs = [np.cumsum(unpack(run)) for run in entries["ngrams"].to_pylist()]
        self.ngrams, inverse = np.unique(np.concatenate(runs), return_inverse=True)
        self.counts = np.bincount(
            inverse,
            np.concatenate([unpack(run) for run in entries["counts"].to_pylist()]),
        )
        self._entries = entries
        self._places = np.split(
            inverse, counts_to_offsets([len(run) for run in runs])[1:-1]
        )

    def joined_to_entries(self, totals: np.ndarray) -> pa.Table:
        """Join ``totals``, which is aligned with ``ngrams``, back to each ``wanted`` entry row."""
        compressed = pa.array(
            [compress_ints(totals[indices]) for indices in self._places]
        )
        return (
            self._entries.select(["part", "block"])
            .append_column("totals", compressed)
            .filter(self._entries["wanted"])
        )


def _count_and_join(entries: pa.Table) -> pa.Table:
    count_table = _CountTable(entries)
    return count_table.joined_to_entries(count_table.counts)


def _aggregate_bundle(entries: pa.Table, parts: int) -> pa.Table:
    """Aggregate and repartition a bundle's entries, using the bundle ID as the block ID for the next stage."""
    count_table = _CountTable(entries)
    return pa.table(
        _partition_ngrams(
            count_table.ngrams,
            count_table.counts,
            parts,
            entries["bundle"][0].as_py(),
            wanted=True,
        )
    )


def _join_bundle_totals(entries: pa.Table, totals: pa.Table) -> pa.Table:
    return _CountTable(entries).joined_to_entries(_align_totals(totals))


def _align_totals(totals: pa.Table) -> np.ndarray:
    """Concatenate a block's totals in partition order.

    Partitions are hash ranges, so the result is aligned with the block's sorted n-grams.
    """
    runs = map(unpack, totals.sort_by("part")["totals"].to_pylist())
    return np.concatenate([np.zeros(0, np.uint64), *runs]).view(np.int64)


def _summarize_block(
    block: pa.Table, totals: pa.Table, n_counters: int, summarizer: BlockSummarizer
) -> pa.Table:
    (block,) = block.to_pylist()
    counts = [
        _align_totals(totals.filter(totals["tally"].to_numpy() == i))
        for i in range(n_counters)
    ]
    return summarizer(
        unpack(block["doc_ids"]).view(np.int64), _decode_words(block), counts
    )
