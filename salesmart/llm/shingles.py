"""Build shingle sets with prefixes under several global orderings, and run a task-local similarity join per tile.

Prefix filtering: under *any* global shingle ordering, two sufficiently similar sets have overlapping prefixes
(Chaudhuri et al., 2006). Each additional ordering is thus another filter with no false negatives (Rong et al., 2013).
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.arrays import distinct, expand_counts, list_array, mix64
from salesmart.llm.counting import (
    materialize_blocks,
    summarize_with_counts,
    build_word_blocks,
)
from salesmart.llm.words import Words, hash_spans

# Every ordering but the first shuffles shingles within log-scale frequency buckets that span this factor.
_FREQUENCY_CLASS = 8


def build_shingle_sets(
    texts: DataFrame, width: int, percent: int, orders: int
) -> DataFrame:
    """Materialize each text's set ``size``, ``shared`` shingles, and the shared shingles in each of its ``prefixes``.

    All orderings put rare shingles first, based on exact document frequency in ``texts``. Shingles unique to one
    text sort first and are counted but not stored. A set whose prefix contains only unique shingles cannot match
    any other, so its shingle lists are empty.
    """
    return summarize_with_counts(
        materialize_blocks(build_word_blocks(texts)),
        [partial(_count_document_frequencies, width=width)],
        partial(_summarize_shingle_sets, width=width, percent=percent, orders=orders),
        "doc_id long, size long, shared array<long>, prefixes array<array<long>>",
    )


def find_similar_pairs_in_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return a tile's pairs with Jaccard similarity of at least ``percent``, with intersection and union sizes."""
    tile = tile.sort_by([("size", "ascending"), ("doc_id", "ascending")])
    doc_ids = tile["doc_id"].to_pylist()
    sizes = tile["size"].to_pylist()
    shared = _get_shared_shingles(tile)
    pairs = []
    for i, candidates in enumerate(_iter_candidate_bitmasks(tile, percent)):
        while candidates:
            j = _lowest_set_bit_index(candidates)
            candidates ^= 1 << j
            n_common = _overlap(shared[i], shared[j])
            n_union = sizes[i] + sizes[j] - n_common
            if 100 * n_common >= percent * n_union:
                pairs.append((*sorted((doc_ids[i], doc_ids[j])), n_common, n_union))
    return _to_int64_table(pairs, ["doc_id", "other_id", "n_common", "n_union"])


def find_spanning_edges_in_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return spanning edges that connect any two ``component``s in a tile that contain similar sets.

    Already connected candidates skip verification, so a cluster of near-duplicates needs one comparison per member.
    """
    tile = tile.sort_by([("size", "ascending"), ("doc_id", "ascending")])
    initial_labels = tile["component"].to_pylist()
    sizes = tile["size"].to_pylist()
    shared = _get_shared_shingles(tile)
    labels = np.array(initial_labels)
    member_masks = defaultdict(int)
    for row_index, label in enumerate(initial_labels):
        member_masks[label] |= 1 << row_index
    for i, candidates in enumerate(_iter_candidate_bitmasks(tile, percent)):
        while candidates := candidates & ~member_masks[labels[i]]:
            j = _lowest_set_bit_index(candidates)
            candidates ^= 1 << j
            if (100 + percent) * _overlap(shared[i], shared[j]) >= percent * (
                sizes[i] + sizes[j]
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                member_masks[min_label] |= member_masks.pop(max_label)
                labels[labels == max_label] = min_label
    edges = {
        (old, new) for old, new in zip(initial_labels, labels.tolist()) if old != new
    }
    return _to_int64_table(sorted(edges), ["component", "linked"])


def _distinct_shingles(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles, and its distinct (document, shingle) index pairs in sorted order."""
    doc_indices, positions = expand_counts(
        np.maximum(words.counts - width + 1, words.counts > 0)
    )
    hashes = hash_spans(
        words.hashes,
        words.firsts[doc_indices] + positions,
        np.minimum(words.counts, width)[doc_indices],
    )
    shingles, shingle_indices = np.unique(hashes, return_inverse=True)
    packed_pairs = distinct(doc_indices << 32 | shingle_indices)
    return shingles, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _count_document_frequencies(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_indices = _distinct_shingles(words, width)
    return shingles, np.bincount(shingle_indices)


def _summarize_shingle_sets(
    doc_ids: np.ndarray,
    words: Words,
    totals: list[np.ndarray],
    width: int,
    percent: int,
    orders: int,
) -> pa.Table:
    shingles, doc_indices, shingle_indices = _distinct_shingles(words, width)
    is_shared = totals[0][shingle_indices] > 1
    sizes, n_shared = (
        np.bincount(indices, minlength=len(doc_ids))
        for indices in (doc_indices, doc_indices[is_shared])
    )
    min_overlap = np.maximum(-(-percent * sizes // 100), 1)
    prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)
    n_shared[prefix_lengths == 0] = 0
    selected = np.flatnonzero(is_shared & (prefix_lengths > 0)[doc_indices])
    doc_indices, shared, frequencies = (
        doc_indices[selected],
        shingles[shingle_indices[selected]],
        totals[0][shingle_indices[selected]],
    )
    in_prefix = expand_counts(n_shared)[1] < prefix_lengths[doc_indices]
    frequency_buckets = np.log(frequencies - 0.5) // np.log(_FREQUENCY_CLASS)
    orderings = [(frequencies,)] + [
        (mix64(shared + np.uint64(seed)), frequency_buckets)
        for seed in range(1, orders)
    ]
    prefixes = [
        list_array(
            shared[np.lexsort((*sort_keys, doc_indices))[in_prefix]].view(np.int64),
            prefix_lengths,
        )
        for sort_keys in orderings
    ]
    prefixes_by_doc = pa.concat_arrays(prefixes).take(
        np.arange(orders * len(doc_ids)).reshape(orders, -1).T.ravel()
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "shared": list_array(shared.view(np.int64), n_shared),
            "prefixes": list_array(prefixes_by_doc, np.full(len(doc_ids), orders)),
        }
    )


def _iter_candidate_bitmasks(tile: pa.Table, percent: int) -> Iterator[int]:
    """For each set in a size-sorted tile, yield a bitmask of earlier sets that pass the size and all prefix filters.

    An indexed set is only probed by sets at least as large, so the inverted index can use a shorter prefix.
    """
    sizes = tile["size"].to_pylist()
    postings_by_order = defaultdict(dict)
    for i, (size, shared, prefixes) in enumerate(
        zip(sizes, tile["shared"], tile["prefixes"])
    ):
        bit = 1 << i
        first_eligible = bisect_left(sizes, -(-percent * size // 100))
        index_prefix_length = max(
            len(shared) + (-2 * percent * size // (100 + percent)) + 1, 0
        )
        candidates = bit - (1 << first_eligible)
        for order, prefix in enumerate(prefixes.values):
            postings = postings_by_order[order]
            match_mask = 0
            shingles = prefix.values.to_numpy().tolist()
            for shingle in shingles:
                match_mask |= postings.get(shingle, 0)
            for shingle in shingles[:index_prefix_length]:
                postings[shingle] = (
                    postings[shingle] | bit if shingle in postings else bit
                )
            candidates &= match_mask
        yield candidates


def _get_shared_shingles(tile: pa.Table) -> list[np.ndarray]:
    return [shingles.values.to_numpy().view(np.uint64) for shingles in tile["shared"]]


def _overlap(left: np.ndarray, right: np.ndarray) -> int:
    return int(
        np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
    )


def _lowest_set_bit_index(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _to_int64_table(rows: list[tuple], column_names: list[str]) -> pa.Table:
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
