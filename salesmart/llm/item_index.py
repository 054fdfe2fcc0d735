"""Index benchmark items by the CGK signatures of their words, and search texts against that index within a task."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from salesmart.llm.arrays import distinct, expand_counts, mix64, portions, run_lengths
from salesmart.llm.cgk import PADDING, RandomWalks, calibrate_walks, signatures
from salesmart.llm.words import Words

# Longer items are indexed in equal parts of at most this many words, but are still verified as a whole.
MAX_WINDOW_SIZE = 64
# Maximum number of signatures, collisions or alignment cells a task holds in memory at once.
_MAX_CHUNK_ELEMENTS = 2**16
# An alignment cost packs the start position into this many low bits and the edit count into the high bits.
_START_BITS = 32


class WindowIndex(NamedTuple):
    """Index of item windows of one ``size``. A leaked item has at least one window with at most ``edits`` edits."""

    size: int
    edits: int
    walks: RandomWalks
    # Maximum number of occurrences of a bigram in any single window, indexed by hash slot.
    pair_counts: np.ndarray
    # All signatures in ascending order with their window ids, then each window's item and offset within that item.
    signatures: np.ndarray
    windows: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


class ItemIndex(NamedTuple):
    """The items' words, the maximum edit distance allowed per item, and one index per window size."""

    words: Words
    tolerances: np.ndarray
    by_size: Sequence[WindowIndex]


def build_item_index(words: Words, percent: int, recall: float) -> ItemIndex:
    """Build an index for matching items with up to ``percent`` percent of their words edited.

    The window size is the item length rounded down to three significant bits, which limits the number of distinct
    sizes. Two windows, one at each end of the item, cover all its words.
    """
    tolerances = words.counts * percent // 100
    windows = defaultdict(set)
    max_edits = defaultdict(int)
    for item, (length, tolerance) in enumerate(
        zip(words.counts.tolist(), tolerances.tolist())
    ):
        n_parts = math.ceil(length / MAX_WINDOW_SIZE)
        for part in range(n_parts):
            start = length * part // n_parts
            end = length * (part + 1) // n_parts
            dropped_bits = max((end - start).bit_length() - 3, 0)
            size = (end - start) >> dropped_bits << dropped_bits
            windows[size] |= {(item, start), (item, end - size)}
            max_edits[size] = max(max_edits[size], tolerance // n_parts)
    by_size = [
        _build_window_index(
            words, np.array(sorted(windows[size])), size, max_edits[size], recall
        )
        for size in windows
    ]
    return ItemIndex(words, tolerances, by_size)


def find_item_matches(texts: Words, index: ItemIndex) -> np.ndarray:
    """Return the best verified match per text and item as rows of (text, item, edit distance, start word, end word)."""
    bigrams = _hash_bigrams(texts.hashes)
    text_starts = texts.firsts
    text_ends = text_starts + texts.counts
    candidates = [np.zeros((0, 3), np.int64)]
    for window_index in index.by_size:
        starts = _find_candidate_starts(bigrams, len(texts.hashes), window_index)
        text_by_start = np.searchsorted(text_ends, starts, "right")
        for start_idx, window_ids in _find_signature_collisions(
            texts.hashes, starts, text_ends[text_by_start], window_index
        ):
            text_idx = text_by_start[start_idx]
            item_idx = window_index.items[window_ids]
            # Collisions whose implied item start falls in the same item-length block of text are verified together.
            block_idx = (
                starts[start_idx]
                - text_starts[text_idx]
                - window_index.offsets[window_ids]
            ) // index.words.counts[item_idx]
            candidates.append(
                np.unique(np.column_stack((text_idx, item_idx, block_idx)), axis=0)
            )
    candidates = np.unique(np.concatenate(candidates), axis=0)
    matches = np.unique(
        np.concatenate(
            [np.zeros((0, 5), np.int64), *_verify_candidates(texts, index, candidates)]
        ),
        axis=0,
    )
    return matches[np.unique(matches[:, :2], axis=0, return_index=True)[1]]


def _hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    return ((mix64(hashes[:-1]) + hashes[1:]) >> 33).view(np.int64)


def _build_window_index(
    words: Words, windows: np.ndarray, size: int, max_edits: int, recall: float
) -> WindowIndex:
    items, offsets = windows.T
    positions = (words.firsts[items] + offsets)[:, None] + np.arange(size)
    bigram_counts = np.zeros(1 << (32 * positions.size).bit_length(), np.uint8)
    slots = _hash_bigrams(words.hashes)[positions[:, :-1]] % len(bigram_counts)
    packed_keys, counts = np.unique(
        slots + len(bigram_counts) * np.arange(len(positions))[:, None],
        return_counts=True,
    )
    np.maximum.at(
        bigram_counts, packed_keys % len(bigram_counts), counts.astype(np.uint8)
    )
    walks = calibrate_walks(size, max_edits, recall)
    window_signatures = signatures(words.hashes[positions], walks).ravel()
    order = np.argsort(window_signatures)
    window_ids = (order % len(positions)).astype(np.int32)
    return WindowIndex(
        size,
        max_edits,
        walks,
        bigram_counts,
        window_signatures[order],
        window_ids,
        items,
        offsets,
    )


def _find_candidate_starts(
    bigrams: np.ndarray, n_words: int, index: WindowIndex
) -> np.ndarray:
    """Return the start positions of windows that pass the bigram count filter and should be embedded.

    An edit changes at most two bigrams, so the filter has no false negatives. A bigram counts towards every window
    that contains it, capped at its maximum count in any item window.
    """
    slots = bigrams & (len(index.pair_counts) - 1)
    positions = np.flatnonzero(index.pair_counts.take(slots) > 0)
    packed_keys = np.sort(slots[positions] << 32 | positions)
    slots = packed_keys >> 32
    positions = packed_keys & 0xFFFFFFFF
    max_counts = index.pair_counts[slots]
    cap_positions = positions.take(np.arange(len(positions)) - max_counts, mode="clip")
    min_starts = np.where(
        expand_counts(run_lengths(slots))[1] >= max_counts, cap_positions + 1, 0
    )
    # Sweep over the window starts where a bigram begins counting (odd events) and stops counting (even events).
    events = np.sort(
        np.concatenate(
            (
                2 * np.maximum(min_starts, positions - index.size + 2) + 1,
                2 * positions + 2,
            )
        )
    )
    match_counts = np.cumsum(np.concatenate(([0], 2 * (events & 1) - 1)))
    boundaries = np.concatenate(([0], events >> 1, [n_words]))
    passing = np.flatnonzero(match_counts >= index.size - 1 - 2 * index.edits)
    interval_idx, offsets = expand_counts(boundaries[passing + 1] - boundaries[passing])
    return boundaries[passing][interval_idx] + offsets


def _extract_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    positions = starts[:, None] + np.arange(size)
    return np.where(
        positions < ends[:, None],
        hashes.take(positions, mode="clip"),
        np.uint64(PADDING),
    )


def _find_signature_collisions(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, index: WindowIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (indices into ``starts``, item window ids) for text and item windows that share a signature."""
    for chunk in portions(
        np.full(len(starts), max(index.walks.repetitions, index.size)),
        _MAX_CHUNK_ELEMENTS,
    ):
        text_signatures = signatures(
            _extract_windows(hashes, starts[chunk], ends[chunk], index.size),
            index.walks,
        ).T.ravel()
        low = np.searchsorted(index.signatures, text_signatures)
        hits = np.flatnonzero(
            index.signatures.take(low, mode="clip") == text_signatures
        )
        counts = (
            np.searchsorted(index.signatures, text_signatures[hits], "right")
            - low[hits]
        )
        for hit_chunk in portions(counts, _MAX_CHUNK_ELEMENTS):
            hit_idx, offsets = expand_counts(counts[hit_chunk])
            signature_idx = hits[hit_chunk][hit_idx]
            collisions = distinct(
                signature_idx // index.walks.repetitions << 32
                | index.windows[low[signature_idx] + offsets]
            )
            yield chunk.start + (collisions >> 32), collisions & 0xFFFFFFFF


def _verify_candidates(
    texts: Words, index: ItemIndex, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    text_starts = texts.firsts
    item_starts = index.words.firsts
    lengths = index.words.counts[candidates[:, 1]]
    for length in distinct(lengths).tolist():
        length_group = candidates[lengths == length]
        for chunk in portions(
            np.full(len(length_group), 4 * length), _MAX_CHUNK_ELEMENTS
        ):
            text_idx, item_idx, block_idx = length_group[chunk].T
            base_offsets = text_starts[text_idx]
            region_offsets = np.maximum((block_idx - 1) * length, 0)
            regions = _extract_windows(
                texts.hashes,
                base_offsets + region_offsets,
                base_offsets + texts.counts[text_idx],
                4 * length,
            )
            distance, start, end = _align_semi_global(
                index.words.hashes[item_starts[item_idx, None] + np.arange(length)],
                regions,
            )
            rows = np.column_stack(
                (
                    text_idx,
                    item_idx,
                    distance,
                    region_offsets + start,
                    region_offsets + end,
                )
            )
            yield rows[distance <= index.tolerances[item_idx]]


def _align_semi_global(
    items: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's minimum edit distance to any span of its region, and that span (Sellers, 1980)."""
    edit_cost = 1 << _START_BITS
    columns = np.arange(regions.shape[1] + 1)
    costs = np.tile(columns, (len(items), 1))
    insertion_costs = columns * edit_cost
    for word in items.T:
        substitution_costs = costs[:, :-1] + edit_cost * (regions != word[:, None])
        costs += edit_cost
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - insertion_costs, axis=1) + insertion_costs
    min_costs = costs.min(axis=1)
    return min_costs >> _START_BITS, min_costs & (edit_cost - 1), costs.argmin(axis=1)
