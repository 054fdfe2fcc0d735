"""Executor-side functions to build and scan a word-level sparse suffix array (Grabowski and Raniszewski, 2015).

One suffix is sampled from each *window* of ``length`` words: its minimiser, the suffix whose first ``depth`` words
have the smallest hash. Identical windows select the same position regardless of context, so no duplicate window is
missed. Each suffix stores enough left and right context to cover the windows that selected it. In periodic text such
as "la la la", consecutive identical suffixes are collapsed into the first, which covers a ``stretch`` of words.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from salesmart.llm.arrays import (
    binary_array,
    expand_counts,
    mix64,
    run_lengths,
    run_starts,
)
from salesmart.llm.words import (
    Words,
    hash_spans,
    chunk_batches,
    split_words,
    text_bytes,
)

KEYS_SCHEMA = "doc_id long, key long, suffixes long"
BRANCHES_SCHEMA = (
    "key long, doc_id long, place long, stretch long, left binary, right binary"
)
SUFFIXES_SCHEMA = f"{BRANCHES_SCHEMA}, pieces long"
SPANS_SCHEMA = "doc_id long, start long, end long, window long"

_SIDES = ("left", "right")


class SamplingConfig(NamedTuple):
    """The minimum match ``length`` and the ``depth`` to which suffixes are hashed, both in words."""

    length: int
    depth: int

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend on either side of its suffix's hashed prefix."""
        return self.length - self.depth


class _Suffixes(NamedTuple):
    texts: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    n_left: np.ndarray
    n_right: np.ndarray


class _Side(NamedTuple):
    """Left or right context: one padded row of word hashes per suffix, nearest word first, and each row's length."""

    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, encoded_runs: pa.Array, width: int) -> "_Side":
        data, offsets = text_bytes(encoded_runs)
        side = cls(
            np.zeros((len(encoded_runs), width), np.uint32), np.diff(offsets) // 4
        )
        side.words[side.is_filled()] = data.view(np.uint32)
        return side

    def is_filled(self) -> np.ndarray:
        return np.arange(self.words.shape[1]) < self.counts[:, None]

    def as_binary(self) -> pa.Array:
        return binary_array(self.words[self.is_filled()], self.counts)

    def take(self, rows: np.ndarray) -> "_Side":
        return self._make(column[rows] for column in self)

    def agreement(self, other: "_Side") -> np.ndarray:
        """Return the length in words of each row's longest common prefix with the same row of ``other``."""
        match_lengths = np.logical_and.accumulate(
            self.words == other.words, axis=1
        ).sum(axis=1)
        return np.minimum(match_lengths, np.minimum(self.counts, other.counts))

    def running_hashes(self) -> np.ndarray:
        """Return prefix hashes, where column j is the hash of each row's first j words."""
        position_bits = np.arange(1, self.words.shape[1] + 1, dtype=np.uint64) << 32
        return np.pad(
            np.cumsum(mix64(self.words | position_bits), axis=1), ((0, 0), (1, 0))
        )


def suffix_keys(
    batches: Iterable[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct keys (prefix hashes of its sampled suffixes) and the suffix count per key."""
    for batch in chunk_batches(batches):
        sampled = _select_minimisers(split_words(batch["text"]), sampling)
        _, first_indices, counts = np.unique(
            _hash_key_text_pairs(sampled.keys, sampled.texts),
            return_index=True,
            return_counts=True,
        )
        first_indices, counts = (
            np.sort(first_indices),
            counts[np.argsort(first_indices)],
        )
        doc_ids = batch["doc_id"].take(sampled.texts[first_indices])
        yield pa.record_batch(
            {"doc_id": doc_ids, "key": sampled.keys[first_indices], "suffixes": counts}
        )


def suffix_rows(
    batches: Iterable[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the sampled suffixes whose keys are in the document's ``shared`` list, with left and right context."""
    for batch in chunk_batches(batches):
        words = split_words(batch["text"])
        shared = batch["shared"].flatten()
        sampled = _select_minimisers(words, sampling)
        shared_hashes = _hash_key_text_pairs(
            shared.field("key").to_numpy(),
            expand_counts(batch["shared"].value_lengths().to_numpy())[0],
        )
        sort_order = np.argsort(shared_hashes)
        sampled_hashes = _hash_key_text_pairs(sampled.keys, sampled.texts)
        shared_indices = sort_order.take(
            np.searchsorted(shared_hashes, sampled_hashes, sorter=sort_order),
            mode="clip",
        )
        matched = np.flatnonzero(shared_hashes[shared_indices] == sampled_hashes)
        doc_indices, _, positions, n_left, n_right = (
            column[matched] for column in sampled
        )
        content_hashes = _hash_key_text_pairs(
            hash_spans(
                words.hashes, positions - n_left, n_left + sampling.depth + n_right
            ),
            doc_indices,
        )
        # Gaps and islands: the added offset is constant only across consecutively sampled suffixes.
        content_hashes += (matched - np.arange(len(matched))).view(np.uint64)
        first_indices = run_starts(content_hashes)
        stretches, matched = (
            positions[first_indices + run_lengths(content_hashes) - 1]
            - positions[first_indices],
            matched[first_indices],
        )
        doc_indices, keys, positions, n_left, n_right = (
            column[matched] for column in sampled
        )
        yield pa.record_batch(
            {
                "key": keys,
                "doc_id": batch["doc_id"].take(doc_indices),
                "place": positions - words.firsts[doc_indices],
                "stretch": stretches,
                "left": _encode_word_runs(words.hashes, positions - 1, n_left, -1),
                "right": _encode_word_runs(
                    words.hashes, positions + sampling.depth, n_right, 1
                ),
                "pieces": shared.field("pieces").take(shared_indices[matched]),
            }
        )


def branch_off(
    batches: Iterable[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Split a hot key into subkeys based on where each suffix diverges from the reference suffix in ``model``.

    Identical windows diverge at the same word or not at all. Each suffix therefore yields up to three rows: one for
    windows that match the reference, and one each for windows that include the first left or right mismatch.
    """
    reach = sampling.reach
    for batch in batches:
        keys = batch["key"].to_numpy().view(np.uint64)
        rows = np.arange(len(batch))
        left, right = sides = [_Side.of(batch[side], reach) for side in _SIDES]
        references = [_Side.of(batch["model"].field(side), reach) for side in _SIDES]
        left_match_len, right_match_len = (
            side.agreement(reference) for side, reference in zip(sides, references)
        )
        left_key = (
            keys + left.running_hashes()[rows, np.minimum(left_match_len + 1, reach)]
        )
        right_key = keys + mix64(
            right.running_hashes()[rows, np.minimum(right_match_len + 1, reach)]
        )
        branches = (
            (keys, left_match_len, right_match_len),
            (
                mix64(left_key),
                left.counts,
                np.minimum(right.counts, reach - left_match_len - 1),
            ),
            (
                mix64(right_key),
                np.minimum(left.counts, reach - right_match_len - 1),
                right.counts,
            ),
        )
        for subkeys, n_left, n_right in branches:
            full_window_rows = np.flatnonzero(n_left + n_right >= reach)
            yield pa.record_batch(
                {
                    "key": subkeys[full_window_rows].view(np.int64),
                    **{
                        name: batch[name].take(full_window_rows)
                        for name in ("doc_id", "place", "stretch")
                    },
                    "left": _Side(
                        left.words[full_window_rows], n_left[full_window_rows]
                    ).as_binary(),
                    "right": _Side(
                        right.words[full_window_rows], n_right[full_window_rows]
                    ).as_binary(),
                }
            )


def compare_neighbours(
    batches: Iterable[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Scan sorted suffixes and yield the word spans that also occur in a document with a smaller id.

    A span with a non-null ``window`` hash is unresolved: it is a duplicate only if a document with a smaller id
    emits the same hash. This handles keys whose suffixes are split across batches or tasks.
    """
    for batch in batches:
        keys, doc_ids, positions, stretches = (
            batch[name].to_numpy() for name in ("key", "doc_id", "place", "stretch")
        )
        left, right = sides = [_Side.of(batch[side], sampling.reach) for side in _SIDES]
        # Column j represents the window that starts j words before its suffix.
        offsets = np.arange(sampling.reach + 1)
        is_pending = (offsets <= left.counts[:, None]) & (
            offsets[::-1] <= right.counts[:, None]
        )

        pair_starts = np.flatnonzero(
            (keys[:-1] == keys[1:]) & (doc_ids[:-1] != doc_ids[1:])
        )
        left_match_len, right_match_len = (
            side.take(pair_starts).agreement(side.take(pair_starts + 1))
            for side in sides
        )
        meets_min_length = left_match_len + right_match_len >= sampling.reach
        duplicate_rows = (
            pair_starts + (doc_ids[pair_starts + 1] > doc_ids[pair_starts])
        )[meets_min_length]
        left_match_len = left_match_len[meets_min_length]
        right_match_len = right_match_len[meets_min_length]
        yield _build_span_batch(
            doc_ids[duplicate_rows],
            positions[duplicate_rows] - left_match_len,
            left_match_len
            + sampling.depth
            + right_match_len
            + stretches[duplicate_rows],
        )
        match_indices, covered_offsets = np.nonzero(
            (offsets <= left_match_len[:, None])
            & (offsets[::-1] <= right_match_len[:, None])
        )
        is_pending[duplicate_rows[match_indices], covered_offsets] = False

        # With three or more suffixes per key, the longest left match may not be in an adjacent row.
        key_counts = run_lengths(keys)
        may_span_batches = (batch["pieces"].to_numpy() > 1) | np.isin(
            keys, [*keys[:1], *keys[-1:]]
        )
        rows, window_offsets = np.nonzero(
            is_pending
            & (may_span_batches | np.repeat(key_counts > 2, key_counts))[:, None]
        )
        context_hashes = left.running_hashes()[rows, window_offsets] + mix64(
            right.running_hashes()[rows, sampling.reach - window_offsets]
        )
        window_hashes = (context_hashes + keys.view(np.uint64)[rows]).view(np.int64)
        spans = np.stack(
            (
                doc_ids[rows],
                positions[rows] - window_offsets,
                sampling.length + stretches[rows],
            )
        )
        is_duplicate = _occurs_in_earlier_doc(window_hashes, doc_ids[rows])
        is_unresolved = may_span_batches[rows] & ~is_duplicate
        yield _build_span_batch(*spans[:, is_duplicate])
        yield _build_span_batch(*spans[:, is_unresolved], window_hashes[is_unresolved])


def _select_minimisers(words: Words, sampling: SamplingConfig) -> _Suffixes:
    doc_indices, window_starts = words.ngram_starts(sampling.length)
    starts = np.arange(max(len(words.hashes) - sampling.depth + 1, 0))
    keys = hash_spans(words.hashes, starts, sampling.depth)
    sliding_min = keys >> 32 << 32 | starts.view(np.uint64)
    width = 1
    while width <= sampling.reach:
        step = min(width, sampling.reach + 1 - width)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width = width + step
    min_positions = (sliding_min[window_starts] & 0xFFFFFFFF).view(np.int64)
    first_indices = run_starts(min_positions)
    positions = min_positions[first_indices]
    n_left = min_positions[first_indices] - window_starts[first_indices]
    n_right = sampling.reach - n_left + run_lengths(min_positions) - 1
    return _Suffixes(
        doc_indices[first_indices],
        keys[positions].view(np.int64),
        positions,
        n_left,
        n_right,
    )


def _hash_key_text_pairs(keys: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) + mix64(doc_indices.view(np.uint64))


def _encode_word_runs(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, step: int
) -> pa.Array:
    """Encode runs of word hashes as binary values, using four bytes per word."""
    run_indices, offsets = expand_counts(counts)
    return binary_array(
        hashes[starts[run_indices] + step * offsets].astype(np.uint32), counts
    )


def _occurs_in_earlier_doc(
    window_hashes: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Flag windows whose hash also occurs in a document with a smaller id.

    Checking only the windows not covered by an adjacent match is enough, as they include every first occurrence.
    """
    unique_hashes, hash_indices = np.unique(window_hashes, return_inverse=True)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, hash_indices, doc_ids)
    return doc_ids > min_doc_ids[hash_indices]


def _build_span_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    window_hashes: np.ndarray | None = None,
) -> pa.RecordBatch:
    window_hashes = (
        pa.nulls(len(doc_ids), pa.int64()) if window_hashes is None else window_hashes
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts,
            "end": starts + lengths,
            "window": window_hashes,
        }
    )
