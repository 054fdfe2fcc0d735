"""Small NumPy helpers for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# The multipliers of the SplitMix64 finalizer.
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all others."""
    values = values ^ (values >> 30)
    values *= np.uint64(_MIX_FIRST)
    values ^= values >> 27
    values *= np.uint64(_MIX_SECOND)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several stretches of these lengths begins, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of stretches of these lengths, the number of its stretch and its place in it."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def portions(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``limit``. A heavier element gets a slice of its own."""
    bounds, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return np.flatnonzero(differs)


def run_lengths(values: np.ndarray) -> np.ndarray:
    """The lengths of the runs of equal values."""
    return np.diff(run_starts(values), append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting beats the hash table of ``np.unique`` when few values repeat."""
    values = np.sort(values)
    return values[run_starts(values)]


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """``values`` as consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The bytes of ``values`` as consecutive binary values, each of so many of them."""
    offsets = (values.itemsize * counts_to_offsets(counts)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def compress_ints(values: np.ndarray) -> bytes:
    """Compress whole numbers. Their bytes are grouped by significance, so the zeros of small ones cost nothing."""
    planes = np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(np.ascontiguousarray(planes), 1)


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that were given to :func:`pack`, as unsigned 64-bit values."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view(np.uint64).ravel()
