"""Tokenize batches of texts into hashed words and n-grams without creating a Python object per word.

Words and n-grams are represented by 64-bit hashes that are deterministic across tasks and runs.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.arrays import expand_counts, mix64, portions

# A task processes this much text at a time, or a single longer text, and needs about 30 times as much memory.
CHUNK_BYTES = 2**20
# Larger chunks are more efficient when each distinct word is processed once per chunk.
BLOCK_BYTES = 4 * 2**20

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_BLANKS = b"\t\n\v\f\r"
_PUNCTUATION = string.punctuation.encode()

# Translation tables for tokenization: any byte mapped to a space is a word delimiter.
PRESERVE_CASE = bytes.maketrans(_BLANKS, b" " * len(_BLANKS))
LOWER_CASE = bytes.maketrans(_UPPER + _BLANKS, _LOWER + b" " * len(_BLANKS))
STRIP_PUNCTUATION = bytes.maketrans(
    _BLANKS + _PUNCTUATION, b" " * len(_BLANKS + _PUNCTUATION)
)

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The flattened word hashes of a batch of texts, and the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each text in ``hashes``."""
        return np.cumsum(self.counts) - self.counts

    def ngram_starts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's text index and start offset in ``hashes``. N-grams never cross text boundaries."""
        text_indices, positions = expand_counts(np.maximum(self.counts - n + 1, 0))
        return text_indices, positions + self.firsts[text_indices]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks using :func:`iter_text_chunks`."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], max_bytes):
            yield batch[chunk]


def iter_text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over slices of ``texts`` of at most ``max_bytes`` bytes. A text is never split, even if longer."""
    # Workers are reused across tasks, and memory retained by Arrow's allocator is unavailable to NumPy.
    pa.default_memory_pool().release_unused()
    return portions(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_words(texts: pa.Array, translation: bytes = LOWER_CASE) -> Words:
    """Tokenize ``texts`` into hashed words. A null text has no words."""
    joined, offsets = join_texts(texts, translation)
    starts, ends = find_word_boundaries(joined)
    return Words(
        hash_words(joined, starts, ends), np.diff(np.searchsorted(starts, offsets))
    )


def join_texts(texts: pa.Array, translation: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a space after each, and return the translated bytes and the text offsets."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    data, offsets = text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
    )
    return data.tobytes().translate(translation), offsets


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_word_boundaries(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of non-space bytes."""
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(joined, np.uint8) != ord(" "), prepend=False, append=False
        )
    )
    return boundaries[0::2], boundaries[1::2]


def hash_words(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words of any length, eight bytes at a time."""
    uint64_view = np.ndarray(len(joined) + 1, "<u8", joined + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    parent_indices, positions = expand_counts((lengths[long_words] - 1) // 8)
    word_indices = long_words[parent_indices]
    offsets = 8 * (positions + 1)
    tails = (
        uint64_view[starts[word_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(hashes, word_indices, mix64(mix64(tails) + offsets.view(np.uint64)))
    return mix64(hashes)


def hash_spans(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Hash each span of words in constant time, using the prefix sums of a polynomial rolling hash."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(len(prefix_sums), _INVERSE_HASH_BASE, np.uint64)
    )
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
