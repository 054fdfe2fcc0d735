"""Tests for word splitting and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.arrays import compress_ints, portions, unpack
from salesmart.llm.words import hash_spans, split_words
from tests.llm.corpora import words_of

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts = st.lists(st.none() | st.text("aAb\x00é😀  \n\v\u00a0", max_size=40), max_size=8)


@hypothesis_settings
@given(texts, st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, n):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [words_of(text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    ngrams = [
        tuple(doc_words[i : i + n])
        for doc_words in expected
        for i in range(len(doc_words) - n + 1)
    ]
    hashes = hash_spans(words.hashes, words.ngram_starts(n)[1], n).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_every_byte_of_long_word_affects_hash():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(split_words(pa.array([" ".join(words)])).hashes)) == 41


@hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_integer_compression_round_trips(numbers):
    assert unpack(compress_ints(np.array(numbers, np.uint64))).tolist() == numbers


def test_portions_splits_all_items_by_size_limit():
    bounds = [
        (chunk.start, chunk.stop)
        for chunk in portions(np.array([2, 3, 0, 9, 1, 5, 0]), 5)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 5), (5, 7)]
