"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from salesmart.llm.arrays import (
    binary_array,
    counts_to_offsets,
    expand_counts,
    list_array,
)
from salesmart.llm.corpus import select_doc_texts
from salesmart.llm.words import BLOCK_BYTES, chunk_batches, text_bytes
from salesmart.operators.sizing import repartition_if_small

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# A task clears its cache once the cached words and their token ids exceed this many bytes.
_MAX_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 512
# UTF-8 leading bytes of ASCII letters, digits and U+00C0 to U+07FF, none of which is whitespace.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256),
    [*(string.ascii_letters + string.digits).encode(), *range(0xC3, 0xE0)],
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only documents that exceed ``capacity`` are split, and every piece after the first is full. Returns ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32).
    A null text is treated as empty and yields only ``end_id``. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and defaults to ``DEFAULT_TOKENIZER`` in the directory set by
    the ``TOKENIZER_DIR`` environment variable. It is read on the driver and shipped to the executors.
    """
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    texts = repartition_if_small(select_doc_texts(docs)).withColumn(
        "text", make_valid_utf8("text")
    )
    return texts.mapInArrow(
        partial(
            _tokenize_batches, definition=definition, capacity=capacity, end_id=end_id
        ),
        _PIECES_SCHEMA,
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word, with the same output as encoding whole texts.

    A plain byte-level tokenizer always starts a token at the space or newline before a word, and at a comma or
    period after one, so texts can safely be split there. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        # Each Spark task has a single core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            token_ids = [self._tokenize([text or ""]) for text in texts.to_pylist()]
            return np.concatenate(token_ids), counts_to_offsets(
                [len(ids) for ids in token_ids]
            )
        data, offsets = text_bytes(texts)
        is_boundary = _find_token_boundaries(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = _to_string_array(data, boundaries).dictionary_encode()
        token_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Look up the cached words in the input words, so the hash table is built on the smaller side.
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        new_ids = [
            self._learn(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are encoded in concatenated runs, then split by token byte lengths."""
        data, offsets = text_bytes(words)
        is_run_boundary = ~_find_token_boundaries(data, offsets)[offsets] | (
            offsets == 0
        )
        token_ids = self._tokenize(
            _to_string_array(data, offsets[is_run_boundary]).to_pylist()
        )
        return list_array(
            token_ids,
            np.diff(
                np.searchsorted(
                    counts_to_offsets(self._token_bytes[token_ids]), offsets
                )
            ),
        )

    def _tokenize(self, parts: list[str]) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32)


def _find_token_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions that always start a token, regardless of the wider context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_positions = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    is_boundary[whitespace_positions] = _IS_WORD_START_BYTE[
        data[whitespace_positions + 1]
    ]
    is_boundary[offsets - 1] = False
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = _IS_WORD_START_BYTE[data[before_punctuation]]
    return is_boundary


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not a plain byte-level one."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and all(map(_stays_within_word, added_tokens))
    )
    if not is_plain_byte_level:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _stays_within_word(token: dict) -> bool:
    may_cross_boundary = (
        token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
    )
    return (
        not may_cross_boundary and not _IS_WORD_START_BYTE[token["content"].encode()[0]]
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in chunk_batches(batches, BLOCK_BYTES):
        encoder = encoder or CachingEncoder(definition)
        yield _build_piece_batch(
            batch["doc_id"], *encoder.encode(batch["text"]), capacity, end_id
        )
    # Free the word cache so the idle worker doesn't hold its memory while Spark shuffles the pieces.
    del encoder
    pa.default_memory_pool().release_unused()


def _build_piece_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    end_id: int,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
    token_counts = np.diff(offsets) + 1
    doc_indices, piece_indices = expand_counts(-(-token_counts // capacity))
    ends = ((token_counts - 1) % capacity + 1)[doc_indices] + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": binary_array(token_ids, lengths),
        }
    )
