"""Tests for tokenization and sequence packing."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salesmart.llm.__main__ import main
from salesmart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_pieces,
)
from salesmart.llm.tokens import DEFAULT_TOKENIZER, CachingEncoder, tokenize_into_pieces
from tests.building import make_df
from tests.llm.corpora import (
    get_text_by_id,
    make_documents_df,
    assign_doc_ids,
    make_edge_case_rows,
    random_words,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@cache
def fewest_bins(lengths, capacity, rooms=()):
    if not lengths:
        return len(rooms)
    options = [
        (*rooms[:i], remaining - lengths[0], *rooms[i + 1 :])
        for i, remaining in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_bins(lengths[1:], capacity, tuple(sorted(option)))
        for option in options
        if min(option) >= 0
    )


def assert_well_packed(rows, capacity):
    sequence_lengths = defaultdict(int)
    sequences_by_partition = defaultdict(set)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        sequences_by_partition[row.partition].add(row.sequence_id)
    assert max(sequence_lengths.values()) <= capacity
    assert all(
        row.partition_bound
        <= row.partition_sequences
        == len(sequences_by_partition[row.partition])
        for row in rows
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    rng = random.Random(6)
    encoder = CachingEncoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    fragments = [
        *"  \n\n\t\raé7.'<\x1c\x85\u00a0\u2003\u3000日😀",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
        for _ in range(2)
    ]
    for texts in [[None], ["", ""], *batches]:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_lower_bound_never_exceeds_optimum_and_often_tightens_volume_bound():
    rng, tighter_count = random.Random(7), 0
    for _ in range(300):
        capacity = rng.randint(1, 30)
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 7))])
        lower_bound = bin_count_lower_bound(lengths, capacity)
        volume_bound = -(-lengths.sum() // capacity)
        optimum = fewest_bins(tuple(sorted(lengths.tolist(), reverse=True)), capacity)
        assert (
            volume_bound
            <= lower_bound
            <= optimum
            <= best_fit_decreasing(lengths, capacity)[0].max() + 1
        )
        tighter_count += lower_bound > volume_bound
    assert tighter_count > 30
    assert bin_count_lower_bound(np.full(10, 35), 100) == 5


def test_best_fit_decreasing_picks_fullest_bin_that_fits():
    bins, offsets = best_fit_decreasing(np.array([1, 4, 7, 5]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 0, 1], [9, 5, 0, 0])


def test_exchanges_reduce_sequence_count(spark):
    rng = random.Random(8)
    pieces_df = with_conflicting_columns(
        make_df(spark, PIECE_SCHEMA, [(n, 0, rng.randint(15, 60)) for n in range(3000)])
    )
    without_exchanges, with_exchanges = (
        pack_pieces(pieces_df, 100, exchanges, partition_pieces=60).collect()
        for exchanges in (0, 2)
    )
    for rows in (without_exchanges, with_exchanges):
        assert sorted(row.doc_id for row in rows) == list(range(3000))
        assert_well_packed(rows, 100)
    assert len({row.sequence_id for row in with_exchanges}) < len(
        {row.sequence_id for row in without_exchanges}
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = (
        assign_doc_ids(
            [random_words(n, 3 * n) for n in range(80)]
            + [["the"] * n for n in (254, 255, 256, 511)]
        )
        + make_edge_case_rows()
    )
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, rows), capacity=256), capacity=256
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = sorted(packed_df.collect())
    restored = defaultdict(list)
    for row in pieces:
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 256
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    expected = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in get_text_by_id(rows).items()
    }
    assert restored == {doc_id: [*ids, 0] for doc_id, ids in expected.items()}
    assert_well_packed(pieces, 256)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(make_df(spark, PIECE_SCHEMA, [(1, 0, length)]), capacity=10)


def test_cli_writes_near_optimal_packing_manifest(spark, small_shop, tmp_path):
    main(["packed_documents", f"--data={small_shop}", f"--output={tmp_path}/packed"])
    pieces = spark.read.parquet(f"{tmp_path}/packed").collect()
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    docs = spark.read.parquet(f"{small_shop}/documents.parquet").collect()
    ids = {
        doc.doc_id: np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc in docs
    }
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    n_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in pieces) == n_tokens
    assert len({row.sequence_id for row in pieces}) <= n_tokens / 2048 + 2
    assert_well_packed(pieces, 2048)


def test_duplicate_and_null_key_pieces_leave_no_gaps_or_overlaps(spark):
    rows = [(1, 0, 4)] * 3 + [(2, 0, 9), (2, 0, 6), (None, 0, 8), (3, None, 7)]
    packed = pack_pieces(
        with_conflicting_columns(make_df(spark, PIECE_SCHEMA, rows)), 10
    ).collect()
    assert sorted((row.doc_id, row.offset, row.length) for row in packed) == [
        (1, 6, 4),
        (2, 0, 6),
    ]
    assert len({row.sequence_id for row in packed}) == 1
