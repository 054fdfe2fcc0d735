"""Tests for repeated passage detection, checked against a brute-force sliding-window reference."""

import random
from itertools import groupby

import pytest

from salesmart.llm.passages import cut_repeated_passages, repeated_passages
from salesmart.session import session_settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    get_text_by_id,
    make_documents_df,
    assign_doc_ids,
    make_edge_case_rows,
    random_words,
    words_of,
)


def brute_force_repeated_passages(rows, length):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(get_text_by_id(rows).items()):
        words = words_of(text)
        repeated = [False] * len(words)
        for start in range(len(words) - length + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + length]), doc_id
                )
                != doc_id
            ):
                repeated[start : start + length] = [True] * length
        for is_repeated, positions in groupby(range(len(words)), repeated.__getitem__):
            if is_repeated:
                positions = list(positions)
                yield doc_id, positions[0], positions[-1] + 1


@pytest.mark.usefixtures("without_broadcasts")
def test_finds_passages_of_varying_length_among_edge_case_rows(spark):
    rng = random.Random(3)
    source = random_words("source", 150)
    texts = [
        random_words(n, n % 7)
        + source[rng.randrange(60) :][: 30 + n % 50]
        + random_words(-n, n % 5)
        for n in range(120)
    ]
    texts += [
        ["la"] * 49,
        ["la"] * 70,
        ["la"] * 50,
        ["tra", "la"] * 40,
        ["la", "tra"] * 30,
        random_words("self", 60) * 3,
    ]
    rows = assign_doc_ids(texts) + make_edge_case_rows()
    assert_same_rows(
        repeated_passages(make_documents_df(spark, rows)).collect(),
        brute_force_repeated_passages(rows, 50),
    )


@pytest.mark.parametrize(
    ("length", "piece_suffixes", "batch_rows"),
    [(12, 1000, 10_000), (12, 9, 50), (1, 4, 50)],
)
def test_finds_overlapping_repeats_across_piece_and_batch_boundaries(
    spark, length, piece_suffixes, batch_rows
):
    rows = assign_doc_ids(
        [
            random_words(seed, 40, vocabulary=2 if length > 1 else 3000)
            for seed in range(60)
        ]
    )
    rows += [
        (
            100 + n,
            " ".join(
                (random_words(n, 1 + n % 4, 2) * 9 + random_words(-n, n % 15, 9)) * 2
            ),
        )
        for n in range(30)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        passages_df = repeated_passages(
            make_documents_df(spark, rows), length, piece_suffixes
        )
    assert_same_rows(passages_df.collect(), brute_force_repeated_passages(rows, length))


def test_removes_only_later_occurrences(spark):
    rows = [
        (1, "a b c d"),
        (2, " É\tA  b\nc\n\nkept  b c d"),
        (3, "b c d"),
        (4, None),
        (5, "a b x c d "),
        (5, "z"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = cut_repeated_passages(docs_df, min_words=3, passages="cut")
    assert deduplicated_df.columns == [*docs_df.columns, "cut"]
    assert {
        row.doc_id: (row.text, row.cut, row.passages)
        for row in deduplicated_df.collect()
    } == {
        1: ("a b c d", [], "clash"),
        2: (" É\tkept  ", [(1, 4), (5, 8)], "clash"),
        3: ("", [(0, 3)], "clash"),
        4: (None, [], "clash"),
        5: ("a b x c d ", [], "clash"),
    }
