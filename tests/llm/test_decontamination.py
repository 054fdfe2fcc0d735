"""Test benchmark contamination detection, using synthetic items and deliberately corrupted copies."""

import random

import pyarrow as pa

from salesmart.llm.decontamination import find_benchmark_leaks, drop_contaminated
from salesmart.llm.item_index import find_item_matches, build_item_index
from salesmart.llm.jobs import leaked_benchmark_items
from salesmart.llm.words import split_words
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    random_words,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def edit_distance(item_words, text_words, anywhere):
    costs = (
        [0] * (len(text_words) + 1) if anywhere else list(range(len(text_words) + 1))
    )
    for item_word in item_words:
        prev_costs, costs = costs, [costs[0] + 1]
        for j, text_word in enumerate(text_words):
            costs.append(
                min(
                    prev_costs[j] + (item_word != text_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs) if anywhere else costs[-1]


def search(texts, items, percent=20):
    texts, items = (
        split_words(pa.array([" ".join(words) for words in word_lists]))
        for word_lists in (texts, items)
    )
    return find_item_matches(texts, build_item_index(items, percent, 0.99)).tolist()


def test_meets_target_recall_at_max_edit_distance():
    rng = random.Random(5)
    items = [
        random_words(length, length, vocabulary=300)
        for length in (*range(5, 70, 3), 127, 200)
    ]
    source_item_ids = [item_id for item_id in range(len(items)) for _ in range(20)]
    edited_copies = [
        apply_random_edits(items[item_id], len(items[item_id]) // 5, rng)
        for item_id in source_item_ids
    ]
    texts = [
        random_words(f"before{n}", n % 9) + copy + random_words(f"after{n}", n % 4)
        for n, copy in enumerate(edited_copies)
    ]
    matches = search(texts, items)
    assert len(
        {
            text_id
            for text_id, item_id, *_ in matches
            if source_item_ids[text_id] == item_id
        }
    ) >= 0.99 * len(texts)
    for text_id, item_id, distance, start, end in matches:
        assert distance == edit_distance(items[item_id], texts[text_id], anywhere=True)
        assert distance == edit_distance(
            items[item_id], texts[text_id][start:end], anywhere=False
        )


def test_search_matches_brute_force_on_repetitive_text():
    items = [random_words(f"item{n}", 4 + n, vocabulary=3) for n in range(12)] + [
        ["w1"] * 10,
        ["w2"],
    ]
    texts = [random_words(n, 50, vocabulary=3) for n in range(60)] + [["w1"] * 300, []]
    distances = {
        (t, i): edit_distance(items[i], texts[t], True)
        for t in range(len(texts))
        for i in range(len(items))
    }
    expected = {
        (t, i, distance)
        for (t, i), distance in distances.items()
        if distance <= len(items[i]) // 5
    }
    actual = {tuple(row[:3]) for row in search(texts, items)}
    assert actual <= expected and len(actual) >= 0.99 * len(expected)


def test_handles_edge_case_rows_with_sharded_benchmark(spark):
    question = "Which of the seven moons is Überwald's largest, and why?"
    long_item = " ".join(random_words("long", 30_000)[-300:])
    items = [
        (1, question),
        (1, question),
        (None, "one row"),
        (3, None),
        (4, " ?! "),
        (5, long_item),
    ]
    rows = make_edge_case_rows() + [
        (1, "Quiz: “WHICH of the seven moons is überwald’s largest — and why”"),
        (2, "which of the nine moons is überwald's very largest and why"),
        (3, "which of the nine suns is überwald's very largest and why"),
        (None, question),
    ]
    docs = make_documents_df(spark, rows)
    items = with_conflicting_columns(make_df(spark, ITEM_SCHEMA, items))
    expected = [
        (1, 1, 0, 1, 12),
        (2, 1, 2, 0, 12),
        (None, 1, 0, 0, 11),
        (-7, None, 0, 0, 2),
        (-7, None, 0, 0, 2),
    ]
    expected += [(-5, 5, 0, 29_700, 30_000), (2**62, 5, 0, 29_700, 30_000)]
    assert_same_rows(
        find_benchmark_leaks(docs, items, shard_characters=100).collect(), expected
    )
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [
        -8,
        -8,
        -8,
        -6,
        -4,
        -3,
        -2,
        -1,
        3,
    ]


def test_empty_benchmark_returns_no_matches(spark):
    for items in ([], [(1, "")]):
        assert find_benchmark_leaks(
            make_documents_df(spark, [(1, "some text")]),
            make_df(spark, ITEM_SCHEMA, items),
        ).isEmpty()


def test_job_finds_all_verbatim_matches(spark, medium_shop):
    docs, items = (
        spark.read.parquet(f"{medium_shop}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    verbatim_matches = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    actual = {
        (row.doc_id, row.item_id)
        for row in leaked_benchmark_items(spark, medium_shop).collect()
    }
    assert (
        verbatim_matches
        and verbatim_matches <= actual
        and len(actual) < 1.2 * len(verbatim_matches)
    )
