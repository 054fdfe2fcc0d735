"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from salesmart.llm import shingles
from salesmart.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
    map_exact_duplicates,
)
from salesmart.llm.jobs import near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_job_matches_sql,
    get_text_by_id,
    make_documents_df,
    apply_random_edits,
    assign_doc_ids,
    make_edge_case_rows,
    random_words,
    words_of,
)


def shingle_set(text, width):
    words = words_of(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, percent):
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        intersection_size = len(left_shingles & right_shingles)
        union_size = len(left_shingles) + len(right_shingles) - intersection_size
        if intersection_size and 100 * intersection_size >= percent * union_size:
            yield left_id, right_id, intersection_size, union_size


def make_near_duplicate_rows():
    """Build groups above and below the threshold, a transitive chain, templated texts, exact duplicates and short texts."""
    rng = random.Random(1)
    chain = random_words("chain", 200)
    template = random_words("template", 60)
    texts = [
        apply_random_edits(random_words(group, 90), rng.randrange(4), rng)
        for group in range(6)
        for _ in range(25)
    ]
    texts += [chain[start : start + 64] for start in range(0, 130, 7)]
    texts += [template + random_words(f"own{n}", n) for n in range(30)]
    texts += [random_words("copy", 30)] * 20
    texts += [
        "a b",
        "A  b\n",
        "a b c",
        "a b c d e",
        "a b c d e f",
        "a a a a a a",
        "a a a a a",
    ]
    texts += [random_words("edge", 7), random_words("edge", 8)]
    return assign_doc_ids(texts) + make_edge_case_rows()


@pytest.mark.usefixtures("without_broadcasts")
def test_components_match_brute_force_with_small_tiles(spark):
    rows = make_near_duplicate_rows()
    shingle_sets = {
        doc_id: shingle_set(text, 5) for doc_id, text in get_text_by_id(rows).items()
    }
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id, _, _ in brute_force_similar_pairs(shingle_sets, 75):
        min_label, max_label = sorted((labels[left_id], labels[right_id]))
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    result = jaccard_components(make_documents_df(spark, rows), tile_weight=12_000)
    assert_same_rows(
        result.collect(),
        [
            (doc_id, len(shingle_sets[doc_id]), labels[doc_id])
            for doc_id in shingle_sets
        ],
    )


@pytest.mark.parametrize(("percent", "width", "orders"), [(75, 5, 3), (40, 2, 5)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, percent, width, orders):
    rows = make_near_duplicate_rows()
    min_id_by_text = {
        text or "": doc_id
        for doc_id, text in sorted(get_text_by_id(rows).items(), reverse=True)
    }
    docs = make_documents_df(spark, rows)
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set(text, width) for text, doc_id in min_id_by_text.items()},
        percent,
    )
    assert_same_rows(
        jaccard_pairs(docs, percent, width, orders, tile_weight=20_000).collect(),
        expected,
    )
    assert dict(map_exact_duplicates(docs).collect()) == {
        doc_id: min_id_by_text[text or ""]
        for doc_id, text in get_text_by_id(rows).items()
    }


def test_verifies_only_pairs_that_pass_every_prefix_filter(monkeypatch):
    overlap_calls = []
    monkeypatch.setattr(
        shingles,
        "_overlap",
        lambda left, right: overlap_calls.append(right.tolist()) or 0,
    )
    tile = {
        "doc_id": [1, 2, 3],
        "size": [4, 4, 4],
        "shared": [[1, 2, 3, 4], [1, 5, 6, 7], [1, 2, 3, 8]],
        "prefixes": [[[1, 2], [3, 2]], [[1, 5], [6, 7]], [[1, 2], [3, 2]]],
    }
    shingles.find_similar_pairs_in_tile(pa.table(tile), 75)
    assert overlap_calls == [[1, 2, 3, 4]]


def test_keeps_lowest_id_per_group_and_preserves_columns(spark):
    words = random_words(0, 100)
    docs = make_documents_df(
        spark,
        [
            (5, " ".join(words)),
            (2, " ".join(words[1:])),
            (7, None),
            (8, None),
            (8, None),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [2, 7, 8]


def test_job_matches_reference_sql(spark, medium_shop):
    assert_job_matches_sql(near_duplicate_groups, spark, medium_shop)
