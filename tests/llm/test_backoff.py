"""Test backoff language model scores against an in-memory reference implementation."""

import math
from collections import Counter

import pytest

from salesmart.llm import counting
from salesmart.llm.backoff import backoff_scores
from tests.llm.corpora import (
    get_text_by_id,
    make_documents_df,
    assign_doc_ids,
    make_edge_case_rows,
    random_words,
    words_of,
)


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def brute_force_score(text, corpus_counts, doc_counts, order, penalty):
    def score_ngram(ngram):
        ngram_count, context_count = (
            corpus_counts[key] - doc_counts[key] for key in (ngram, ngram[:-1])
        )
        if ngram_count:
            return ngram_count / context_count, len(ngram)
        lower_order_score, match_length = (
            score_ngram(ngram[1:]) if ngram[1:] else (1 / (context_count + 1), 0)
        )
        return penalty * lower_order_score, match_length

    words = words_of(text)
    scores = [
        score_ngram(tuple(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    ]
    matches_by_length = Counter(match_length for _, match_length in scores)
    log10_score = sum(math.log10(score) for score, _ in scores)
    return (
        len(words),
        pytest.approx(log10_score),
        [matches_by_length[n] for n in range(order + 1)],
    )


def scores_by_id(result):
    return {
        row.doc_id: (row.n_words, row.log10_score, row.matched)
        for row in result.collect()
    }


@pytest.mark.parametrize(
    "fan_out", [counting.FAN_OUT, 2], ids=["in one step", "in three steps"]
)
def test_leave_one_out_scores_match_brute_force(spark, monkeypatch, fan_out):
    monkeypatch.setattr(counting, "FAN_OUT", fan_out)
    rows = (
        assign_doc_ids(
            [random_words(seed, seed, vocabulary=12) for seed in range(60)]
            + ["w1 w2 w3"] * 30
        )
        + make_edge_case_rows()
    )
    texts = get_text_by_id(rows)
    counts = count_ngrams(texts.values(), 3)
    result = backoff_scores(make_documents_df(spark, rows))
    assert result.count() == len(texts)
    assert scores_by_id(result) == {
        doc_id: brute_force_score(text, counts, count_ngrams([text], 3), 3, 0.4)
        for doc_id, text in texts.items()
    }
    assert {row.doc_id for row in result.filter("perplexity IS NULL").collect()} == {
        doc_id for doc_id, text in texts.items() if not words_of(text)
    }


def test_uses_ngram_counts_from_reference_corpus(spark):
    corpus = [(1, "a b c a b d"), (2, "B a")]
    docs = [(1, "a b c"), (2, "c b z"), (3, None)]
    result = backoff_scores(
        make_documents_df(spark, docs),
        make_documents_df(spark, corpus),
        order=2,
        penalty=0.5,
    )
    assert scores_by_id(result) == {
        1: (3, pytest.approx(math.log10(3 / 8 * 2 / 3 * 1 / 3)), [0, 1, 2]),
        2: (
            3,
            pytest.approx(math.log10(1 / 8 * (0.5 * 3 / 8) * (0.25 / 9))),
            [1, 2, 0],
        ),
        3: (0, 0, [0, 0, 0]),
    }
    assert result.filter("doc_id = 1").first().perplexity == pytest.approx(
        12 ** (1 / 3)
    )


def test_empty_input_returns_no_scores(spark):
    assert backoff_scores(make_documents_df(spark, []), order=1).isEmpty()
