"""Document scoring with a Stupid Backoff n-gram language model (Brants et al., 2007)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from salesmart.llm.arrays import expand_counts
from salesmart.llm.corpus import stored_result, select_doc_texts
from salesmart.llm.counting import (
    materialize_blocks,
    summarize_with_counts,
    build_word_blocks,
)
from salesmart.llm.words import Words, hash_spans


@stored_result
def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
) -> DataFrame:
    """Score each word with Stupid Backoff and sum the log scores per document.

    A word's score is ``count(context word) / count(context)`` for the longest context, of up to ``order - 1``
    preceding words, that it follows in the corpus, multiplied by ``penalty`` for each backoff step. The count of the
    empty context is the corpus word count N, and an out-of-vocabulary word scores ``penalty / (N + 1)`` in that
    context. Text is tokenized on ASCII whitespace, and only A-Z are lowercased.

    Counts are exact, unpruned and computed over all of ``corpus``. If ``corpus`` is omitted, scoring is
    leave-one-out: each document uses the counts of all *other* documents, so it can't inflate its own score.

    Returns ``doc_id``, ``n_words``, ``log10_score``, ``perplexity`` and ``matched``, where ``matched[n]`` is the
    number of words whose longest matching n-gram has order ``n``. Null or blank text gets a score of 0 and a null
    perplexity. Rows with a null ID are dropped, the rest are deduplicated by ID, and other columns are ignored.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError(
            "The order must be at least 1, and the penalty above 0 and at most 1"
        )
    blocks = build_word_blocks(select_doc_texts(docs), counted=corpus is None)
    if corpus is not None:
        blocks = blocks.union(build_word_blocks(select_doc_texts(corpus), wanted=False))
    blocks = materialize_blocks(blocks)
    corpus_words = blocks.filter("counted").agg(F.sum("n_words")).first()[0] or 0
    scores = summarize_with_counts(
        blocks,
        [partial(_count_ngrams, n=n) for n in range(1, order + 1)],
        partial(
            _score_block,
            corpus_words=corpus_words,
            penalty=penalty,
            leave_out=corpus is None,
        ),
        "doc_id long, n_words long, log10_score double, matched array<long>",
    )
    perplexity = F.pow(10, -try_divide("log10_score", "n_words"))
    return scores.select(
        "doc_id", "n_words", "log10_score", perplexity.alias("perplexity"), "matched"
    )


def _count_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        hash_spans(words.hashes, words.ngram_starts(n)[1], n), return_counts=True
    )


def _lookup_ngram_counts(
    words: Words, n: int, totals: np.ndarray, leave_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or 0 if too few words precede it in its document."""
    doc_indices, starts = words.ngram_starts(n)
    _, ngram_indices = np.unique(
        hash_spans(words.hashes, starts, n), return_inverse=True
    )
    corpus_counts = totals[ngram_indices]
    if leave_out:
        _, inverse, in_doc_counts = np.unique(
            doc_indices * len(totals) + ngram_indices,
            return_inverse=True,
            return_counts=True,
        )
        corpus_counts -= in_doc_counts[inverse]
    counts = np.zeros(len(words.hashes), np.int64)
    counts[starts + n - 1] = corpus_counts
    return counts


def _score_block(
    doc_ids: np.ndarray,
    words: Words,
    totals: list[np.ndarray],
    corpus_words: int,
    penalty: float,
    leave_out: bool,
) -> pa.Table:
    order = len(totals)
    doc_indices, positions = expand_counts(words.counts)
    context_counts = (corpus_words - words.counts * leave_out)[doc_indices]
    relative_freqs = 1 / (context_counts + 1)
    match_orders = np.zeros(len(doc_indices), np.int64)
    for n, ngram_totals in enumerate(totals, 1):
        counts = _lookup_ngram_counts(words, n, ngram_totals, leave_out)
        hits = np.flatnonzero((counts > 0) & (context_counts > 0))
        relative_freqs[hits], match_orders[hits] = (
            counts[hits] / context_counts[hits],
            n,
        )
        context_counts = np.roll(counts, 1)
    log_scores = np.log10(relative_freqs) + np.log10(penalty) * (
        np.minimum(positions + 1, order) - match_orders
    )
    match_counts = np.bincount(
        doc_indices * (order + 1) + match_orders, minlength=len(doc_ids) * (order + 1)
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.counts,
            "log10_score": np.bincount(doc_indices, log_scores, len(doc_ids)).astype(
                float
            ),
            "matched": match_counts.reshape(-1, order + 1).tolist(),
        }
    )
