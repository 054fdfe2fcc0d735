"""Text quality classifier: a linear SVM over naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators for word n-grams and word-shape n-grams (e.g. the shape of ``Hello,`` is ``Aa,``).
Each feature is scaled by its log-count ratio between high-quality and low-quality texts.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from salesmart.functions.columns import ColumnOrName, as_column
from salesmart.llm.arrays import distinct, expand_counts, list_array, mix64
from salesmart.llm.corpus import low_footprint_conf, select_doc_texts
from salesmart.llm.words import (
    PRESERVE_CASE,
    hash_words,
    chunk_batches,
    join_texts,
    iter_text_chunks,
    find_word_boundaries,
)
from salesmart.storage.scratch import materialize, short_lived_scratch

WORD_ORDER, SHAPE_ORDER = 2, 4
# N-grams are hashed to this many bits. One extra bit distinguishes shape features from word features.
HASH_BITS = 19

_NUM_FEATURES = 2 << HASH_BITS
_LETTERS = string.ascii_lowercase.encode() + bytes(range(128, 256))
_WORD_SHAPE_TABLE = bytes.maketrans(
    _LETTERS + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * len(_LETTERS) + b"A" * 26 + b"0" * 10,
)
# Sentinel shape for a word that repeats the previous word.
_REPEATED = 1
# A text on the positive-class margin scores 1 / (1 + exp(-_SIGMOID_SCALE)).
_SIGMOID_SCALE = 3.0
_TOLERANCE, _MAX_EPOCHS = 0.05, 100


class QualityModel(NamedTuple):
    """Per-feature log-count ratios and weights, plus the bias (the margin of a text with no features)."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_rows: int = 20_000,
    max_features: int = 2**24,
) -> QualityModel:
    """Train the classifier on documents whose ``quality`` in ``labels`` is 0 or 1.

    Whole texts are sampled by id hash, up to ``max_rows`` texts and ``max_features`` feature entries in total
    (eight bytes each). ``cost`` is the SVM's C parameter, the weight of the hinge loss.

    Other label values, ids with conflicting labels and rows with a null id are excluded. Duplicate rows count once
    and other columns are ignored. If only one class is present, it is always predicted. With no training examples,
    every text scores 0.5.
    """
    with short_lived_scratch(docs.sparkSession), low_footprint_conf(docs.sparkSession):
        sample = _sample_training_data(
            select_doc_texts(docs), labels, max_rows, max_features
        )
    sort_order = np.argsort(sample["doc_id"])
    targets = 2 * sample["quality"].to_numpy()[sort_order] - 1
    if len(set(targets)) < 2:
        return QualityModel(
            *np.zeros((2, _NUM_FEATURES), np.float32), float(targets[:1].sum())
        )
    feature_arrays = [features.values.to_numpy() for features in sample["features"]]
    doc_features = [feature_arrays[i] for i in sort_order]
    ratios = _log_count_ratios(doc_features, targets)
    sparse_rows = [
        (features, _normalize_features(0, features, ratios).astype(np.float32))
        for features in doc_features
    ]
    return QualityModel(
        ratios, *dual_coordinate_descent(sparse_rows, targets, cost, _NUM_FEATURES)
    )


def quality_score(text: ColumnOrName, model: QualityModel) -> Column:
    """Score the full text from 0 (low quality) to 1 (high quality). Null and blank texts use only the bias."""

    def score(texts: pa.Array) -> pa.Array:
        margins = np.full(len(texts), model.bias)
        for chunk in iter_text_chunks(texts):
            doc_indices, features = _extract_features(texts[chunk])
            contributions = (
                _normalize_features(doc_indices, features, model.ratios)
                * model.weights[features]
            )
            margins[chunk] += np.bincount(
                doc_indices, contributions, chunk.stop - chunk.start
            )
        return pa.array((1 + np.tanh(_SIGMOID_SCALE * margins / 2)) / 2)

    return arrow_udf(score, "double")(as_column(text).cast("string"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``, with all columns. Rows are scored independently."""
    return docs.filter(quality_score("text", model) >= threshold)


def dual_coordinate_descent(
    sparse_rows: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    cost: float,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias minimizing half their squared norm plus ``cost`` times the hinge loss (Hsieh et al., 2008).

    Each row is a pair of feature indices and values. Each step solves exactly for one row's dual variable.
    """
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    duals = np.zeros(len(sparse_rows))
    hessian_diag = [1 + float(values @ values) for _, values in sparse_rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(sparse_rows)):
            features, values = sparse_rows[i]
            gradient = targets[i] * (weights.take(features) @ values + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[features] += step * targets[i] * values
                bias += step * targets[i]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights, float(bias)


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_features: int
) -> pa.Table:
    """Sample and featurize labeled texts. Both broadcasts and the global window hold at most ``max_rows`` ids."""
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels = mean_labels.filter(col("quality").isin(0, 1)).join(
        texts, "doc_id", "left_semi"
    )
    hash_order = [xxhash64("doc_id"), "doc_id"]
    sampled_docs = texts.join(
        broadcast(valid_labels.orderBy(*hash_order).limit(max_rows)), "doc_id"
    )
    examples = materialize(
        sampled_docs.mapInArrow(
            _featurize_batches,
            "doc_id long, quality double, n long, features array<int>",
        )
    )
    running_totals = examples.select(
        "doc_id", F.sum("n").over(Window.orderBy(*hash_order)).alias("so_far")
    )
    ids_within_budget = broadcast(running_totals.filter(col("so_far") <= max_features))
    return examples.join(ids_within_budget, "doc_id", "left_semi").toArrow()


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        doc_indices, features = _extract_features(batch["text"])
        counts = np.bincount(doc_indices, minlength=len(batch))
        feature_lists = list_array(features.astype(np.int32), counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "quality": batch["quality"],
                "n": counts,
                "features": feature_lists,
            }
        )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, feature index) pairs as two parallel arrays."""
    joined, offsets = join_texts(texts, PRESERVE_CASE)
    starts, ends = find_word_boundaries(joined)
    word_hashes = hash_words(joined, starts, ends)
    doc_indices, positions = expand_counts(np.diff(np.searchsorted(starts, offsets)))
    char_classes = np.frombuffer(joined.translate(_WORD_SHAPE_TABLE), np.uint8)
    shape_text = char_classes[char_classes != np.roll(char_classes, 1)].tobytes()
    shape_hashes = hash_words(shape_text, *find_word_boundaries(shape_text))
    shape_hashes[(word_hashes == np.roll(word_hashes, 1)) & (positions > 0)] = _REPEATED
    packed_pairs = []
    for feature_type, (tokens, max_order) in enumerate(
        ((word_hashes, WORD_ORDER), (shape_hashes, SHAPE_ORDER))
    ):
        ngrams = np.zeros_like(tokens)
        prefixes = (2 * doc_indices + feature_type) << HASH_BITS
        for n_preceding in range(max_order):
            ngrams = mix64(np.roll(ngrams, 1) + tokens)
            packed_pairs.append(
                distinct(
                    (prefixes | (ngrams >> (64 - HASH_BITS)).view(np.int64))[
                        positions >= n_preceding
                    ]
                )
            )
    packed_pairs = distinct(np.concatenate(packed_pairs))
    return packed_pairs >> (HASH_BITS + 1), packed_pairs & (_NUM_FEATURES - 1)


def _log_count_ratios(
    doc_features: list[np.ndarray], targets: np.ndarray
) -> np.ndarray:
    """Compute log-count ratios. Add-one smoothing is weighted by class size so unseen features get a ratio of 0."""
    pos_counts, neg_counts = np.zeros((2, _NUM_FEATURES))
    for features, target in zip(doc_features, targets):
        (pos_counts if target > 0 else neg_counts)[features] += 1
    smoothing = 2 / max(pos_counts.sum() + neg_counts.sum(), 1)
    frequencies = [
        counts / max(counts.sum(), 1) + smoothing for counts in (pos_counts, neg_counts)
    ]
    return np.log(frequencies[0] / frequencies[1]).astype(np.float32)


def _normalize_features(
    doc_indices: np.ndarray | int, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """L2-normalize each document's word and shape ratios separately, so that neither feature type dominates."""
    values = ratios[features]
    groups = 2 * doc_indices + (features >> HASH_BITS)
    return values / np.sqrt(np.maximum(np.bincount(groups, values**2), 1e-12))[groups]
