"""Tests for the quality classifier. The low-quality text is synthetic."""

import zlib

import numpy as np
import pytest

from salesmart.llm.jobs import document_quality
from salesmart.llm.quality import (
    drop_low_quality,
    dual_coordinate_descent,
    fit_quality_model,
    quality_score,
)
from tests.building import make_df
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    random_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_labeled_examples(count):
    rows = [
        (n, (" " if n % 2 else "$$$ ").join(random_words(n, 30))) for n in range(count)
    ]
    return rows, [(n, n % 2) for n in range(count)]


def test_predicts_held_out_labels(spark, medium_shop):
    scored_df = document_quality(spark, medium_shop)
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scored_df.join(
        spark.read.parquet(f"{medium_shop}/labels.parquet"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def test_coordinate_descent_finds_maximum_margin():
    rows = [(np.array([0]), np.array([value], np.float32)) for value in (3, 5, 1, -4)]
    weights, bias = dual_coordinate_descent(
        rows, np.array([1.0, 1.0, -1.0, -1.0]), cost=100, n_features=1
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=0.15)


def test_scores_edge_case_rows_and_ignores_invalid_or_duplicate_labels(spark):
    rows, labels = make_labeled_examples(40)
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    model = fit_quality_model(docs_df, make_df(spark, LABEL_SCHEMA, labels[:30]))
    dirty_labels = [
        (None, 1),
        (-1, None),
        (-2, 7),
        (-7, 0),
        (-7, 1),
        (999, 1),
        *labels[:30],
        *labels[:5],
    ]
    refit_model = fit_quality_model(
        docs_df.repartition(5),
        with_conflicting_columns(make_df(spark, LABEL_SCHEMA, dirty_labels)),
    )
    assert np.array_equal(model.weights, refit_model.weights)
    scores = [row[0] for row in docs_df.select(quality_score("text", model)).collect()]
    assert len(scores) == len(rows + make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        row.doc_id for row in filtered_df.filter("doc_id BETWEEN 0 AND 99").collect()
    ) == list(range(1, 40, 2))


@pytest.mark.parametrize(
    ("labels", "bounds", "lowest", "highest"),
    [
        ([], {}, 0.5, 0.5),
        ([(0, 0)], {}, 0, 0.1),
        ([(1, 1)], {}, 0.9, 1),
        ([(0, 0), (1, 1)], {"max_features": 5}, 0.5, 0.5),
    ],
)
def test_score_is_constant_when_sample_has_fewer_than_two_classes(
    spark, labels, bounds, lowest, highest
):
    docs_df = make_documents_df(spark, make_labeled_examples(4)[0])
    model = fit_quality_model(docs_df, make_df(spark, LABEL_SCHEMA, labels), **bounds)
    (score,) = {
        row[0] for row in docs_df.select(quality_score("text", model)).collect()
    }
    assert lowest <= score <= highest
