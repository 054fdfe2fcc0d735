"""Fit linear models on pre-aggregated, weighted rows.

Features here have low cardinality. Spark aggregates the input to one weighted row per combination in a single pass,
and the solver iterates over only those rows. The fit is the same as on the raw rows, and is reproducible.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    struct,
    to_json,
)

from salesmart.storage.scratch import materialize_with_metrics

# Light regularization keeps the fit unique with collinear features and shrinks rare categories toward the mean.
_REG_PARAM = 1e-4
# A robust fit converges once the mean absolute change in predictions is below this fraction of the Huber delta.
_TOLERANCE = 0.05
_MAX_ITERATIONS = 50


def as_category(*columns: str) -> Column:
    """Encode columns as one categorical value that is never null or empty, since MLlib rejects both."""
    return to_json(struct(*columns))


def aggregate_to_weighted_rows(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> tuple[DataFrame, int]:
    """Return one row per combination of ``keys``, with its row count as ``weight``, and the number of groups."""
    weighted_df = (
        df.groupBy(*keys)
        .agg(count("*").alias("weight"), *extra_aggs)
        .sortWithinPartitions(*keys)
    )
    materialized, metrics = materialize_with_metrics(weighted_df, n=count("*"))
    return materialized, metrics["n"]


def with_predicted_probability(
    train_df: DataFrame,
    df: DataFrame,
    label_col: str,
    terms: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the logistic regression probability of a boolean label to ``df``, or 0.5 if ``train_df`` is empty.

    Each term is a column name or a colon-separated interaction of columns.
    """
    weighted_df, n_groups = aggregate_to_weighted_rows(
        train_df, [*_get_term_columns(terms), label_col]
    )
    if not n_groups:
        return df.withColumn(output_col, lit(0.5))
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=_REG_PARAM, tol=1e-4
    )
    scored = _fit_pipeline(estimator, weighted_df, label_col, terms).transform(df)
    return scored.select(
        *df.columns, F.round(vector_to_array("probability")[1], 8).alias(output_col)
    )


def with_linear_prediction(
    train_df: DataFrame,
    df: DataFrame,
    label_col: str,
    terms: Sequence[str],
    output_col: str,
    delta: float = 1.0,
) -> DataFrame:
    """Add a linear prediction of a numeric label to ``df``, or zero if ``train_df`` is empty.

    The fit minimizes Huber loss, which is quadratic for residuals up to ``delta`` and linear beyond, so a data entry
    error can't dominate it. Each iteration is a least-squares fit to the last prediction plus the clipped residual.
    """
    feature_cols = _get_term_columns(terms)
    prediction = col("prediction")
    clipped_residual = greatest(
        lit(-delta), least(lit(delta), col(label_col) - prediction)
    )
    target = (
        avg((prediction + clipped_residual).cast("decimal(24,6)"))
        .cast("double")
        .alias("target")
    )
    previous_prediction = first(prediction).alias("last_guess")
    scored = train_df.withColumn("prediction", lit(0.0))
    for _ in range(_MAX_ITERATIONS):
        weighted_df, n_groups = aggregate_to_weighted_rows(
            scored, feature_cols, target, previous_prediction
        )
        if not n_groups:
            return df.withColumn(output_col, lit(0.0))
        model = _fit_pipeline(
            LinearRegression(weightCol="weight", regParam=_REG_PARAM),
            weighted_df,
            "target",
            terms,
        )
        mean_abs_change = F.sum(
            F.abs(prediction - col("last_guess")) * col("weight")
        ) / F.sum("weight")
        if (
            model.transform(weighted_df).agg(mean_abs_change).first()[0]
            < _TOLERANCE * delta
        ):
            break
        scored = model.transform(train_df)
    return model.transform(df).select(
        *df.columns, F.round("prediction", 8).alias(output_col)
    )


def _get_term_columns(terms: Sequence[str]) -> list[str]:
    return sorted({column for term in terms for column in term.split(":")})


def _fit_pipeline(
    estimator: Estimator, weighted_df: DataFrame, label_col: str, terms: Sequence[str]
) -> PipelineModel:
    formula = RFormula(
        formula=f"{label_col} ~ {' + '.join(terms)}", handleInvalid="keep"
    )
    return Pipeline(stages=[formula, estimator]).fit(weighted_df)
