"""Shared helpers for aggregating training data, fitting models and publishing predictions with error metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from touchline.functions.columns import (
    comma_separated,
    aliased_columns,
    sql_string_literal,
)
from touchline.operators.joins import union_by_name
from touchline.operators.lineage import checkpoint
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAX_NEWTON_STEP = 4


def quantize_feature(feature_expr: str, step: float) -> str:
    """Return a SQL expression that rounds a feature to the nearest multiple of ``step``."""
    return f"bround(double({feature_expr}) / {step}D) * {step}D"


def linear(intercept: float, weights: Iterable[float], inputs: str = "inputs") -> str:
    """Return the SQL expression for a fitted linear predictor over the ``inputs`` array.

    Weights are rounded because their last digits depend on the completion order of the training tasks.
    """
    terms = (
        f"{round(float(weight), 6)}D * {inputs}[{index}]"
        for index, weight in enumerate(weights)
    )
    return f"({round(float(intercept), 6)}D + {' + '.join(terms)})"


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the MLlib ``features`` vector from the array column ``inputs``."""
    return df.withColumn("features", array_to_vector("inputs"))


def aggregate_training_examples(
    examples_df: DataFrame, priors: Iterable[tuple[Sequence[float], float]]
) -> DataFrame:
    """Group examples by ``inputs`` and ``label``, summing their integer ``weight``.

    With quantized inputs the result is far smaller than the source, so the data is scanned once and solver
    iterations are cheap. ``priors`` are pseudo-observations of weight 1 that keep the coefficients finite
    when there is little data.
    """
    prior_values_sql = comma_separated(
        f"(array({comma_separated(f'{value}D' for value in inputs)}), {label}D, 1L)"
        for inputs, label in priors
    )
    priors_df = examples_df.sparkSession.sql(
        f"SELECT * FROM VALUES {prior_values_sql} AS prior(inputs, label, weight)"
    )
    combined_df = union_by_name(
        [
            examples_df.selectExpr("inputs", "double(label) AS label", "weight"),
            priors_df,
        ]
    )
    aggregated_df = combined_df.groupBy("inputs", "label").agg(
        *aliased_columns(weight="sum(weight)")
    )
    return checkpoint(with_feature_vector(aggregated_df))


def fit_poisson_regression(
    training_df: DataFrame, num_features: int, ridge_penalty: float
) -> tuple[float, np.ndarray]:
    """Fit a Poisson regression by Newton's method and return its intercept and weights.

    ``training_df`` is the output of ``aggregate_training_examples``. MLlib's solver has no line search and
    diverges on a single extreme label. Here the intercept is solved in closed form, a step that does not
    reduce the loss is halved, and each evaluation is a single aggregation.
    """
    terms = ["1", *(f"inputs[{index}]" for index in range(num_features))]

    def compute_weighted_moments(
        weight_expr: str,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        sum_exprs = comma_separated(
            f"sum({weight_expr} * weight * {left} * {right})"
            for left in terms
            for right in terms
        )
        gram_matrix = np.reshape(
            training_df.selectExpr(f"array({sum_exprs})").first()[0],
            (len(terms), len(terms)),
        )
        total = gram_matrix[0, 0]
        mean = gram_matrix[0, 1:] / gram_matrix[0, 0]
        return total, mean, gram_matrix[1:, 1:] / total - np.outer(mean, mean)

    observed_total, observed_mean, _ = compute_weighted_moments("label")
    weights = np.zeros(num_features)
    step = np.zeros(num_features)
    best_loss = np.inf
    while True:
        candidate = (weights + step).round(6)
        expected_total, expected_mean, covariance = compute_weighted_moments(
            f"exp({linear(0, candidate)})"
        )
        if (
            loss := np.log(expected_total)
            - candidate @ observed_mean
            + ridge_penalty / 2 * candidate @ candidate
        ) < best_loss:
            weights = candidate
            best_loss = loss
            intercept = np.log(observed_total / expected_total)
            step = np.linalg.solve(
                covariance + ridge_penalty * np.eye(num_features),
                observed_mean - expected_mean - ridge_penalty * weights,
            )
            step /= max(1, np.abs(step).max() / _MAX_NEWTON_STEP)
        else:
            step /= 2
        if np.abs(step).max() < 1e-3:
            return intercept, weights


def publish(
    warehouse: Warehouse, name: str, metric: str, predictions_df: DataFrame
) -> DataFrame:
    """Write predictions to ``marts.<name>`` and append the mean model and baseline errors to ``audit.forecast_errors``."""
    table = warehouse.table(name, "marts")
    metric_exprs = {
        "tested": "count(_error)",
        "error": "avg(_error)",
        "baseline_error": "avg(_baseline_error)",
    }
    write_result = table.replace(predictions_df, **metric_exprs)
    log.info("%s: %s %s", name, metric, write_result.measures)
    audit_columns = aliased_columns(
        model=sql_string_literal(name),
        metric=sql_string_literal(metric),
        **metric_exprs,
        fitted_at="current_timestamp()",
    )
    warehouse.table("forecast_errors", "audit").append(
        table.read_batches([write_result.batch]).agg(*audit_columns)
    )
    return table.read()
