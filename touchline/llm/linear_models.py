"""Small linear classifiers, fitted by Newton's method. The last weight is the intercept."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Maps signed margins to the loss and its first and second derivatives.
LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class TrainingBatch(NamedTuple):
    """A feature matrix and its binary (0 or 1) labels."""

    features: np.ndarray
    labels: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives."""
    slack = np.maximum(0, 1 - margins)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def fit_linear(
    batches: Sequence[TrainingBatch],
    class_weights: Sequence[float],
    loss_fn: LossFunction,
) -> np.ndarray:
    """Return the weights that minimise the class-weighted loss plus an L2 penalty of half their squared norm.

    Only one batch is copied at a time.
    """
    l2_penalty, class_weights = np.append(
        np.ones(batches[0].features.shape[1]), 1e-3
    ), np.asarray(class_weights)

    def compute_loss_terms(
        batch: TrainingBatch, weights: np.ndarray
    ) -> list[np.ndarray]:
        margins = (batch.features @ weights[:-1] + weights[-1]) * (2 * batch.labels - 1)
        return [class_weights[batch.labels] * term for term in loss_fn(margins)]

    def objective(weights: np.ndarray) -> float:
        return (
            1
            + l2_penalty @ weights**2 / 2
            + sum(compute_loss_terms(batch, weights)[0].sum() for batch in batches)
        )

    weights = np.zeros(len(l2_penalty))
    for _ in range(100):
        gradient = l2_penalty * weights
        hessian = np.diag(l2_penalty)
        for batch in batches:
            _, first_derivs, second_derivs = compute_loss_terms(batch, weights)
            (active_rows,) = np.nonzero(first_derivs)
            design_matrix = np.column_stack(
                [batch.features[active_rows], np.ones(len(active_rows))]
            )
            gradient += (first_derivs * (2 * batch.labels - 1))[
                active_rows
            ] @ design_matrix
            design_matrix *= np.sqrt(second_derivs[active_rows, None])
            hessian += design_matrix.T @ design_matrix
        step = np.linalg.solve(hessian, gradient)
        current_objective = objective(weights)
        if gradient @ step < 1e-9 * current_objective:
            break
        while objective(weights - step) > current_objective:
            step /= 2
        weights = weights - step
    return weights
