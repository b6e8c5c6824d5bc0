"""A linear-chain conditional random field (CRF) with binary labels.

Based on Lafferty, McCallum and Pereira, "Conditional random fields" (ICML 2001). Sequences are concatenated. Each
item has features that contribute to the score of label 1, and a link type that selects the weights for the transition
from the previous item. Link type 0 starts a sequence and has zero weights, so sequences are independent.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Round fitted weights, because their least significant digits are platform-dependent.
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class ChainCRFModel:
    """Feature weights, plus transition weights indexed by link type, previous label and current label."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, scores: Sequence[float], links: Sequence[int]) -> list[bool]:
        """Return the most likely labels for the emission ``scores`` using Viterbi decoding. Ties resolve to label 0."""
        transitions = self.transitions.reshape(-1, 4).tolist()
        margin = 0.0
        backpointers = []
        for score, link in zip(scores, links):
            w00, w01, w10, w11 = transitions[link]
            backpointers.append((margin + w10 > w00, margin + w11 > w01))
            margin = score + (max(w01, margin + w11) - max(w00, margin + w10))
        labels = [margin > 0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


@dataclass(frozen=True)
class LabelledSequences:
    """Labelled training items. ``rows`` maps each item to one of the deduplicated feature vectors in ``patterns``."""

    patterns: np.ndarray
    rows: np.ndarray
    links: np.ndarray
    labels: np.ndarray

    def loss(self, model: ChainCRFModel) -> tuple[float, ChainCRFModel]:
        """Compute the negative log-likelihood of the labels and its gradient with the forward-backward algorithm."""
        scores = model.transitions[self.links]
        scores[:, :, 1] += (self.patterns @ model.weights)[self.rows, None]
        factors = np.exp(scores)
        forward = _prefix_products(factors).sum(axis=1)
        backward = _prefix_products(factors[::-1].swapaxes(1, 2)).sum(axis=1)[::-1]
        forward_factors = np.vstack([[1, 0], forward[:-1]])[:, :, None] * factors
        observed = np.arange(len(scores)), np.append(0, self.labels[:-1]), self.labels

        residuals = _normalise_matrices(
            forward_factors * np.vstack([backward[1:], [1, 1]])[:, None, :]
        )
        residuals[observed] -= 1
        grad_by_link = [
            np.bincount(self.links, column, len(model.transitions))
            for column in residuals.reshape(-1, 4).T
        ]
        grad_by_pattern = np.bincount(
            self.rows, residuals[:, 0, 1] + residuals[:, 1, 1], len(self.patterns)
        )
        gradient = ChainCRFModel(
            grad_by_pattern @ self.patterns,
            np.transpose(grad_by_link).reshape(-1, 2, 2),
        )
        return (
            np.log(np.einsum("nij->n", forward_factors)).sum() - scores[observed].sum(),
            gradient,
        )


def fit_chain_crf(
    sequences: LabelledSequences, num_link_types: int, penalty: float, iterations: int
) -> ChainCRFModel:
    """Fit a CRF by maximum likelihood with L2 regularisation of strength ``penalty``. Empty input gives zero weights."""
    num_features = sequences.patterns.shape[1]

    def unpack_model(params: np.ndarray) -> ChainCRFModel:
        return ChainCRFModel(
            params[:num_features],
            np.append(np.zeros(4), params[num_features:]).reshape(num_link_types, 2, 2),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad = sequences.loss(unpack_model(params))
        return (
            loss + penalty * params @ params / 2,
            np.append(grad.weights, grad.transitions[1:]) + penalty * params,
        )

    x0 = np.zeros(num_features + 4 * (num_link_types - 1))
    return unpack_model(
        _minimise_lbfgs(objective, x0, iterations).round(_WEIGHT_DECIMALS)
        if len(sequences.labels)
        else x0
    )


def _normalise_matrices(matrices: np.ndarray) -> np.ndarray:
    return matrices / np.einsum("nij->n", matrices)[:, None, None]


def _prefix_products(factors: np.ndarray) -> np.ndarray:
    """Return the cumulative matrix products, each normalised to sum to 1. A pairwise scan needs only O(log n) passes."""
    products = _normalise_matrices(factors)
    if len(products) > 1:
        products[1::2] = _prefix_products(products[:-1:2] @ products[1::2])
        products[2::2] = _normalise_matrices(products[1:-1:2] @ products[2::2])
    return products


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple], x: np.ndarray, iterations: int
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS. The backtracking line search also rejects steps that overflow."""
    (value, grad), history = objective(x), deque(maxlen=20)
    for _ in range(iterations):
        step, alphas = grad, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (grad, grad * (1 + np.linalg.norm(grad)))
        )
        if delta_x @ delta_grad <= 1e-7 * value:
            break
        step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + delta_x * (alpha - delta_grad @ step / (delta_x @ delta_grad))
        with np.errstate(all="ignore"):
            while (
                not 0 <= (trial := objective(x - step))[0] <= value - 1e-4 * grad @ step
            ):
                step = step / 2
        history.append((-step, trial[1] - grad))
        x, (value, grad) = x - step, trial
    return x
