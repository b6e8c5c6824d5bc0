"""PageRank with a guaranteed relative error bound.

Power iteration is accelerated by reduced rank extrapolation, based on Sidi, "Vector extrapolation methods
with applications to solution of large systems of equations and to PageRank computations" (2008).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import comma_separated, aliased_columns
from touchline.operators.lineage import delete_checkpoints, materialize_with_metrics

_STEPS_PER_CHECKPOINT = 7
_STEP_SCORE_EXPRS = [f"trail[{step + 1}]" for step in range(_STEPS_PER_CHECKPOINT)]
_STEP_DELTA_EXPRS = [
    f"(trail[{step + 1}] - trail[{step}])" for step in range(_STEPS_PER_CHECKPOINT)
]


def page_rank(
    nodes_df: DataFrame,
    hops: Sequence[DataFrame],
    damping: float = 0.85,
    tolerance: float = 9e-4,
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``, each within the relative ``tolerance`` of its true value.

    Each hop is an edge list that passes a ``share`` of the ``source`` score to the ``target``. A single hop is an
    ordinary graph; multiple hops route through intermediate nodes and back. A node's outgoing shares sum to 1,
    unless it is a dangling node, whose score is redistributed uniformly over all nodes.

    Uniform redistribution only scales the solution, so it is deferred to the final normalisation and iterations
    need no global sum. Every node receives 1 - damping, so a final delta of at most e * (1 - damping) bounds
    each score's relative error by e. Normalising can double that error.
    """
    gram_exprs = comma_separated(
        f"sum({delta_i} * {delta_j})"
        for delta_i in _STEP_DELTA_EXPRS
        for delta_j in _STEP_DELTA_EXPRS
    )
    scores_df = nodes_df.selectExpr("node", "1D AS score")
    stale_checkpoints = []
    while True:
        history_df, metrics = materialize_with_metrics(
            _run_power_iterations(scores_df, hops, damping),
            products=f"array({gram_exprs})",
        )
        if not metrics["rows"]:
            return scores_df
        delete_checkpoints(*stale_checkpoints)
        stale_checkpoints = [history_df]
        scores_df, max_delta = _select_best_scores(
            history_df, _extrapolation_weights(metrics["products"])
        )
        if max_delta <= tolerance / 2 * (1 - damping):
            return scores_df.withColumn(
                "score", F.col("score") / scores_df.selectExpr("sum(score)").scalar()
            )


def _select_best_scores(
    history_df: DataFrame, extrapolation_weights: np.ndarray
) -> tuple[DataFrame, float]:
    """Return the scores for the next round and their maximum final delta, excluding floating-point noise.

    Plain power iteration always makes progress, so its last step is used whenever extrapolation does worse.
    """
    candidate_weights = [np.eye(_STEPS_PER_CHECKPOINT)[-1], extrapolation_weights]
    residual_exprs = (
        f"abs({_weighted_sum_expr(weights, _STEP_DELTA_EXPRS)})"
        for weights in candidate_weights
    )
    residual_norms = history_df.selectExpr(
        *(
            f"array(sum({residual}), max({residual} - 1e-12D * trail[1]))"
            for residual in residual_exprs
        )
    ).first()
    (_, max_delta), weights = min(
        zip(residual_norms, candidate_weights), key=lambda candidate: candidate[0]
    )
    return (
        history_df.selectExpr(
            "node", f"{_weighted_sum_expr(weights, _STEP_SCORE_EXPRS)} AS score"
        ),
        max_delta,
    )


def _run_power_iterations(
    scores_df: DataFrame, hops: Sequence[DataFrame], damping: float
) -> DataFrame:
    """Return each node's score history in ``trail``: its initial score, then its score after each iteration.

    Each iteration propagates the whole array and prepends the initial score, which keeps the query plan linear.
    """
    join_condition = F.expr("source <=> node")
    history_df = scores_df.selectExpr("node", "array(score) AS trail")
    for length in range(1, _STEPS_PER_CHECKPOINT + 1):
        contribution_exprs = [f"share * trail[{index}]" for index in range(length)]
        for hop_df in hops[:-1]:
            intermediate_df = hop_df.join(history_df, join_condition).selectExpr(
                "target AS node",
                f"array({comma_separated(contribution_exprs)}) AS trail",
            )
            history_df = _sum_score_histories(intermediate_df, length)
        damped_exprs = comma_separated(
            f"{damping}D * {expr}" for expr in contribution_exprs
        )
        contributions_df = (
            hops[-1]
            .join(history_df, join_condition)
            .selectExpr("target AS node", f"array(0D, {damped_exprs}) AS trail")
        )
        teleport_df = scores_df.selectExpr(
            "node", f"array(score, {comma_separated([f'{1 - damping}D'] * length)})"
        )
        history_df = _sum_score_histories(
            contributions_df.union(teleport_df), length + 1
        )
    return history_df


def _sum_score_histories(contributions_df: DataFrame, length: int) -> DataFrame:
    return contributions_df.groupBy("node").agg(
        *aliased_columns(
            trail=f"array({comma_separated(f'sum(trail[{i}])' for i in range(length))})"
        )
    )


def _extrapolation_weights(dot_products: Sequence[float]) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimise the norm of the weighted sum of iteration deltas."""
    gram = np.reshape(
        list(dot_products), (_STEPS_PER_CHECKPOINT, _STEPS_PER_CHECKPOINT)
    )
    ridge = (1e-12 * gram.trace() or 1.0) * np.eye(_STEPS_PER_CHECKPOINT)
    weights = np.linalg.solve(gram + ridge, np.ones(_STEPS_PER_CHECKPOINT))
    return weights / weights.sum()


def _weighted_sum_expr(weights: Sequence[float], terms: Sequence[str]) -> str:
    return " + ".join(
        f"{float(weight)}D * {term}" for weight, term in zip(weights, terms)
    )
