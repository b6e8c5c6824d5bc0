"""Isolation forest anomaly detection: points isolated by only a few random splits are anomalies.

Based on Liu, Ting and Zhou, "Isolation forest" (ICDM 2008).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def expected_depth(num_points: int) -> float:
    """Return the average number of random splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / i for i in range(2, num_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as one complete binary tree per row, in heap layout: node i has children 2i and 2i + 1.

    A branch that terminates early keeps an infinite threshold, so its points descend left to the last level.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls, subsamples: Sequence[np.ndarray], rng: np.random.Generator
    ) -> IsolationForest:
        """Fit one tree per subsample. Subsamples are equally sized matrices with one point per row."""
        sample_size = max(2, len(subsamples[0]))
        height = math.ceil(math.log2(sample_size))
        shape = (len(subsamples), 2**height)
        features = np.zeros(shape, np.int16)
        thresholds = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)

        def split_node(tree: int, node: int, depth: int, points: np.ndarray) -> None:
            mins = points.min(axis=0, initial=np.inf)
            maxs = points.max(axis=0, initial=-np.inf)
            (splittable_features,) = np.nonzero(mins < maxs)
            if depth == height or not len(splittable_features):
                path_lengths[tree, (node << height - depth) - 2**height] = (
                    depth + expected_depth(len(points))
                )
                return
            feature = features[tree, node] = splittable_features[
                rng.integers(len(splittable_features))
            ]
            thresholds[tree, node] = rng.uniform(mins[feature], maxs[feature])
            right_mask = points[:, feature] > thresholds[tree, node]
            split_node(tree, 2 * node, depth + 1, points[~right_mask])
            split_node(tree, 2 * node + 1, depth + 1, points[right_mask])

        for tree, points in enumerate(subsamples):
            split_node(tree, 1, 0, points)
        return cls(features, thresholds, path_lengths, expected_depth(sample_size))

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Score each point: near 1 for anomalies (short paths), and about 0.5 or less for inliers."""
        row_indices = np.arange(len(points))
        total_length = np.zeros(len(points))
        num_leaves = self.features.shape[1]
        for features, thresholds, path_lengths in zip(
            self.features, self.thresholds, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_length += path_lengths[nodes - num_leaves]
        return 2 ** (-total_length / len(self.features) / self.usual_length)
