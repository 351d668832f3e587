"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

All features share one scale, and split features are sampled in proportion to their range (Guha et
al., 2016), so near-constant features do not isolate rows by chance.

The trees are trained on normal rows only, so an anomaly usually lies outside a node's bounding box,
where no stored split can separate it from the node's outermost row. Had it been in the training
data, the split would have isolated it with probability ``distance / (distance + ranges)``. A path
terminates at each node with that probability, and the score uses the expected path length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def _average_path_length(n_samples: int) -> float:
    """Return the mean path length in a random tree over ``n_samples`` samples."""
    return 2 * sum(1 / k for k in range(2, n_samples + 1))


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as (tree, node) arrays. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    ``low`` and ``high`` are the corners of a node's bounding box. For a leaf, ``feature`` is -1 and
    ``remainder`` is the expected additional depth needed to isolate its samples.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    remainder: np.ndarray
    rows_per_tree: int
    resolution: float

    @classmethod
    def grow(
        cls,
        samples: np.ndarray,
        trees: int,
        rows_per_tree: int,
        resolution: float,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on its own random subset of ``samples``, which needs at least two rows.

        ``resolution`` is added to the summed ranges of a bounding box, so that a tiny deviation
        from identical samples does not score as high as a large one.
        """
        rng = np.random.default_rng(seed)
        rows_per_tree = min(rows_per_tree, len(samples))
        n_internal_nodes = 2 ** math.ceil(math.log2(rows_per_tree)) - 1
        feature = np.full((trees, 2 * n_internal_nodes + 1), -1)
        threshold, remaining_depth = np.zeros((2, *feature.shape))
        low, high = np.zeros((2, *feature.shape, samples.shape[1]), np.float32)
        for tree in range(trees):
            stack = [(0, rng.choice(samples, rows_per_tree, replace=False))]
            while stack:
                node, subset = stack.pop()
                ranges = np.ptp(subset, axis=0)
                if node >= n_internal_nodes or not ranges.any():
                    remaining_depth[tree, node] = _average_path_length(len(subset))
                    continue
                low[tree, node], high[tree, node] = subset.min(axis=0), subset.max(
                    axis=0
                )
                feature[tree, node] = rng.choice(len(ranges), p=ranges / ranges.sum())
                values = subset[:, feature[tree, node]]
                threshold[tree, node] = rng.uniform(values.min(), values.max())
                is_above = values > threshold[tree, node]
                stack += [
                    (2 * node + 1, subset[~is_above]),
                    (2 * node + 2, subset[is_above]),
                ]
        return cls(
            feature, threshold, low, high, remaining_depth, rows_per_tree, resolution
        )

    def path_lengths(self, samples: np.ndarray) -> np.ndarray:
        """Return the expected number of splits to isolate each sample, averaged over all trees."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(samples), len(tree)), np.int64)
        path_length = np.zeros(node.shape)
        survival_prob = np.ones(node.shape)
        points = samples[:, None].astype(np.float32)
        while (is_internal := (feature := self.feature[tree, node]) >= 0).any():
            low = self.low[tree, node]
            high = self.high[tree, node]
            distance = (
                np.abs(points - np.clip(points, low, high)).sum(axis=2) * is_internal
            )
            path_length += survival_prob * is_internal
            survival_prob *= 1 - distance / (
                distance + (high - low).sum(axis=2) + self.resolution
            )
            values = np.take_along_axis(samples, feature, axis=1)
            node = np.where(
                is_internal, 2 * node + 1 + (values > self.cut[tree, node]), node
            )
        return (path_length + survival_prob * self.remainder[tree, node]).mean(axis=1)

    def score(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 for typical samples, near 1 for outliers."""
        return 2 ** (
            -self.path_lengths(samples) / _average_path_length(self.rows_per_tree)
        )
