"""Isolation forest anomaly detection: points isolated by fewer random splits are more anomalous.

See Liu, Ting and Zhou, "Isolation forest" (ICDM 2008). This variant is trained on inliers only, so a large
cluster of anomalies is not mistaken for normal data. A new point may therefore fall outside a node's range. Its
path length is discounted by the probability that the split would have isolated it had it been in the sample.
"""

import math

import numpy as np

NUM_TREES = 100
SAMPLES_PER_TREE = 256


class IsolationForest:
    """An isolation forest fitted to ``points``, which must have at least two rows.

    Split thresholds may fall up to ``margin`` outside a node's range. Differences that are small relative to
    the margin therefore rarely isolate a point, even on a feature that is otherwise constant.
    """

    def __init__(
        self,
        points: np.ndarray,
        margin: float,
        num_trees: int = NUM_TREES,
        max_samples: int = SAMPLES_PER_TREE,
        seed: int = 0,
    ) -> None:
        rng = np.random.default_rng(seed)
        self._sample = min(max_samples, len(points))
        self._trees = [
            _Tree(rng.choice(points, self._sample, replace=False), margin, rng)
            for _ in range(num_trees)
        ]

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score per row: about 0.5 or less for inliers, approaching 1 for clear anomalies."""
        mean_length = sum(tree.path_lengths(points) for tree in self._trees) / len(
            self._trees
        )
        return 2 ** (-mean_length / _mean_path_length(self._sample))


class _Tree:
    """An array-backed isolation tree. The children of node i are 2i + 1 and 2i + 2."""

    def __init__(
        self, sample: np.ndarray, margin: float, rng: np.random.Generator
    ) -> None:
        self._depth = math.ceil(math.log2(len(sample)))
        num_nodes = 2 ** (self._depth + 1) - 1
        self._feature = np.zeros(num_nodes, np.int16)
        self._is_inner = np.zeros(num_nodes, bool)
        self._low, self._split, self._length_left = np.zeros((3, num_nodes))
        self._high = np.ones(num_nodes)
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) < 2 or 2 * node + 1 >= num_nodes:
                self._length_left[node] = _mean_path_length(len(points))
                continue
            self._is_inner[node], self._feature[node] = True, rng.integers(
                points.shape[1]
            )
            values = points[:, self._feature[node]]
            self._low[node], self._high[node] = (
                values.min() - margin,
                values.max() + margin,
            )
            self._split[node] = rng.uniform(self._low[node], self._high[node])
            right_mask = values >= self._split[node]
            stack += [
                (2 * node + 1, points[~right_mask]),
                (2 * node + 2, points[right_mask]),
            ]

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        lengths = np.zeros(len(points))
        survival_prob = np.ones(len(points))
        for _ in range(self._depth):
            is_inner = self._is_inner[nodes]
            values = points[rows, self._feature[nodes]]
            low, high = self._low[nodes], self._high[nodes]
            lengths += survival_prob * is_inner
            in_range_prob = (high - low) / (
                np.maximum(high, values) - np.minimum(low, values)
            )
            survival_prob *= np.where(is_inner, in_range_prob, 1)
            nodes = np.where(
                is_inner, 2 * nodes + 1 + (values >= self._split[nodes]), nodes
            )
        return lengths + survival_prob * self._length_left[nodes]


def _mean_path_length(num_points: int) -> float:
    """Return the expected number of splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / k for k in range(2, num_points + 1))
