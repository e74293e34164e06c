"""Isolation forest (Liu, Ting and Zhou, 2008), which detects anomalies as points isolated by few random splits."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np


def expected_depth(size: int) -> float:
    """Return the average number of random splits needed to isolate one of ``size`` points."""
    return (
        2 * sum(1 / i for i in range(1, size)) - 2 * (size - 1) / size
        if size > 1
        else 0.0
    )


@dataclass
class IsolationForest:
    """Isolation forest stored as one tree per row in binary heap layout: node ``n`` has children ``2n`` and ``2n + 1``.

    Unsplit nodes have an infinite threshold in ``cuts``, so their points follow left children to the last level, where
    ``lengths`` stores the path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    lengths: np.ndarray
    sample_size: int

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        feature_weights: np.ndarray,
        n_trees: int,
        sample_size: int,
        seed: int = 0,
    ) -> Self:
        """Fit a forest, sampling split features by their positive ``feature_weights`` and thresholds uniformly."""
        rng = np.random.default_rng(seed)
        n_samples = min(sample_size, len(points))
        height = math.ceil(math.log2(max(n_samples, 2)))
        shape = (n_trees, 1 << height)
        forest = cls(
            np.zeros(shape, dtype=np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            n_samples,
        )
        for tree in range(n_trees if n_samples else 0):
            stack = [(1, 0, points[rng.choice(len(points), n_samples, replace=False)])]
            while stack:
                node, depth, samples = stack.pop()
                low = samples.min(axis=0)
                high = samples.max(axis=0)
                splittable_features = np.flatnonzero(low < high)
                if depth == height or not len(splittable_features):
                    forest.lengths[tree, (node << height - depth) - shape[1]] = (
                        depth + expected_depth(len(samples))
                    )
                    continue
                cum_weights = feature_weights[splittable_features].cumsum()
                feature = splittable_features[
                    cum_weights.searchsorted(rng.random() * cum_weights[-1])
                ]
                threshold = min(
                    rng.uniform(low[feature], high[feature]),
                    np.nextafter(high[feature], -np.inf),
                )
                forest.features[tree, node], forest.cuts[tree, node] = (
                    feature,
                    threshold,
                )
                right_mask = samples[:, feature] > threshold
                stack += [
                    (2 * node, depth + 1, samples[~right_mask]),
                    (2 * node + 1, depth + 1, samples[right_mask]),
                ]
        return forest

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]; up to about 0.5 is normal. All are 0.5 if fit on fewer than two points."""
        if self.sample_size < 2:
            return np.full(len(points), 0.5)
        n_leaves = self.lengths.shape[1]
        row_idx = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.lengths
        ):
            node = np.ones(len(points), dtype=np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (points[row_idx, features[node]] > thresholds[node])
            total_length += path_lengths[node - n_leaves]
        return 2 ** (
            -total_length / len(self.lengths) / expected_depth(self.sample_size)
        )
