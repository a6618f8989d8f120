"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 16


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of one depth; a row goes right where ``x[feature] > bound``."""

    features: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Logarithm of the odds of class 1."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        depth = int(np.log2(self.leaves.shape[1]))
        for feature, bound, leaf in zip(self.features, self.bounds, self.leaves, strict=True):
            node = np.zeros(len(x), int)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > bound[node])
            total += leaf[node - len(feature)]
        return total


def boost(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.4, smooth: float = 1.0) -> BoostedTrees:
    """Fit trees one after another to the gradient of the logistic loss."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)], axis=1)
    start = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
    margin, inner = np.full(len(y), start), 2**depth - 1
    features, bounds, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = y - chance, chance * (1 - chance)
        feature, bound, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), int)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, own in enumerate(edges):
                place = (node - first) * (BINS + 1) + binned[:, f]
                left, weight = (np.bincount(place, v, width * (BINS + 1)).reshape(width, -1).cumsum(1) for v in (slope, curve))
                all_, all_weight = left[:, -1:], weight[:, -1:]
                gain = left**2 / (weight + smooth) + (all_ - left) ** 2 / (all_weight - weight + smooth) - all_**2 / (all_weight + smooth)
                gain = gain[:, : len(own)]
                if gain.shape[1]:
                    top = gain.argmax(1)
                    better = gain[np.arange(width), top] > best
                    best = np.where(better, gain[np.arange(width), top], best)
                    feature[first : first + width][better] = f
                    bound[first : first + width][better] = own[top][better]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > bound[node])
        leaf = node - inner
        step = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smooth)
        margin += step[leaf]
        features.append(feature)
        bounds.append(bound)
        leaves.append(step)
    return BoostedTrees(np.array(features), np.array(bounds), np.array(leaves), start)
