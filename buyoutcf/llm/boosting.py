"""Gradient-boosted trees and isotonic calibration for a few dense features."""

from __future__ import annotations

import numpy as np


class Trees:
    """Boosted trees for log odds, each a full binary tree over binned features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.15, bins: int = 32, ridge: float = 2.0):
        self.depth, self.rate = depth, rate
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.splits: list[tuple[np.ndarray, np.ndarray]] = []
        self.leaves: list[np.ndarray] = []
        binned = self._bin(x)
        odds = np.full(len(y), self.base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-odds))
            feature, cut, leaf, at = self._grow(binned, p - y, p * (1 - p), bins, ridge)
            self.splits.append((feature, cut))
            self.leaves.append(leaf)
            odds += rate * leaf[at]

    def _bin(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="left") for e, column in zip(self.edges, x.T, strict=True)], axis=1)

    def _grow(self, binned, slope, curve, bins, ridge):
        """Level by level, each node takes the feature and bin that reduce the loss most."""
        inner = 2**self.depth - 1
        feature, cut, at = np.zeros(inner, int), np.full(inner, bins), np.zeros(len(binned), int)
        for level in range(self.depth):
            nodes, first = 2**level, 2**level - 1
            best = np.full(nodes, 1e-9)
            for f in range(binned.shape[1]):
                cell = (at - first) * bins + binned[:, f]
                g = np.bincount(cell, slope, nodes * bins).reshape(nodes, bins).cumsum(1)
                h = np.bincount(cell, curve, nodes * bins).reshape(nodes, bins).cumsum(1)
                total, weight = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (total - g) ** 2 / (weight - h + ridge) - total**2 / (weight + ridge)
                top = gain.argmax(1)
                better = gain[np.arange(nodes), top] > best
                best = np.where(better, gain[np.arange(nodes), top], best)
                feature[first : first + nodes][better], cut[first : first + nodes][better] = f, top[better]
            at = 2 * at + 1 + (binned[np.arange(len(at)), feature[at]] > cut[at])
        at -= inner
        g, h = np.bincount(at, slope, inner + 1), np.bincount(at, curve, inner + 1)
        return feature, cut, -g / (h + ridge), at

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of label 1."""
        binned, total = self._bin(x), np.full(len(x), self.base)
        for (feature, cut), leaf in zip(self.splits, self.leaves, strict=True):
            at = np.zeros(len(x), int)
            for _ in range(self.depth):
                at = 2 * at + 1 + (binned[np.arange(len(at)), feature[at]] > cut[at])
            total += self.rate * leaf[at - len(feature)]
        return total


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising step function closest to y, by pooling neighbours that fall."""
    pools: list[list[float]] = []  # sum of y, rows, sum of x
    for value, label in sorted(zip(x.tolist(), y.tolist(), strict=True)):
        pools.append([label, 1, value])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.array([p[2] / p[1] for p in pools]), np.array([p[0] / p[1] for p in pools])
