"""Gradient-boosted trees for two classes, fitted on a bounded sample and applied inside tasks.

All nodes of one level share a split, so a row's leaf is read off its answers
to the tree's few questions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Trees:
    """``feature`` and ``threshold`` by tree and level, ``leaf`` values by tree, and the start value."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class for every row."""
        total = np.full(len(x), self.start)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            place = np.zeros(len(x), np.int64)
            for f, t in zip(feature, threshold, strict=True):
                place = 2 * place + (x[:, f] > t)
            total += leaf[place]
        return total


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray | None = None,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 32,
    ridge: float = 1.0,
) -> Trees:
    """Trees that separate ``y`` (0 or 1), split at quantiles of the features."""
    weight = np.ones(len(y)) if weight is None else weight
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in x.T]
    codes = [np.searchsorted(edge, column) for edge, column in zip(edges, x.T, strict=True)]
    share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score = np.full(len(y), start)
    model = Trees(np.zeros((trees, depth), np.int64), np.zeros((trees, depth)), np.zeros((trees, 2**depth)), start)
    for tree in range(trees):
        p = sigmoid(score)
        slope, curve = weight * (y - p), weight * p * (1 - p)
        place = np.zeros(len(y), np.int64)
        for level in range(depth):
            best = (-1.0, 0, 0)
            for f, code in enumerate(codes):
                size = len(edges[f]) + 1
                left = [
                    np.bincount(place * size + code, v, 2**level * size).reshape(-1, size).cumsum(1) for v in (slope, curve)
                ]
                right = [v[:, -1:] - v for v in left]
                gain = sum(g**2 / (h + ridge) for g, h in (left, right)).sum(0)[:-1]
                if len(gain) and gain.max() > best[0]:
                    best = (float(gain.max()), f, int(gain.argmax()))
            _, f, cut = best
            model.feature[tree, level] = f
            model.threshold[tree, level] = edges[f][cut]
            place = 2 * place + (codes[f] > cut)
        sums = [np.bincount(place, v, 2**depth) for v in (slope, curve)]
        model.leaf[tree] = rate * sums[0] / (sums[1] + ridge)
        score += model.leaf[tree][place]
    return model
