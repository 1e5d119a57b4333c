"""Gradient-boosted trees of one depth, kept as flat numpy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Node k of a tree has children 2k + 1 and 2k + 2; a value above the threshold goes to the second."""

    features: np.ndarray  # (trees, inner nodes)
    thresholds: np.ndarray
    leaves: np.ndarray  # (trees, leaves)
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def _best_split(bins, grad, hess, monotone, low, high, n_bins, ridge):
    """Feature, bin and the two values of the split with the largest gain that keeps the order asked for."""
    best = (1e-6, 0, n_bins, None)
    value = lambda g, h: np.clip(-g / (h + ridge), low, high)
    score = lambda v, g, h: -(g * v + 0.5 * (h + ridge) * v * v)
    total_g, total_h = grad.sum(), hess.sum()
    whole = score(value(total_g, total_h), total_g, total_h)
    for f, sign in enumerate(monotone):
        g = np.cumsum(np.bincount(bins[:, f], grad, n_bins))[:-1]
        h = np.cumsum(np.bincount(bins[:, f], hess, n_bins))[:-1]
        left, right = value(g, h), value(total_g - g, total_h - h)
        gain = score(left, g, h) + score(right, total_g - g, total_h - h) - whole
        gain[(sign * (right - left) < 0) | (h < 1) | (total_h - h < 1)] = -np.inf
        k = int(gain.argmax())
        if gain[k] > best[0]:
            best = (gain[k], f, k, (left[k], right[k]))
    return best[1:]


def fit_trees(
    x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2,
    n_bins: int = 64, ridge: float = 1.0,
) -> Trees:
    """Boost ``trees`` trees on the logistic loss of labels ``y`` (0 or 1).

    ``monotone[f]`` is 1 if the probability may only rise with feature f, -1 if it may only
    fall, else 0: a split must order its values so, and both sides keep to their half.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], axis=1)
    rate_good = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate_good / (1 - rate_good)))
    total, inner = np.full(len(y), base), 2**depth - 1
    shape = [np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))]
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        values, limits = {0: 0.0}, {0: (-np.inf, np.inf)}
        for k in range(inner):
            own, (low, high) = np.flatnonzero(node == k), limits[k]
            feature, at, split = _best_split(bins[own], grad[own], hess[own], monotone, low, high, n_bins, ridge)
            left, right = 2 * k + 1, 2 * k + 2
            values[left] = values[right] = values[k]
            limits[left] = limits[right] = (low, high)
            if split is None or at >= len(edges[feature]):
                node[own] = left
                continue
            shape[0][t, k], shape[1][t, k] = feature, edges[feature][at]
            node[own] = np.where(bins[own, feature] > at, right, left)
            values[left], values[right] = split
            if monotone[feature]:
                middle = sum(split) / 2
                halves = ((low, middle), (middle, high))
                limits[left], limits[right] = halves if monotone[feature] > 0 else halves[::-1]
        shape[2][t] = [rate * values[inner + i] for i in range(inner + 1)]
        total += shape[2][t][node - inner]
    return Trees(*shape, base)
