"""Gradient-boosted decision trees for yes-or-no labels."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TREES = 60
DEPTH = 4
_BINS = 24
_RATE = 0.25
_LEAST_WEIGHT = 1.0
#: Part of the features that a tree may split on.
_SHARE = 0.6


class Trees(NamedTuple):
    """Complete binary trees: a row goes right where its feature is over the limit."""

    features: np.ndarray  #: per tree and inner node
    limits: np.ndarray
    leaves: np.ndarray
    prior: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.prior), np.arange(len(rows))
        inner = self.features.shape[1]
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            at = np.zeros(len(rows), np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (rows[every, features[at]] > limits[at])
            total += leaves[at - inner]
        return total


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Trees for the logistic loss; a split is the best over the quantiles of a tree's features."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, _BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], 1)
    width, inner = _BINS + 1, 2**depth - 1
    tried = max(1, round(_SHARE * rows.shape[1]))
    rng = np.random.default_rng(0)
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    prior = float(np.log(mean / (1 - mean)))
    odds, grown = np.full(len(rows), prior), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, chance * (1 - chance)
        at = np.zeros(len(rows), np.int64)
        features, limits = np.zeros(inner, np.int64), np.full(inner, np.inf)
        own_features = rng.choice(rows.shape[1], tried, replace=False)
        flat = binned[:, own_features] + np.arange(tried) * width
        for node in range(inner):
            own = np.flatnonzero(at == node)
            if len(own):
                cells = flat[own].reshape(-1)
                sums = [np.bincount(cells, np.repeat(v[own], tried), tried * width).reshape(-1, width)
                        for v in (slope, bend)]
                (g, h), (left_g, left_h) = ((s[0].sum() for s in sums), (np.cumsum(s, 1)[:, :-1] for s in sums))
                gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g**2 / (h + 1)
                gain[np.minimum(left_h, h - left_h) < _LEAST_WEIGHT] = 0
                feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
                best = own_features[feature]
                if gain[feature, cut] > 1e-6 and cut < len(cuts[best]):
                    features[node], limits[node] = best, cuts[best][cut]
            at[own] = 2 * node + 1 + (rows[own, features[node]] > limits[node])
        leaf = at - inner
        sums = [np.bincount(leaf, v, inner + 1) for v in (slope, bend)]
        leaves = _RATE * sums[0] / (sums[1] + 1)
        odds += leaves[leaf]
        grown.append((features, limits, leaves))
    return Trees(*map(np.stack, zip(*grown)), prior)
