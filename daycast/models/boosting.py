"""Gradient-boosted regression trees of one series, as arrays.

The trees correct the squared error left by those before them, from the mean on.  Every tree has
all its levels; where a split would not help, all rows go to its first side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Rows that are scored at a time.
SCORED = 2000


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` of each tree's splits, level by level, and ``value`` of its leaves.

    A row goes on to the first side where its feature is at most the threshold.  ``gain`` is the squared
    error that the splits on each feature took away.
    """

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """One value for each row of features."""
        return np.concatenate([self._scored(x[at : at + SCORED]) for at in range(0, len(x), SCORED)] or [np.zeros(0)])

    def _scored(self, x: np.ndarray) -> np.ndarray:
        tree, row = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(tree)), np.int64)
        while node.size and node[0, 0] < self.feature.shape[1]:
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return self.start + self.value[tree, node - self.feature.shape[1]].sum(axis=1)


def _cuts(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Thresholds halfway between neighbouring values, at even ranks if there are too many values."""
    values = np.unique(column)
    if len(values) > max_bins:
        ranks = np.arange(1, max_bins) * len(column) // max_bins
        below = np.unique(np.searchsorted(values, np.sort(column)[ranks - 1]))
        below = below[below < len(values) - 1]
    else:
        below = np.arange(len(values) - 1)
    return (values[below] + values[below + 1]) / 2


def fit(x: np.ndarray, y: np.ndarray, n_trees: int, learning_rate: float, max_depth: int, max_bins: int) -> Trees:
    """Trees for rows of features ``x`` and their values ``y``.  Nothing is drawn at random."""
    n, width = x.shape
    cuts = [_cuts(column, max_bins) for column in x.T]
    sizes = np.array([len(c) + 1 for c in cuts])
    begins, cells = np.cumsum(sizes) - sizes, int(sizes.sum())
    # Each row's cell for each feature, in one row of cells per node.
    place = np.stack([begin + np.searchsorted(c, column) for begin, c, column in zip(begins, cuts, x.T)])
    owner = np.repeat(np.arange(width), sizes)
    limits = np.concatenate([np.append(c, np.inf) for c in cuts])
    ones = np.bincount(place.ravel(), minlength=cells)[None]

    inner = 2**max_depth - 1
    feature, threshold = np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf)
    value, gain = np.zeros((n_trees, inner + 1)), np.zeros(width)
    start = float(y.mean())
    left = y - start
    for tree in range(n_trees):
        node = np.zeros(n, np.int64)
        for level in range(max_depth):
            nodes = 2**level
            size = np.bincount(node, minlength=nodes)
            mean = np.bincount(node, left, nodes) / np.maximum(size, 1)
            at = (place + node * cells).ravel()
            counts = np.bincount(at, minlength=nodes * cells).reshape(nodes, cells) if level else ones
            # How far the rows up to each cell lie from their node's mean; whole features add nothing.
            away = np.bincount(at, np.tile(left - mean[node], width), nodes * cells).reshape(nodes, cells).cumsum(axis=1)
            before = counts.cumsum(axis=1) - size[:, None] * owner
            away *= away
            away /= np.maximum(before * (size[:, None] - before), 0.5)
            best = away.argmax(axis=1)
            found = away[np.arange(nodes), best] * size
            useful = found > 1e-12 * float(left @ left)
            first = nodes - 1
            feature[tree, first : first + nodes] = np.where(useful, owner[best], 0)
            threshold[tree, first : first + nodes] = np.where(useful, limits[best], np.inf)
            np.add.at(gain, owner[best[useful]], found[useful])
            side = place[owner[best][node], np.arange(n)] > best[node]
            node = 2 * node + (side & useful[node])
        members = np.bincount(node, minlength=inner + 1)
        value[tree] = learning_rate * np.bincount(node, left, inner + 1) / np.maximum(members, 1)
        left = left - value[tree][node]
    return Trees(start, feature, threshold, value, gain)
