"""Small gradient-boosted trees and isotonic calibration in NumPy.

Models are fitted on bounded samples and applied to batches inside Spark
tasks; a fitted model is a few kilobytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
DEPTH = 3
FOLDS = 3


@dataclass
class Trees:
    """Complete binary trees of one depth: node i of a tree leads to nodes 2i+1 and 2i+2."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        at = np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (rows[at, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, rounds: int = 60, rate: float = 0.2, least: float = 5.0) -> Trees:
    """Boost ``rounds`` trees on the logistic loss; ``least`` dampens leaves that few rows support.

    A row of weight n counts as n equal rows.
    """
    weights = np.ones(len(rows)) if weights is None else weights
    share = np.clip(np.average(labels, weights=weights) if len(labels) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    count = rows.shape[1]
    limits = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if len(rows) else np.zeros(1) for f in range(count)]
    binned = np.stack([np.searchsorted(limits[f], rows[:, f], side="left") for f in range(count)], axis=1)
    inner = 2**DEPTH - 1
    trees = Trees(start, np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1)))
    margin = np.full(len(rows), start)
    for k in range(rounds):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = weights * (labels - chance), weights * chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, 2**depth
            best = np.full(width, 1e-9)
            for f in range(count):
                cell = (node - first) * BINS + binned[:, f]
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(cell, bend, width * BINS).reshape(width, BINS).cumsum(axis=1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + least) + rest_g**2 / (rest_h + least) - g[:, -1:] ** 2 / (h[:, -1:] + least)
                gain = gain[:, : len(limits[f])]
                place = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(width), place] > best)
                best[better] = gain[better, place[better]]
                trees.features[k, first + better] = f
                trees.limits[k, first + better] = limits[f][place[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), trees.features[k, node]] > trees.limits[k, node])
        g, h = np.bincount(node - inner, slope, inner + 1), np.bincount(node - inner, bend, inner + 1)
        trees.leaves[k] = rate * g / (h + least)
        margin += trees.leaves[k][node - inner]
    return trees


@dataclass
class Calibration:
    """A rising curve from margins to the share of rows with label 1."""

    margins: np.ndarray
    shares: np.ndarray

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, level: bool = False) -> Calibration:
    """Pool adjacent violators; between the centres of two pools the curve is a straight line.

    With ``level`` it stays level over all margins of a pool, which suits
    labels that hardly overlap: their pools are wide.
    """
    weights = np.ones(len(margins)) if weights is None else weights
    order = np.lexsort((-labels, margins)) if level else np.argsort(margins, kind="stable")
    pools: list[list[float]] = []
    for margin, label, weight in zip(margins[order].tolist(), labels[order].tolist(), weights[order].tolist(), strict=True):
        pools.append([label * weight, weight, margin * weight, margin, margin])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [*(a + b for a, b in zip(pools[-1][:3], last[:3], strict=True)), pools[-1][3], last[4]]
    if not pools:
        return Calibration(np.zeros(1), np.full(1, 0.5))
    ones, sizes, sums, lowest, highest = np.array(pools).T
    # Half a row of either label keeps the ends off 0 and 1.
    shares = (ones + 0.5 * np.average(labels, weights=weights)) / (sizes + 0.5)
    if level:
        return Calibration(np.stack([lowest, highest], axis=1).ravel(), np.repeat(shares, 2))
    return Calibration(sums / sizes, shares)


@dataclass
class CalibratedTrees:
    trees: Trees
    calibration: Calibration

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        return self.calibration.scores(self.trees.margins(rows))


def fit_calibrated(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, level: bool = False, **options) -> CalibratedTrees:
    """Trees over all rows, calibrated on margins that each fold gets from trees fitted without it."""
    weights = np.ones(len(rows)) if weights is None else weights
    fold = np.arange(len(rows)) % FOLDS
    margins = np.zeros(len(rows))
    for k in range(FOLDS):
        rest = fold != k
        margins[fold == k] = fit_trees(rows[rest], labels[rest], weights[rest], **options).margins(rows[fold == k])
    return CalibratedTrees(fit_trees(rows, labels, weights, **options), fit_isotonic(margins, labels, weights, level))
