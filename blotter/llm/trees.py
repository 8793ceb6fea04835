"""Gradient-boosted trees on small labelled samples, scored as flat node arrays.

Training happens once on a bounded sample; scoring runs inside every task. The fitted trees are
therefore kept as plain numpy arrays with one entry per node, and a batch walks all its rows
down one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees: a row goes right where its feature exceeds the threshold; leaves point
    to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows = np.arange(len(x))
        total = np.full(len(x), self.bias)
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] > self.threshold[node],
                                self.right[node], self.left[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, monotone: dict[int, int] | None = None, trees: int = 60,
        depth: int = 3, rate: float = 0.2, least: int = 5, penalty: float = 1.0) -> Trees:
    """Boost ``trees`` regression trees on the logistic loss.

    ``monotone`` gives 1 or -1 for features along which the score may only rise or only fall: a
    split must keep that order between its sides, and the middle between them bounds everything
    below. Without rows, or with one label only, the result is a constant.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    nodes: dict[str, list] = {k: [] for k in ("feature", "threshold", "left", "right", "value")}
    roots: list[int] = []
    if len(y) and 0 < y.sum() < len(y):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
        signs = np.array([(monotone or {}).get(f, 0) for f in range(x.shape[1])])
        score = np.full(len(y), bias)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            roots.append(_grow(nodes, binned, cuts, signs, p - y, p * (1 - p), np.arange(len(y)), depth,
                               (-np.inf, np.inf), (rate, least, penalty), score))
    return Trees(np.array(nodes["feature"], dtype=np.int64), np.array(nodes["threshold"], dtype=float),
                 np.array(nodes["left"], dtype=np.int64), np.array(nodes["right"], dtype=np.int64),
                 np.array(nodes["value"], dtype=float), np.array(roots, dtype=np.int64), depth, bias)


def _grow(nodes: dict[str, list], binned: np.ndarray, cuts: list[np.ndarray], signs: np.ndarray,
          slope: np.ndarray, curve: np.ndarray, rows: np.ndarray, depth: int,
          bounds: tuple[float, float], options: tuple[float, int, float], score: np.ndarray) -> int:
    """Add the subtree for ``rows``, move their scores by its leaves, and return its node."""
    rate, least, penalty = options
    at = len(nodes["value"])
    value = float(np.clip(-slope[rows].sum() / (curve[rows].sum() + penalty), *bounds))
    for key, start in (("feature", 0), ("threshold", np.inf), ("left", at), ("right", at), ("value", rate * value)):
        nodes[key].append(start)
    best = _best_split(binned, cuts, signs, slope, curve, rows, bounds, least, penalty) if depth else None
    if best is None:
        score[rows] += rate * value
        return at
    f, cut, low, high = best
    middle = (low + high) / 2
    below, above = bounds, bounds
    if signs[f] > 0:
        below, above = (bounds[0], middle), (middle, bounds[1])
    elif signs[f] < 0:
        below, above = (middle, bounds[1]), (bounds[0], middle)
    right = binned[rows, f] > cut
    nodes["feature"][at], nodes["threshold"][at] = f, cuts[f][cut]
    for side, chosen, limit in (("left", rows[~right], below), ("right", rows[right], above)):
        nodes[side][at] = _grow(nodes, binned, cuts, signs, slope, curve, chosen, depth - 1, limit, options, score)
    return at


def _best_split(binned: np.ndarray, cuts: list[np.ndarray], signs: np.ndarray, slope: np.ndarray,
                curve: np.ndarray, rows: np.ndarray, bounds: tuple[float, float], least: int,
                penalty: float) -> tuple[int, int, float, float] | None:
    """Feature, cut and both sides' values of the split that lowers the loss most, if any does."""
    g, h = slope[rows].sum(), curve[rows].sum()
    best, gain = None, g * g / (h + penalty) + 1e-6
    for f, edges in enumerate(cuts):
        if not len(edges):
            continue
        own = binned[rows, f]
        gl = np.cumsum(np.bincount(own, slope[rows], len(edges) + 1))[:-1]
        hl = np.cumsum(np.bincount(own, curve[rows], len(edges) + 1))[:-1]
        nl = np.cumsum(np.bincount(own, minlength=len(edges) + 1))[:-1]
        low = np.clip(-gl / (hl + penalty), *bounds)
        high = np.clip(-(g - gl) / (h - hl + penalty), *bounds)
        # The loss removed by a leaf of value v is -(2 g v + (h + penalty) v^2).
        won = -(2 * gl * low + (hl + penalty) * low**2) - (2 * (g - gl) * high + (h - hl + penalty) * high**2)
        allowed = (nl >= least) & (len(rows) - nl >= least) & ((high - low) * signs[f] >= 0)
        won = np.where(allowed, won, -np.inf)
        at = int(np.argmax(won))
        if won[at] > gain:
            best, gain = (f, at, float(low[at]), float(high[at])), float(won[at])
    return best
