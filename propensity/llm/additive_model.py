"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are the sum of an intercept, one table lookup per feature and one per selected feature
pair. Each table is a sum of shallow trees, boosted cyclically on one feature or pair at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``tables`` maps one or two feature indices to per-bin log-odds contributions."""

    cuts: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(cuts, values)
            for cuts, values in zip(self.cuts, features.T, strict=True)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


@dataclass(frozen=True)
class CyclicBoosting:
    """Trains an ``AdditiveModel``. ``shrinkage`` is the L2 (ridge) penalty on leaf values."""

    bins: int = 64
    cycles: int = 60
    pairs: int = 6
    pair_cycles: int = 40
    learning_rate: float = 0.1
    shrinkage: float = 2.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit on a feature matrix and labels in [0, 1]. With no rows, the model always predicts 0.5."""
        intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        model = AdditiveModel(
            [self._cuts(values) for values in features.T], intercept, {}
        )
        bins = model.bins(features)
        log_odds = np.full(len(labels), intercept)

        def build_grid(term: Term) -> tuple[np.ndarray, tuple[int, ...]]:
            shape = tuple(len(model.cuts[feature]) + 1 for feature in term)
            return (
                np.ravel_multi_index([bins[feature] for feature in term], shape),
                shape,
            )

        def build_histograms(
            cell_ids: np.ndarray, shape: tuple[int, ...]
        ) -> list[np.ndarray]:
            probs = sigmoid(log_odds)
            derivatives = labels - probs, probs * (1 - probs)
            return [
                np.bincount(cell_ids, weights, np.prod(shape)).reshape(shape)
                for weights in derivatives
            ]

        def boost(terms: Iterable[Term], cycles: int) -> None:
            grids = {term: build_grid(term) for term in terms}
            for _ in range(cycles):
                for term, (cell_ids, shape) in grids.items():
                    fit_tree = (
                        self._interval_tree if len(term) == 1 else self._quadrant_tree
                    )
                    step = self.learning_rate * fit_tree(
                        *build_histograms(cell_ids, shape)
                    )
                    model.tables[term] = model.tables.get(term, 0) + step
                    log_odds[:] += step.ravel()[cell_ids]

        feature_indices = range(features.shape[1])
        boost(combinations(feature_indices, 1), self.cycles)
        pairs = combinations(feature_indices, 2)
        gains = {
            pair: self._quadrant_gains(*build_histograms(*build_grid(pair))).max()
            for pair in pairs
        }
        boost(
            sorted(gains, key=gains.get, reverse=True)[: self.pairs], self.pair_cycles
        )
        return model

    def _cuts(self, values: np.ndarray) -> np.ndarray:
        """Compute bin edges, half equal-frequency and half equal-width so that tails are also split."""
        distinct = np.unique(values)
        if len(distinct) > self.bins:
            steps = np.linspace(0, 1, self.bins // 2, endpoint=False)[1:]
            candidates = np.concatenate(
                [np.quantile(values, steps), distinct[0] + steps * np.ptp(distinct)]
            )
            upper_indices = np.unique(
                np.searchsorted(distinct[:-1], candidates, side="right")
            )
            return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2
        return (distinct[:-1] + distinct[1:]) / 2

    def _gain(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + self.shrinkage)

    def _interval_tree(
        self, gradient: np.ndarray, hessian: np.ndarray, depth: int = 2
    ) -> np.ndarray:
        """Fit a greedy tree of the given depth on one feature and return the Newton step for each bin."""
        if depth == 0 or len(gradient) == 1:
            return np.full(
                len(gradient), gradient.sum() / (hessian.sum() + self.shrinkage)
            )
        left = gradient.cumsum()[:-1], hessian.cumsum()[:-1]
        right = gradient.sum() - left[0], hessian.sum() - left[1]
        split = 1 + np.argmax(self._gain(*left) + self._gain(*right))
        sides = slice(split), slice(split, None)
        return np.hstack(
            [
                self._interval_tree(gradient[side], hessian[side], depth - 1)
                for side in sides
            ]
        )

    def _quadrant_gains(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return the gain for every pair of split points, one on each of the two features."""
        return self._gain(_quadrant_sums(gradient), _quadrant_sums(hessian)).sum(0)

    def _quadrant_tree(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Fit the best four-quadrant tree on a feature pair and return the Newton step for each cell."""
        row, column = np.unravel_index(
            self._quadrant_gains(gradient, hessian).argmax(), gradient.shape
        )
        step = np.zeros(gradient.shape)
        for rows in slice(row + 1), slice(row + 1, None):
            for columns in slice(column + 1), slice(column + 1, None):
                leaf = rows, columns
                step[leaf] = gradient[leaf].sum() / (
                    hessian[leaf].sum() + self.shrinkage
                )
        return step


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    cumsum = histogram.cumsum(0).cumsum(1)
    rows, columns = cumsum[:, -1:], cumsum[-1:, :]
    return np.stack(
        [
            cumsum,
            rows - cumsum,
            columns - cumsum,
            cumsum[-1, -1] - rows - columns + cumsum,
        ]
    )
