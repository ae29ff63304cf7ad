"""Random forests (Breiman, 2001) whose leaves predict response rates."""

from __future__ import annotations

import dataclasses
import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from propensity.models.binned import (
    DEFAULT_BINS,
    DRAW_RANGE,
    MAX_BINS,
    BinnedSample,
    Block,
    row_draws,
)
from propensity.models.growth import RowStatistics, TreeLearner, grow_trees
from propensity.models.learners import Scorer
from propensity.models.samples import ClassCounts, ClassWeights, HeldSample
from propensity.models.trees import TreeScorer

_FEATURE_RULES = {"sqrt": math.sqrt, "log2": math.log2, "all": int}

# Poisson bootstrap: sampling N of N rows with replacement gives each row a Poisson(1) count, which a
# task can draw independently of other rows. The lookup table maps a uniform draw to that count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(DRAW_RANGE) + 0.5) / DRAW_RANGE
).astype(np.uint8)
# Three counts are bit-packed into one integer. Each field can count ten copies of every row in a block.
_COUNT_BITS = 21


@dataclass(frozen=True)
class RandomForest(TreeLearner):
    """Random forest that averages the leaf response rates of bootstrapped trees.

    ``class_weight`` is 'auto' (equal total weight per class), 'none' or a (negative, positive) pair
    of weights. ``max_features`` sets the number of candidate features per split: 'sqrt', 'log2',
    'all', a count or a fraction. ``min_leaf`` is the minimum number of distinct rows per leaf in the
    tree's bootstrap sample, regardless of how often each was drawn.
    """

    FAMILY = "forest"
    REPORTED = {
        "depth": "int",
        "trees": "int",
        "class_weight": "string",
        "max_features": "string",
        "criterion": "string",
        "min_leaf": "int",
    }

    depth: int = 5
    trees: int = 50
    class_weight: str | tuple[float, float] = "auto"
    max_features: str | int | float = "sqrt"
    criterion: str = "entropy"
    min_leaf: int = 20
    seed: int = 1
    max_bins: int = DEFAULT_BINS

    def __post_init__(self) -> None:
        weights = self.class_weight
        max_features = self.max_features
        is_pair = isinstance(weights, tuple) and len(weights) == 2 and min(weights) > 0
        is_count = isinstance(max_features, int) and max_features >= 1
        is_fraction = isinstance(max_features, float) and 0 < max_features <= 1
        self._require(
            depth=self.depth >= 1,
            trees=self.trees >= 1,
            class_weight=weights in ("auto", "none") or is_pair,
            max_features=max_features in _FEATURE_RULES or is_count or is_fraction,
            criterion=self.criterion in ("gini", "entropy"),
            min_leaf=self.min_leaf >= 1,
            seed=self.seed >= 0,
            max_bins=2 <= self.max_bins <= MAX_BINS,
        )

    @classmethod
    def fit_on_same_bins(
        cls, learners: Sequence[Self], sample: HeldSample, bins: int
    ) -> list[Scorer]:
        """Fit all forests together, growing each shared tree only once.

        A tree's randomness depends only on the seed and its index, so a forest with fewer or shallower
        trees reuses those of a larger one.
        """
        max_depths: dict[tuple[RandomForest, int], int] = {}
        for learner in learners:
            for key in learner._tree_identities():
                max_depths[key] = max(learner.depth, max_depths.get(key, 0))
        rules = [_ForestRule(*key, depth, sample) for key, depth in max_depths.items()]
        with BinnedSample(sample, bins) as binned:
            trees_by_key = dict(
                zip(
                    max_depths,
                    map(binned.with_real_thresholds, grow_trees(binned, rules)),
                )
            )
        forests = (
            [
                trees_by_key[key].cut_to(learner.depth)
                for key in learner._tree_identities()
            ]
            for learner in learners
        )
        return [
            TreeScorer.of(sample.features, trees, is_boosted=False) for trees in forests
        ]

    def _tree_identities(self) -> list[tuple[RandomForest, int]]:
        params = dataclasses.replace(self, depth=1, trees=1)
        return [(params, tree_no) for tree_no in range(self.trees)]

    def features_per_split(self, n_features: int) -> int:
        if isinstance(self.max_features, str):
            n_candidates = _FEATURE_RULES[self.max_features](n_features)
        else:
            n_candidates = self.max_features * (
                n_features if isinstance(self.max_features, float) else 1
            )
        if n_candidates > n_features:
            raise ValueError(
                f"max_features={self.max_features} exceeds the {n_features} features"
            )
        return max(int(n_candidates), 1)

    def weights(self, counts: ClassCounts) -> ClassWeights:
        if isinstance(self.class_weight, tuple):
            return ClassWeights(*self.class_weight)
        should_balance = self.class_weight == "auto" and counts.has_both_classes
        return counts.balanced_weights if should_balance else ClassWeights(1, 1)


def _bootstrap_counts(stream: int, block: Block) -> np.ndarray:
    """Return each row's negative count, positive count and in-bag flag, packed into one integer."""
    n_copies = np.arange(len(_POISSON_CDF) + 1)[:, None]
    packed = (
        n_copies << np.array([0, _COUNT_BITS]) | np.sign(n_copies) << 2 * _COUNT_BITS
    )
    return packed.take(
        2 * _POISSON_LOOKUP.take(row_draws(block, stream)) + block.labels.view(np.uint8)
    )


def _unpack_counts(sums: np.ndarray) -> list[np.ndarray]:
    return [sums >> index * _COUNT_BITS & (1 << _COUNT_BITS) - 1 for index in range(3)]


class _ForestRule:
    min_gain = 0.0
    n_statistics = 3

    def __init__(
        self, forest: RandomForest, tree_no: int, depth: int, sample: HeldSample
    ):
        self._forest = forest
        self._random = np.random.default_rng([forest.seed, tree_no])
        self._features = len(sample.features)
        self._weights = forest.weights(sample.counts)
        self.depth = depth
        stream = int(self._random.integers(1 << 64, dtype=np.uint64))
        self.statistics = RowStatistics(
            functools.partial(_bootstrap_counts, stream), _unpack_counts
        )

    def candidates(self, n_nodes: int) -> np.ndarray:
        permutations = self._random.random((n_nodes, self._features)).argsort(axis=1)
        return permutations[:, : self._forest.features_per_split(self._features)]

    def quality(self, totals: np.ndarray) -> np.ndarray:
        rate = self.value(totals)
        if self._forest.criterion == "gini":
            impurity = 2 * rate * (1 - rate)
        else:
            impurity = -sum(p * np.log2(p + (p == 0)) for p in (rate, 1 - rate))
        return -self._weight(totals) * impurity

    def is_large_enough(self, totals: np.ndarray) -> np.ndarray:
        return totals[2] >= self._forest.min_leaf

    def value(self, totals: np.ndarray) -> np.ndarray:
        weight = self._weight(totals)
        return self._weights.positive * totals[1] / (weight + (weight == 0))

    def _weight(self, totals: np.ndarray) -> np.ndarray:
        return self._weights.negative * totals[0] + self._weights.positive * totals[1]
