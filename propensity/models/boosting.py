"""Regularised second-order gradient boosting with logistic loss (Chen and Guestrin, 2016)."""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Callable, Sequence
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
from propensity.models.samples import HeldSample
from propensity.models.trees import Ensemble, Tree, TreeScorer, sigmoid

# Checkpoint interval for margins. Each round re-evaluates the trees added since the last checkpoint once.
_TREES_PER_UPDATE = 50
_CELLS_PER_TASK = 1_500_000


@dataclass(frozen=True)
class BoostedTrees(TreeLearner):
    """Gradient boosting with ``rounds`` trees of depth up to ``max_depth`` and learning rate ``eta``.

    Each tree samples a fraction ``col_sample`` of the features and ``row_sample`` of the rows. A node with
    gradient sum G and Hessian sum H has the quality score ``max(|G| - alpha, 0)**2 / (H + l2)``. A split
    requires a gain above ``gamma`` and an H of at least ``min_child_weight`` in each child.
    """

    FAMILY = "boosted"
    REPORTED = {
        "eta": "double",
        "max_depth": "int",
        "rounds": "int",
        "col_sample": "double",
        "row_sample": "double",
        "gamma": "double",
        "min_child_weight": "double",
        "alpha": "double",
    }

    eta: float = 0.3
    max_depth: int = 6
    rounds: int = 10
    col_sample: float = 1.0
    row_sample: float = 1.0
    gamma: float = 0.0
    min_child_weight: float = 1.0
    alpha: float = 0.0
    l2: float = 1.0
    positive_weight: float = 1.0
    objective: str = "binary:logistic"
    seed: int = 0
    max_bins: int = DEFAULT_BINS

    def __post_init__(self) -> None:
        self._require(
            eta=0 < self.eta <= 1,
            max_depth=self.max_depth >= 1,
            rounds=self.rounds >= 1,
            col_sample=0 < self.col_sample <= 1,
            row_sample=1 / DRAW_RANGE <= self.row_sample <= 1,
            gamma=self.gamma >= 0,
            min_child_weight=self.min_child_weight >= 0,
            alpha=self.alpha >= 0,
            l2=self.l2 >= 0,
            positive_weight=self.positive_weight > 0,
            objective=self.objective == "binary:logistic",
            seed=self.seed >= 0,
            max_bins=2 <= self.max_bins <= MAX_BINS,
        )

    @classmethod
    def fit_on_same_bins(
        cls, learners: Sequence[Self], sample: HeldSample, bins: int
    ) -> list[Scorer]:
        """Fit all learners in shared passes. Learners that differ only in ``rounds`` share trees."""
        max_rounds: dict[BoostedTrees, int] = {}
        for learner in learners:
            max_rounds[learner._shape()] = max(
                learner.rounds, max_rounds.get(learner._shape(), 0)
            )
        chains: dict[BoostedTrees, list[Tree]] = {params: [] for params in max_rounds}

        with BinnedSample(
            sample.in_tasks_of(_CELLS_PER_TASK // len(chains)), bins
        ) as binned:
            n_checkpointed = 0
            for tree_no in range(max(max_rounds.values())):
                if tree_no - n_checkpointed == _TREES_PER_UPDATE:
                    recent = [
                        Ensemble(trees[n_checkpointed:]) for trees in chains.values()
                    ]
                    binned.write_state(functools.partial(_updated_margins, recent))
                    n_checkpointed = tree_no
                active = [
                    (i, params)
                    for i, params in enumerate(chains)
                    if tree_no < max_rounds[params]
                ]
                rules = [
                    _BoostingRule(
                        params,
                        tree_no,
                        chain_no,
                        index,
                        chains[params][n_checkpointed:],
                        sample,
                    )
                    for index, (chain_no, params) in enumerate(active)
                ]
                derivatives_fn = functools.partial(
                    _stack_outputs, [rule.derivatives for rule in rules]
                )
                with binned.with_state(derivatives_fn) as round_sample:
                    for (_, params), tree in zip(
                        active, grow_trees(round_sample, rules)
                    ):
                        chains[params].append(tree)

        ensembles = (
            [
                binned.with_real_thresholds(tree)
                for tree in chains[learner._shape()][: learner.rounds]
            ]
            for learner in learners
        )
        return [
            TreeScorer.of(sample.features, trees, is_boosted=True)
            for trees in ensembles
        ]

    def _shape(self) -> BoostedTrees:
        return dataclasses.replace(self, rounds=1)


def _stored_margins(chain_no: int, block: Block) -> np.ndarray:
    return block.state[chain_no] if len(block.state) else np.zeros(len(block.labels))


def _updated_margins(recent: list[Ensemble], block: Block) -> np.ndarray:
    deltas = (ensemble.add_up(block.bins) for ensemble in recent)
    return np.array(
        [
            _stored_margins(chain_no, block) + delta
            for chain_no, delta in enumerate(deltas)
        ]
    )


def _derivatives(
    chain_no: int,
    recent: Ensemble,
    stream: int,
    share: float,
    positive_weight: float,
    block: Block,
) -> np.ndarray:
    """Return the gradient and Hessian of each row's weighted loss, or zero outside the tree's subsample."""
    predicted = sigmoid(_stored_margins(chain_no, block) + recent.add_up(block.bins))
    weights = np.where(block.labels, positive_weight, 1.0) * (
        row_draws(block, stream) < share * DRAW_RANGE
    )
    return weights * np.array([predicted - block.labels, predicted * (1 - predicted)])


def _stack_outputs(
    parts: Sequence[Callable[[Block], np.ndarray]], block: Block
) -> np.ndarray:
    return np.vstack([fn(block) for fn in parts])


def _pack_derivatives(place: int, block: Block) -> np.ndarray:
    packed = np.empty(len(block.labels), complex)
    packed.real, packed.imag = block.state[2 * place : 2 * place + 2]
    return packed


def _unpack_derivatives(sums: np.ndarray) -> list[np.ndarray]:
    return [sums.real, sums.imag]


class _BoostingRule:
    """Growth rule for one boosted tree.

    ``derivatives`` are computed once per tree. Each level reads them from the block state, where
    ``place`` is the index of this tree's gradient and Hessian pair.
    """

    n_statistics = 2

    def __init__(
        self,
        params: BoostedTrees,
        tree_no: int,
        chain_no: int,
        place: int,
        recent: list[Tree],
        sample: HeldSample,
    ):
        rng = np.random.default_rng([params.seed, tree_no])
        n_features = len(sample.features)
        self._settings = params
        self._features = rng.permutation(n_features)[
            : max(int(params.col_sample * n_features), 1)
        ]
        self.depth = params.max_depth
        self.min_gain = params.gamma
        stream = int(rng.integers(1 << 64, dtype=np.uint64))
        self.statistics = RowStatistics(
            functools.partial(_pack_derivatives, place), _unpack_derivatives
        )
        self.derivatives = functools.partial(
            _derivatives,
            chain_no,
            Ensemble(recent),
            stream,
            params.row_sample,
            params.positive_weight,
        )

    def candidates(self, n_nodes: int) -> np.ndarray:
        return np.tile(self._features, (n_nodes, 1))

    def quality(self, totals: np.ndarray) -> np.ndarray:
        return self._step(totals) ** 2 * (totals[1] + self._settings.l2)

    def is_large_enough(self, totals: np.ndarray) -> np.ndarray:
        return (totals[1] > 0) & (totals[1] >= self._settings.min_child_weight)

    def value(self, totals: np.ndarray) -> np.ndarray:
        return self._settings.eta * self._step(totals)

    def _step(self, totals: np.ndarray) -> np.ndarray:
        """Return the Newton step, in log-odds, that minimises a node's regularised loss."""
        neg_gradient = -np.sign(totals[0]) * np.maximum(
            np.abs(totals[0]) - self._settings.alpha, 0
        )
        hessian = totals[1] + self._settings.l2
        return np.divide(
            neg_gradient, hessian, out=np.zeros_like(neg_gradient), where=hessian > 0
        )
