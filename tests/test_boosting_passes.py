from __future__ import annotations

from types import SimpleNamespace

import numpy as np

from propensity.models import boosting, growth
from propensity.models.binned import Block
from propensity.models.boosting import BoostedTrees
from propensity.models.trees import Ensemble, Tree


def test_packed_statistics_accumulate_gradient_and_hessian_histograms():
    rng = np.random.default_rng(0)
    bins = rng.integers(5, size=(1, 999), dtype=np.uint8)
    hashes = rng.bit_generator.random_raw(999)
    block = Block(bins, rng.random(999) < 0.2, hashes, np.zeros((0, 999)))
    estimator = BoostedTrees(row_sample=0.5, positive_weight=3)
    rule = boosting._BoostingRule(
        estimator, 0, 0, 0, [], SimpleNamespace(features=["x"])
    )
    block = block._replace(state=rule.derivatives(block))
    is_sampled = rule.statistics.packed(block) != 0
    assert is_sampled.shape == (999,) and 400 < is_sampled.sum() < 600

    root = Tree.of_leaves(np.zeros(1))
    histograms = np.zeros(10)
    request = growth._HistogramRequest(
        0, root, np.array([0]), rule.candidates(1), rule.statistics, (2, 1, 1, 5)
    )
    growth._accumulate_histograms([request], Ensemble([root]), block, histograms)
    derivatives = np.where(block.labels, -1.5, 0.5), np.where(block.labels, 0.75, 0.25)
    assert histograms.tolist() == [
        values[is_sampled & (bins[0] == i)].sum()
        for values in derivatives
        for i in range(5)
    ]
