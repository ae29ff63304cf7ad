from __future__ import annotations

import numpy as np
import pytest

from propensity.models import trees
from propensity.models.binned import BinnedSample
from propensity.models.forest import RandomForest
from propensity.models.samples import Sample
from propensity.models.trees import Ensemble, find_leaves


@pytest.fixture(scope="module")
def noisy(spark) -> Sample:
    feature_exprs = (f"pmod(hash(id, {i}), 9) AS x{i}" for i in range(4))
    df = spark.range(0, 40_000, 1, 1).selectExpr(
        "id", *feature_exprs, "int(hash(x0, x1, x2) > 0) AS y"
    )
    return Sample.of(df, "y", ["id"])


def test_ensemble_evaluates_each_split_once_and_matches_tree_traversal(
    noisy, monkeypatch
):
    deep_trees = (
        RandomForest(depth=10, trees=6, min_leaf=1)
        .fit(noisy)
        ._trees_over(noisy.features)
    )
    columns = np.random.default_rng(0).choice([*range(9), np.nan], (4, 1001))
    calls, original_above = [], trees._above
    monkeypatch.setattr(
        trees, "_above", lambda *args: calls.append(1) or original_above(*args)
    )
    for depths in ([1] * 6, [0, 2, 3, 5, 8, 8], [10] * 6):
        calls.clear()
        pruned_trees = [tree.cut_to(depth) for tree, depth in zip(deep_trees, depths)]
        expected = sum(
            tree.value[find_leaves(tree, columns, np.arange(1001))]
            for tree in pruned_trees
        )
        assert np.array_equal(Ensemble(pruned_trees).add_up(columns), expected)
        assert len(calls) <= 4 * 9


def test_blocks_are_filled_regardless_of_arrow_batch_size(noisy):
    def accumulate_counts(block, acc):
        acc += [1, len(block.labels), block.labels.sum()]

    with BinnedSample(noisy, 16) as binned:
        assert binned.sum(accumulate_counts, 3).tolist() == [
            2,
            40_000,
            noisy.rows.where("y = 1").count(),
        ]
