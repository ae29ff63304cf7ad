"""Level-wise, histogram-based training of many trees at once, with one pass over the sample per level.

For every open node (one that may still split), tasks aggregate statistics by candidate feature and
bin. The best splits are chosen from these histograms, whose size is independent of the row count. All
trees in a forest, and all points in a hyperparameter grid, share the same passes.

The ``pyspark.ml`` tree models do not suit response modelling. Its forests merge sibling leaves that
predict the same class, which prunes nearly every split when responders are rare, and its boosting
has no split, child-weight or leaf regularisation.
"""

from __future__ import annotations

import functools
import math
from abc import abstractmethod
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Protocol, Self

import numpy as np

from propensity.models.binned import BinnedSample, Block
from propensity.models.learners import Learner, Scorer
from propensity.models.samples import HeldSample
from propensity.models.trees import Ensemble, Tree

# A gain below this fraction of the node's quality score is treated as floating-point error.
_GAIN_TOLERANCE = 1e-12
# Up to this many nodes, masking whole columns is faster than a per-row lookup.
_SMALL_NODE_COUNT = 32


class RowStatistics(NamedTuple):
    """Packs a row's statistics into one scalar, so that a histogram update takes one addition per row.

    ``packed`` returns that scalar for each row of a block, or zero for rows outside the tree's sample.
    ``unpacked`` splits sums of packed values from a single block back into separate statistics.
    """

    packed: Callable[[Block], np.ndarray]
    unpacked: Callable[[np.ndarray], Sequence[np.ndarray]]


class TreeLearner(Learner):
    """Base class for tree learners that discretise each feature into at most ``max_bins`` bins.

    A feature with at most that many distinct values can be split at any value. Others are binned at
    exact quantiles, spaced more finely in the tails. More bins make the histograms larger.
    """

    max_bins: int

    @classmethod
    def fit_all(cls, learners: Sequence[Self], sample: HeldSample) -> list[Scorer]:
        sample, models = sample.without_vectors(), {}
        for bins in dict.fromkeys(learner.max_bins for learner in learners):
            group = [learner for learner in learners if learner.max_bins == bins]
            with sample.room_for_copy:
                models.update(zip(group, cls.fit_on_same_bins(group, sample, bins)))
        return [models[learner] for learner in learners]

    @classmethod
    @abstractmethod
    def fit_on_same_bins(
        cls, learners: Sequence[Self], sample: HeldSample, bins: int
    ) -> list[Scorer]:
        """Fit learners that can share one binned copy of the sample."""


class GrowthRule(Protocol):
    """Split criteria and leaf values for one tree. The first axis of ``totals`` indexes the statistics."""

    depth: int
    min_gain: float
    n_statistics: int
    statistics: RowStatistics

    def candidates(self, n_nodes: int) -> np.ndarray:
        """Return the candidate split features for each node in a level."""

    def quality(self, totals: np.ndarray) -> np.ndarray:
        """Return a node's quality score. Split gain is the children's total score minus the parent's."""

    def is_large_enough(self, totals: np.ndarray) -> np.ndarray:
        """Return whether a node meets the minimum size or weight."""

    def value(self, totals: np.ndarray) -> np.ndarray:
        """Return a node's prediction."""


class _HistogramRequest(NamedTuple):
    """A request to compute histograms for a subset of one tree's open nodes."""

    tree_no: int
    tree: Tree
    nodes: np.ndarray
    features: np.ndarray
    statistics: RowStatistics
    shape: tuple[int, int, int, int]


def _cell_count(request: _HistogramRequest) -> int:
    return math.prod(request.shape)


def _histogram_views(
    requests: Sequence[_HistogramRequest], flat: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each request's view of ``flat``, with axes (statistic, node, candidate feature, bin)."""
    offset = 0
    for request in requests:
        yield flat[offset : offset + _cell_count(request)].reshape(request.shape)
        offset += _cell_count(request)


def _candidate_bins(
    features: np.ndarray,
    node_paths: np.ndarray,
    row_paths: np.ndarray,
    bins: np.ndarray,
) -> np.ndarray:
    """Return each row's bin index for its node's candidate features, with axes (candidate, row)."""
    row_bins = bins[features[0]]
    differing_nodes = np.flatnonzero((features != features[0]).any(axis=1))
    if len(differing_nodes) > _SMALL_NODE_COUNT:
        offsets = np.zeros(
            (features.shape[1], int(max(node_paths.max(), row_paths.max())) + 1),
            np.intp,
        )
        offsets[:, node_paths] = features.T * len(row_paths)
        for candidate_bins, path_offsets in zip(row_bins, offsets):
            candidate_bins[:] = bins.take(
                path_offsets.take(row_paths) + np.arange(len(row_paths))
            )
        return row_bins
    for index in differing_nodes:
        xor_diff = bins[features[index]]
        xor_diff ^= row_bins
        xor_diff &= -(row_paths == int(node_paths[index])).astype(bins.dtype)
        row_bins ^= xor_diff
    return row_bins


def _accumulate_histograms(
    requests: Sequence[_HistogramRequest],
    trees: Ensemble,
    block: Block,
    flat: np.ndarray,
) -> None:
    tree_paths = trees.paths(block.bins)
    for request, histogram, (paths, leaves) in zip(
        requests, _histogram_views(requests, flat), tree_paths
    ):
        _, n_nodes, n_candidates, n_bins = request.shape
        # A leaf above the last level has several path indices; its rows are assigned the lowest.
        min_paths = np.full(len(request.tree.left), len(leaves))
        np.minimum.at(min_paths, leaves, np.arange(len(leaves)))
        node_paths = min_paths[request.nodes]
        # Rows in all other nodes go to an extra histogram, which is discarded at the end.
        bin_offsets = np.full(
            len(leaves), n_nodes * n_bins, np.min_scalar_type((n_nodes + 1) * n_bins)
        )
        bin_offsets[node_paths] = np.arange(n_nodes) * n_bins
        cells = bin_offsets.take(paths) + _candidate_bins(
            request.features, node_paths, paths, block.bins
        )
        packed_stats = request.statistics.packed(block)
        sums = np.zeros((n_candidates, n_nodes + 1, n_bins), packed_stats.dtype)
        for totals, indices in zip(sums, cells):
            np.add.at(totals.ravel(), indices.astype(np.intp), packed_stats)
        for totals, block_totals in zip(
            histogram, request.statistics.unpacked(sums[:, :n_nodes])
        ):
            totals += block_totals.swapaxes(0, 1)


def grow_trees(sample: BinnedSample, rules: Sequence[GrowthRule]) -> list[Tree]:
    """Grow one tree per rule, with bin indices as thresholds."""
    trees = [Tree.of_leaves(np.zeros(1)) for _ in rules]
    open_nodes = {tree_no: [0] for tree_no in range(len(rules))}
    while open_nodes:
        requests = list(_build_requests(trees, rules, open_nodes, sample))
        open_nodes = {}
        for batch in _batch_requests(requests, sample.cells_per_pass):
            ensemble = Ensemble([request.tree for request in batch])
            flat = sample.sum(
                functools.partial(_accumulate_histograms, batch, ensemble),
                sum(map(_cell_count, batch)),
            )
            for request, histogram in zip(batch, _histogram_views(batch, flat)):
                tree_no = request.tree_no
                trees[tree_no], open_children = _split(
                    trees[tree_no], rules[tree_no], request, histogram
                )
                if open_children:
                    open_nodes.setdefault(tree_no, []).extend(open_children)
    return trees


def _build_requests(
    trees: Sequence[Tree],
    rules: Sequence[GrowthRule],
    open_nodes: dict[int, list[int]],
    sample: BinnedSample,
) -> Iterator[_HistogramRequest]:
    for tree_no, nodes in open_nodes.items():
        rule = rules[tree_no]
        features = rule.candidates(len(nodes))
        chunk_size = max(
            sample.cells_per_pass
            // (rule.n_statistics * features.shape[1] * sample.bins),
            1,
        )
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            node_ids = np.array(nodes[chunk])
            shape = (rule.n_statistics, *features[chunk].shape, sample.bins)
            yield _HistogramRequest(
                tree_no,
                trees[tree_no],
                node_ids,
                features[chunk],
                rule.statistics,
                shape,
            )


def _batch_requests(
    requests: Sequence[_HistogramRequest], max_cells: int
) -> Iterator[list[_HistogramRequest]]:
    batch, n_cells = [], 0
    for request in requests:
        if batch and n_cells + _cell_count(request) > max_cells:
            yield batch
            batch, n_cells = [], 0
        batch.append(request)
        n_cells += _cell_count(request)
    yield batch


def _split(
    tree: Tree, rule: GrowthRule, request: _HistogramRequest, histogram: np.ndarray
) -> tuple[Tree, list[int]]:
    """Apply each requested node's best valid split, if any. Return the new tree and the open child nodes."""
    left = histogram.cumsum(axis=3)
    parent_totals = left[..., -1:]
    right = parent_totals - left
    if len(tree.left) == 1:
        tree = Tree.of_leaves(rule.value(parent_totals[:, :, 0, 0]))

    parent_quality = rule.quality(parent_totals)
    gains = rule.quality(left) + rule.quality(right) - parent_quality
    meets_min_size = rule.is_large_enough(left) & rule.is_large_enough(right)
    gains[
        ~(
            meets_min_size
            & (gains > rule.min_gain + _GAIN_TOLERANCE * (1 + np.abs(parent_quality)))
        )
    ] = 0
    gains = gains.reshape(len(request.nodes), -1)
    split_indices = np.flatnonzero(gains.max(axis=1))
    best_candidates, best_bins = np.divmod(
        gains[split_indices].argmax(axis=1), request.shape[-1]
    )

    side_totals = [
        side[:, split_indices, best_candidates, best_bins] for side in (left, right)
    ]
    child_totals = np.stack(side_totals, axis=2).reshape(rule.n_statistics, -1)
    level = tree.level[request.nodes[0]] + 1
    children = Tree.of_leaves(rule.value(child_totals), level, len(tree.left))
    new_tree = Tree(*map(np.concatenate, zip(tree, children)))
    parents = request.nodes[split_indices]
    new_tree.feature[parents] = request.features[split_indices, best_candidates]
    new_tree.threshold[parents] = best_bins
    new_tree.left[parents] = children.left[::2]
    new_tree.gain[parents] = gains[split_indices].max(axis=1)
    can_split = rule.is_large_enough(child_totals / 2) & (level < rule.depth)
    return new_tree, children.left[can_split].tolist()
