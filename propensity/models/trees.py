"""Decision trees stored as flat arrays, and tree ensemble scoring."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from propensity.features.stage import Stage
from propensity.functions.literals import quoted
from propensity.models.learners import Scorer
from propensity.models.vectors import with_slots
from propensity.operators.columns import with_sql_columns

# Up to this depth a row's path fits in a byte, and evaluating all nodes on bitmasks is faster than traversal.
_MAX_PACKED_DEPTH = 8
# Bytes of node masks processed per batch, sized to fit in the CPU cache.
_MASK_BYTES = 1 << 19


class Tree(NamedTuple):
    """A decision tree as parallel arrays, with one entry per node in breadth-first order.

    A row goes to node ``left`` if its ``feature`` is at most ``threshold`` or missing, otherwise to
    ``left + 1``. A leaf points to itself, so all rows can take the same number of steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    level: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def of_leaves(cls, values: np.ndarray, level: int = 0, first_node: int = 0) -> Tree:
        num_leaves = len(values)
        return cls(
            feature=np.zeros(num_leaves, np.intp),
            threshold=np.full(num_leaves, np.inf),
            left=first_node + np.arange(num_leaves),
            level=np.full(num_leaves, level),
            value=values,
            gain=np.zeros(num_leaves),
        )

    def cut_to(self, depth: int) -> Tree:
        """Return the tree truncated to ``depth``, as if training had stopped there."""
        leaf_start, leaf_end = np.searchsorted(self.level, [depth, depth + 1])
        leaves = Tree.of_leaves(self.value[leaf_start:leaf_end], depth, leaf_start)
        return Tree(
            *(
                np.concatenate([array[:leaf_start], leaf_array])
                for array, leaf_array in zip(self, leaves)
            )
        )


def find_leaves(tree: Tree, columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the leaf index for each of ``rows`` in a features-by-rows matrix."""
    flat_values = columns.ravel()
    feature_offsets = tree.feature * columns.shape[1]
    nodes = np.zeros(len(rows), np.intp)
    for _ in range(tree.level[-1]):
        goes_right = flat_values.take(
            feature_offsets.take(nodes) + rows
        ) > tree.threshold.take(nodes)
        nodes = tree.left.take(nodes) + goes_right
    return nodes


class Ensemble:
    """Vectorized evaluation of multiple trees on a features-by-rows matrix.

    Each distinct split is evaluated once for all trees, and each node's rows are tracked in a bitmask.
    """

    def __init__(self, trees: Sequence[Tree]):
        self.trees = trees
        self._levels: list[np.ndarray] = []
        depth = max((tree.level[-1] for tree in trees), default=0)
        if not 0 < depth <= _MAX_PACKED_DEPTH:
            return
        all_nodes = Tree(*map(np.concatenate, zip(*trees)))
        node_counts = [len(tree.left) for tree in trees]
        roots = np.cumsum([0, *node_counts[:-1]])
        left = all_nodes.left + np.repeat(roots, node_counts)
        nodes = roots[:, None]
        splits = zip(all_nodes.feature.tolist(), all_nodes.threshold.tolist())
        self._splits: dict[tuple[int, float], int] = {}
        split_ids = np.array(
            [self._splits.setdefault(split, len(self._splits)) for split in splits]
        )
        for _ in range(depth):
            self._levels.append(split_ids[nodes])
            nodes = np.hstack([left[nodes], left[nodes] + (left[nodes] != nodes)])
        self._leaves = nodes - roots[:, None]

    def paths(self, columns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tree, yield every row's path ID and a lookup array from path ID to leaf index."""
        num_rows = columns.shape[1]
        if not self._levels or not num_rows:
            for tree in self.trees:
                yield find_leaves(tree, columns, np.arange(num_rows)), np.arange(
                    len(tree.left)
                )
            return
        goes_right = np.array(
            [
                np.packbits(_above(columns[feature], threshold))
                for feature, threshold in self._splits
            ]
        )
        batch_size = max(
            _MASK_BYTES // (self._leaves.shape[1] * goes_right.shape[1]), 1
        )
        for start in range(0, len(self.trees), batch_size):
            leaves = self._leaves[start : start + batch_size]
            masks = np.full((len(leaves), 1, goes_right.shape[1]), 0xFF, np.uint8)
            paths = np.zeros((len(leaves), num_rows), np.uint8)
            for level, split_ids in enumerate(self._levels):
                right_masks = masks & goes_right[split_ids[start : start + batch_size]]
                paths += np.unpackbits(
                    np.bitwise_or.reduce(right_masks, 1), 1, num_rows
                ) * (1 << level)
                if level + 1 < len(self._levels):
                    masks = np.concatenate([masks ^ right_masks, right_masks], 1)
            yield from zip(paths, leaves)

    def add_up(self, columns: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across all trees."""
        total = np.zeros(columns.shape[1])
        for tree, (paths, leaves) in zip(self.trees, self.paths(columns)):
            total += tree.value[leaves].take(paths)
        return total


def _above(values: np.ndarray, threshold: float) -> np.ndarray:
    """Return ``values > threshold`` without upcasting bin indices to doubles."""
    return values > (
        int(threshold)
        if values.dtype.kind == "u" and threshold.is_integer()
        else threshold
    )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -700, 700)))


def _probabilities(
    ensemble: Ensemble, is_boosted: bool, columns: np.ndarray
) -> np.ndarray:
    total = ensemble.add_up(columns)
    return sigmoid(total) if is_boosted else total / len(ensemble.trees)


@dataclass(eq=False)
class TreeScorer(Scorer, Stage):
    """Scorer for a forest (outputs are averaged) or boosted trees (outputs sum to the log-odds)."""

    features: list[str]
    trees: list[dict[str, list]]
    is_boosted: bool

    @classmethod
    def of(cls, features: list[str], trees: list[Tree], is_boosted: bool) -> TreeScorer:
        records = [
            {name: array.tolist() for name, array in tree._asdict().items()}
            for tree in trees
        ]
        return cls(list(features), records, is_boosted)

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's fraction of the total split gain; all 0 if there are no splits."""
        gains = np.zeros(max(len(self.features), 1))
        for tree in self.trees:
            np.add.at(gains, tree["feature"], tree["gain"])
        return dict(zip(self.features, (gains / (gains.sum() or 1)).tolist()))

    @classmethod
    def with_scores(
        cls, rows: DataFrame, models: Mapping[str, TreeScorer]
    ) -> DataFrame:
        """Add a score column per model, using one Arrow UDF so features are sent to Python only once."""
        features = list(
            dict.fromkeys(name for model in models.values() for name in model.features)
        )
        ensembles = [
            (Ensemble(model._trees_over(features)), model.is_boosted)
            for model in models.values()
        ]

        @arrow_udf("array<double>")
        def tree_scores(*inputs: pa.Array) -> pa.Array:
            columns = np.stack(
                [values.to_numpy(zero_copy_only=False) for values in inputs]
            )
            scores = np.stack(
                [_probabilities(*ensemble, columns) for ensemble in ensembles], 1
            )
            offsets = np.arange(0, scores.size + 1, len(ensembles), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, scores.ravel())

        input_cols = [expr(f"CAST({quoted(name)} AS DOUBLE)") for name in features]
        output_exprs = {
            output_col: f"_scores[{i}]" for i, output_col in enumerate(models)
        }
        scores_col = tree_scores(*input_cols).alias("_scores")
        scored_df = with_slots(rows, features).select(
            *map(quoted, rows.columns), scores_col
        )
        return with_sql_columns(scored_df, output_exprs).drop("_scores")

    def _trees_over(self, features: list[str]) -> list[Tree]:
        """Return the trees as arrays, with feature indices remapped to positions in ``features``."""
        feature_indices = np.array([features.index(name) for name in self.features])
        trees = (
            Tree(**{name: np.array(tree[name]) for name in tree}) for tree in self.trees
        )
        return [tree._replace(feature=feature_indices[tree.feature]) for tree in trees]
