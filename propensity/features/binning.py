"""Supervised binning using single-feature entropy trees, fitted for many features at once.

Class weights are balanced. For each feature, every iteration selects the split that most reduces
weighted entropy, considering only intervals with at least a fifth of the feature's rows.
Cumulative class counts are computed once and information gain is derived from them, so the number
of Spark jobs depends on the number of bins rather than the number of features.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, Row

from propensity.features.stage import Stage
from propensity.functions.literals import double, quoted
from propensity.functions.values import count_edges_below
from propensity.operators.columns import (
    with_sql_columns,
    parse_numeric_columns,
    aggregate_by,
)
from propensity.operators.distributions import estimate_cuts, count_feature_values
from propensity.operators.lookups import broadcast_join
from propensity.operators.ordering import bucketize
from propensity.runtime import create_local_df, stored_briefly

# Gains within this tolerance are tied and the lowest cut is chosen. Gains below it count as zero.
GAIN_TOLERANCE = 1e-12

# An interval needs at least (feature row count // this divisor) rows to be split.
MIN_SPLIT_SIZE_DIVISOR = 5

# Number of row segments per feature. Only one segment is searched when breaking ties.
_NUM_SEGMENTS = 256


@dataclass(eq=False)
class BinModel(Model, Stage):
    """Maps each value to a bin index: 0 if missing, else 1 plus the number of cuts strictly below it."""

    cuts: dict[str, list[float]]

    def with_top_merged(self) -> BinModel:
        """Return a model that merges each feature's top two bins by dropping its highest cut."""
        return BinModel({name: cuts[:-1] for name, cuts in self.cuts.items()})

    def bins(self) -> list[tuple[str, int, float | None, float | None]]:
        """Return (feature, bin index, lower cut, upper cut) for each bin. Unbounded ends are None."""
        return [
            (name, bin_index, lower, upper)
            for name, cuts in self.cuts.items()
            for bin_index, (lower, upper) in enumerate(
                itertools.pairwise([None, None, *cuts, None])
            )
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bin_exprs = {
            name: f"nvl(1 + {count_edges_below(quoted(name), map(double, cuts))}, 0)"
            for name, cuts in self.cuts.items()
        }
        return with_sql_columns(parse_numeric_columns(dataset, self.cuts), bin_exprs)


@dataclass(eq=False)
class EntropyBinner(Estimator, Stage):
    """Learns up to ``max_intervals`` bins per feature, plus a bin for missing values.

    By default, every midpoint between adjacent values is a candidate. ``max_candidates`` limits the
    search to that many approximate quantiles, so shuffle size does not grow with cardinality.
    """

    features: Sequence[str]
    label: str
    max_intervals: int = 5
    max_candidates: int | None = None

    def _fit(self, dataset: DataFrame) -> BinModel:
        if self.max_intervals < 2:
            raise ValueError(
                f"max_intervals must be at least 2, not {self.max_intervals}"
            )
        if self.max_candidates is None:
            return BinModel(self._midpoint_cuts(dataset))
        thresholds = estimate_cuts(dataset, self.features, self.max_candidates)
        bucketed_df = bucketize(
            parse_numeric_columns(dataset, self.features), thresholds
        )
        bucket_cuts = self._midpoint_cuts(bucketed_df).items()
        return BinModel(
            {n: [thresholds[n][int(cut)] for cut in cuts] for n, cuts in bucket_cuts}
        )

    def _midpoint_cuts(self, dataset: DataFrame) -> dict[str, list[float]]:
        cumulative_df = count_feature_values(
            dataset, self.features, self.label
        ).running()
        midpoint_expr = "(value + next_value) / 2 AS cut"
        with stored_briefly(
            cumulative_df.selectExpr(
                "feature", midpoint_expr, "cum_rows", "cum_positives"
            )
        ) as candidates_df:
            return self._greedy_cuts(candidates_df)

    def _greedy_cuts(self, candidates_df: DataFrame) -> dict[str, list[float]]:
        # Only a feature's last row has a null cut, and its cumulative counts are the feature's totals.
        boundaries = {
            row.feature: [_Boundary(0, 0), _Boundary(row.cum_rows, row.cum_positives)]
            for row in candidates_df.where("cut IS NULL").collect()
            if 0 < row.cum_positives < row.cum_rows
        }
        cuts: dict[str, list[float]] = {name: [] for name in self.features}
        for _ in range(self.max_intervals - 1):
            splits = _find_best_splits(candidates_df, boundaries) if boundaries else []
            boundaries = {split.feature: boundaries[split.feature] for split in splits}
            for split in splits:
                bisect.insort(cuts[split.feature], split.cut)
                bisect.insort(
                    boundaries[split.feature], _Boundary(split.rows, split.positives)
                )
        return cuts


class _Boundary(NamedTuple):
    """Cumulative row and positive counts at or below a cut."""

    rows: int
    positives: int


def _find_best_splits(
    candidates_df: DataFrame, boundaries: dict[str, list[_Boundary]]
) -> list[Row]:
    """Return the best cut and its cumulative counts for each feature with positive information gain.

    The first pass finds the maximum gain per segment. The lowest tied cut is in the first segment
    within tolerance of the feature's best gain, so gains are recomputed only for that segment.
    """
    intervals_df = create_local_df(
        candidates_df.sparkSession,
        [
            (name, *start, *end, *bounds[-1])
            for name, bounds in boundaries.items()
            for start, end in itertools.pairwise(bounds)
            if end.rows - start.rows >= bounds[-1].rows // MIN_SPLIT_SIZE_DIVISOR
        ],
        """feature string, start_rows long, start_positives long, end_rows long, end_positives long,
           total_rows long, total_positives long""",
    )
    intervals_df = with_sql_columns(
        intervals_df, {"impurity": _weighted_entropy_sql("start", "end")}
    )
    eligible_df = broadcast_join(candidates_df, intervals_df).where(
        "start_rows < cum_rows AND cum_rows < end_rows"
    )
    gain_expr = f"(impurity - {_weighted_entropy_sql('start', 'cum')} - {_weighted_entropy_sql('cum', 'end')}) / ln(2)"
    segmented_df = with_sql_columns(
        eligible_df, {"stretch": f"cum_rows * {_NUM_SEGMENTS} DIV total_rows"}
    )
    segment_gains = aggregate_by(
        segmented_df, ["feature", "stretch"], gain=f"max({gain_expr})"
    ).collect()
    best_segments_df = create_local_df(
        candidates_df.sparkSession,
        _find_best_segments(segment_gains),
        "feature string, stretch long, needed double",
    )
    # Without nvl, Spark infers a null filter that evaluates the gain for all other segments too.
    ties_df = broadcast_join(
        segmented_df, best_segments_df, ["feature", "stretch"]
    ).where(f"nvl({gain_expr}, 0D) >= needed")
    # Cumulative counts are monotonic in the cut, so all three minima come from the lowest tied cut.
    min_exprs = {
        "cut": "min(cut)",
        "rows": "min(cum_rows)",
        "positives": "min(cum_positives)",
    }
    return aggregate_by(ties_df, ["feature"], **min_exprs).collect()


def _find_best_segments(segment_gains: list[Row]) -> Iterator[tuple[str, int, float]]:
    """Yield (feature, segment of its best cut, minimum gain to tie) for features with positive gain."""
    for name, feature_rows in itertools.groupby(
        sorted(segment_gains), key=lambda row: row.feature
    ):
        gains = {row.stretch: row.gain for row in feature_rows}
        min_gain = max(gains.values()) - GAIN_TOLERANCE
        if min_gain > 0:
            yield name, min(
                segment for segment, gain in gains.items() if gain >= min_gain
            ), min_gain


def _weighted_entropy_sql(start: str, end: str) -> str:
    """Build SQL for the weighted entropy, in nats, of the rows between two cumulative counts."""
    positives = f"({end}_positives - {start}_positives)"
    pos_weight = f"(0.5D * {positives} / total_positives)"
    neg_weight = f"(0.5D * ({end}_rows - {start}_rows - {positives}) / (total_rows - total_positives))"
    terms = (
        f"nvl({weight} * ln({weight} / ({pos_weight} + {neg_weight})), 0D)"
        for weight in (pos_weight, neg_weight)
    )
    return f"(-{' - '.join(terms)})"
