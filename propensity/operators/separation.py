"""The Kolmogorov-Smirnov (KS) statistic: how well a score separates responders from non-responders.

KS is 100 * max(TPR - FPR) over all thresholds, where TPR and FPR are the shares of positives and
negatives scoring at or above the threshold. Tied scores are grouped together, no absolute value is
taken (an inverted model gets 0), and KS is null for a group that lacks either class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from propensity.functions.literals import double, quoted
from propensity.functions.values import as_number
from propensity.operators.columns import with_sql_columns, select_columns, aggregate_by
from propensity.operators.lookups import Lookup, join_lookups
from propensity.operators.ordering import ValueCounts
from propensity.runtime import (
    WINDOW_ROWS,
    materialize_and_release,
    scratch_scope,
    materialize,
)

# Number of score bins. A power of two, so bin edges are exactly representable as doubles.
_BANDS = 1 << 13


def _ratio_expr(count: str, total: str) -> str:
    return f"try_divide({count}, {total})"


_POSITIVE_SHARE = _ratio_expr("cum_positives", "total_positives")
_NEGATIVE_SHARE = _ratio_expr(
    "cum_rows - cum_positives", "total_rows - total_positives"
)
_LEAD = f"({_POSITIVE_SHARE} - {_NEGATIVE_SHARE})"

# Within a score range, TPR - FPR is bounded above by ranking all its positives first and below by
# ranking them last. A range only needs sorting if its bound reaches the best value at any range
# boundary, within floating-point tolerance.
_MAY_HOLD_PEAK = f"""{_LEAD} + {_ratio_expr("row_count - positives", "total_rows - total_positives")}
    >= max({_LEAD}) OVER whole_group - 1e-12"""
_MAY_HOLD_TROUGH = f"""{_LEAD} - {_ratio_expr("positives", "total_positives")}
    <= min({_LEAD}) OVER whole_group + 1e-12"""


def _score_values(
    scored: DataFrame, groups: Sequence[str], score: str, label: str
) -> DataFrame:
    projected_df = scored.selectExpr(
        *map(quoted, groups),
        f"{as_number(scored.schema[score])} AS value",
        f"{quoted(label)} = 1 AS is_positive",
    )
    return projected_df.where("is_positive IS NOT NULL")


def filter_valid_scores(
    scored: DataFrame, groups: Sequence[str], score: str, label: str
) -> DataFrame:
    """Return the group keys, ``value`` and ``is_positive`` for labelled rows with a finite score."""
    return _score_values(scored, groups, score, label).where("value IS NOT NULL")


def count_score_values(
    scored: DataFrame, groups: Sequence[str], score: str, label: str
) -> ValueCounts:
    """Count rows and positives per group and distinct finite score."""
    return ValueCounts.of(
        _score_values(scored, groups, score, label), groups, positives="is_positive"
    )


def ks_of_tally(tally: ValueCounts) -> DataFrame:
    """Compute ``row_count``, ``positives`` and exact ``ks`` per group from value counts."""
    return aggregate_by(
        tally.running(descending=True, detail=_MAY_HOLD_PEAK),
        tally.groups,
        row_count="max(total_rows)",
        positives="max(total_positives)",
        ks=f"100 * max({_LEAD})",
    )


def ks_both_directions(tally: ValueCounts) -> DataFrame:
    """Like ``ks_of_tally``, with ``ks_high`` for the values and ``ks_low`` for the negated values."""
    # TPR - FPR for values below a threshold is the negation of TPR - FPR for values above it.
    return aggregate_by(
        tally.running(
            descending=True, detail=f"{_MAY_HOLD_PEAK} OR {_MAY_HOLD_TROUGH}"
        ),
        tally.groups,
        row_count="max(total_rows)",
        positives="max(total_positives)",
        ks_high=f"100 * max({_LEAD})",
        ks_low=f"100 * abs(min({_LEAD}))",
    )


def ks_statistic(
    scored: DataFrame,
    groups: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Compute ``row_count``, ``positives`` and exact ``ks`` per group, for groups of any size."""
    return materialize_and_release(
        scored.sparkSession,
        lambda: ks_of_tally(count_score_values(scored, groups, score, label)),
    )


def ks_by_group(
    scored: DataFrame, groups: Sequence[str], label: str
) -> dict[tuple, float | None]:
    """Collect the exact KS for a small number of groups, such as the models in a grid search."""
    with scratch_scope():
        values = materialize(_score_values(scored, groups, "score", label))
        if values.count() > WINDOW_ROWS.get(scored.sparkSession):
            values = _coarsen_non_peak_scores(values.where("value IS NOT NULL"), groups)
        ks_rows = ks_of_tally(
            ValueCounts.of(values, groups, positives="is_positive")
        ).collect()
    return {row[: len(groups)]: row.ks for row in ks_rows}


def _coarsen_non_peak_scores(values: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Collapse scores to one value per bin where the KS peak cannot occur, leaving KS unchanged.

    The bins are equal-width over [0, 1]. Out-of-range scores fall into the first or last bin.
    """
    bin_expr = f"floor(least(greatest(value, 0D), 1D) * {_BANDS}) / {_BANDS}D"
    binned_df = with_sql_columns(values, {"value": bin_expr})
    counts_df = aggregate_by(
        binned_df,
        [*groups, "value"],
        row_count="count(*)",
        positives="count_if(is_positive)",
    )
    group_window = (
        f"(PARTITION BY {', '.join(map(quoted, groups))})" if groups else "()"
    )
    cumulative_df = ValueCounts(
        materialize(counts_df), groups, largest_group=_BANDS + 1
    ).running(descending=True)
    candidate_bins_df = with_sql_columns(
        cumulative_df, {"_wanted": _MAY_HOLD_PEAK.replace("whole_group", group_window)}
    ).where("_wanted")
    peak_ranges = Lookup.of(
        aggregate_by(
            candidate_bins_df, groups, _lowest="min(value)", _highest="max(value)"
        ),
        groups,
    )
    value_expr = (
        f"IF({bin_expr} >= _lowest AND {bin_expr} <= _highest, value, {bin_expr})"
    )
    return with_sql_columns(
        join_lookups(values, peak_ranges), {"value": value_expr}
    ).drop("_lowest", "_highest")


def ks_curve(
    scored: DataFrame,
    groups: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Compute per-class counts and shares at each distinct score, accumulated in descending order.

    ``is_peak`` flags each group's optimal cutoff, with ties broken by the highest score.
    """
    value_counts = count_score_values(scored, groups, score, label)
    # Cross-multiply as integers, because doubles cannot distinguish exact ties from near ties.
    exact_separation_expr = """CAST(cum_positives AS DECIMAL(18)) * CAST(total_rows AS DECIMAL(18))
                    - CAST(cum_rows AS DECIMAL(18)) * CAST(total_positives AS DECIMAL(18))"""
    cumulative_df = value_counts.running(descending=True, detail=_MAY_HOLD_PEAK)
    candidates_df = cumulative_df.where(
        "positives > 0 AND total_positives < total_rows"
    )
    peaks_df = aggregate_by(
        candidates_df, groups, peak=f"max(struct({exact_separation_expr}, value)).value"
    )
    return join_lookups(
        value_counts.running(descending=True), Lookup.of(peaks_df, groups)
    ).selectExpr(
        *map(quoted, groups),
        "value AS score",
        "cum_positives",
        "cum_rows - cum_positives AS cum_negatives",
        f"{_POSITIVE_SHARE} AS positive_share",
        f"{_NEGATIVE_SHARE} AS negative_share",
        "value <=> peak AS is_peak",
    )


def estimate_ks(
    scored: DataFrame,
    groups: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    tolerance: float = 0.5,
) -> DataFrame:
    """Compute exact counts and a ``ks_estimate`` within ``tolerance`` points, in one pass with no sort.

    Each class is summarized by the same number of evenly spaced quantiles from its own sketch, so the
    error bound holds regardless of class imbalance. Quantile spacing and sketch error each shift a
    class's cumulative share by at most a fifth of the tolerance.
    """
    num_quantiles = math.ceil(250 / tolerance)
    probabilities = ", ".join(
        double((i + 0.5) / num_quantiles) for i in range(num_quantiles)
    )

    def quantiles_expr(condition: str) -> str:
        return f"percentile_approx(IF({condition}, value, NULL), array({probabilities}), {2 * num_quantiles})"

    quantiles_df = aggregate_by(
        filter_valid_scores(scored, groups, score, label),
        groups,
        row_count="count(*)",
        positives="count_if(is_positive)",
        goods=quantiles_expr("is_positive"),
        bads=quantiles_expr("NOT is_positive"),
    )
    # Scan the merged quantiles in descending order. Negatives sort first so ties cannot inflate KS.
    steps_expr = """sort_array(concat(
        transform(goods, score -> named_struct('place', -score, 'step', 1)),
        transform(bads, score -> named_struct('place', -score, 'step', -1)))).step"""
    max_separation_expr = f"""aggregate({steps_expr}, named_struct('lead', 0, 'best', 0),
        (walk, step) -> named_struct(
            'lead', walk.lead + step, 'best', greatest(walk.best, walk.lead + step))).best"""
    estimates_df = with_sql_columns(
        quantiles_df, {"ks_estimate": f"100D * {max_separation_expr} / {num_quantiles}"}
    )
    return select_columns(
        estimates_df, [*groups, "row_count", "positives", "ks_estimate"]
    )
