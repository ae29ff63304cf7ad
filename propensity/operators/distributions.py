"""Moments, quantiles and over-represented values of continuous features."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from propensity.functions.literals import double
from propensity.functions.values import as_number
from propensity.operators.columns import (
    MELTED_LABEL,
    with_sql_columns,
    build_column_exprs,
    melt_numeric,
    aggregate_by,
)
from propensity.operators.lookups import broadcast_join
from propensity.operators.ordering import ValueCounts
from propensity.runtime import create_local_df, scratch_scope

QUARTILES = {"quantile_25": 0.25, "quantile_50": 0.5, "quantile_75": 0.75}

# A value is special if it accounts for more than one in ten of its column's non-missing rows. The
# stricter rule also requires over five times the frequency expected under a uniform distribution.
SPECIAL_ONE_IN = 10
STRICT_MULTIPLE = 5

# Number of cells a task buffers before counting them: 32 MB of doubles.
_CELLS_PER_COUNT = 1 << 22


def count_feature_values(
    rows: DataFrame, features: Sequence[str], label: str | None = None
) -> ValueCounts:
    """Count rows per feature and numeric value, along with positives if ``label`` is given."""
    positives_expr = f"{MELTED_LABEL} <=> 1" if label else "0"
    return ValueCounts.of(
        melt_numeric(rows, features, label), ["feature"], positives=positives_expr
    )


def partial_value_counts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count finite values per chunk of rows, returning ``feature``, ``value`` and the count ``copies``.

    Pre-aggregating each column within a task avoids creating a Spark row for every cell.
    """
    numeric_exprs = build_column_exprs(rows, features, as_number)
    names = list(numeric_exprs)
    rows_per_chunk = _CELLS_PER_COUNT / max(len(numeric_exprs), 1)

    def count_chunk_values(chunk: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, column in zip(names, pa.Table.from_batches(chunk).columns):
            values, counts = np.unique(
                column.drop_null().to_numpy(), return_counts=True
            )
            feature = pa.repeat(name, len(values))
            yield pa.record_batch(
                {"feature": feature, "value": values, "copies": counts}
            )

    def count_partition_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            if (num_rows := num_rows + len(batch)) >= rows_per_chunk:
                yield from count_chunk_values(chunk)
                chunk, num_rows = [], 0
        if chunk:
            yield from count_chunk_values(chunk)

    numeric_df = rows.selectExpr(
        *(f"{sql} AS number_{i}" for i, sql in enumerate(numeric_exprs.values()))
    )
    return numeric_df.mapInArrow(
        count_partition_values, "feature string, value double, copies bigint"
    )


def fill_missing_features(
    report_df: DataFrame, features: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Add rows for features missing from a per-feature report, with nulls, or 0 in the ``zero`` columns."""
    features_df = create_local_df(
        report_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return broadcast_join(features_df, report_df, how="left").fillna(0, list(zero))


def compute_quantiles(
    value_counts: ValueCounts, shares: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group, interpolated at zero-based position ``probability * (n - 1)``."""
    bound_exprs = {}
    quantile_exprs = {}
    conditions = []
    for name, probability in shares.items():
        position = f"({double(probability)} * (total_rows - 1))"
        bound_exprs[f"_low_{name}"] = (
            f"min(IF(cum_rows > floor({position}), value, NULL))"
        )
        bound_exprs[f"_high_{name}"] = (
            f"min(IF(cum_rows > ceil({position}), value, NULL))"
        )
        fraction = f"({position} - floor({position}))"
        quantile_exprs[name] = (
            f"_low_{name} + {fraction} * (_high_{name} - _low_{name})"
        )
        conditions.append(
            f"cum_rows > floor({position}) AND cum_rows - row_count <= ceil({position})"
        )
    cumulative_df = value_counts.running(detail=" OR ".join(conditions))
    bounds_df = aggregate_by(
        cumulative_df, value_counts.groups, total_rows="max(total_rows)", **bound_exprs
    )
    return with_sql_columns(bounds_df, quantile_exprs).drop("total_rows", *bound_exprs)


def compute_moments(value_counts: ValueCounts) -> DataFrame:
    """Compute count, sum, range, mean, sample sd and bias-corrected skew and excess kurtosis per feature.

    Values are centered on the mean and scaled by the range before taking powers, which preserves
    precision for values far from zero and avoids overflow on extreme outliers.
    """
    totals_df = aggregate_by(
        value_counts.table,
        ["feature"],
        value_count="sum(row_count)",
        value_sum="sum(value * row_count)",
        max_value="max(value)",
        min_value="min(value)",
    )
    mean_expr = "least(max_value, greatest(min_value, value_sum / value_count))"
    totals_df = with_sql_columns(totals_df, {"mean": mean_expr})
    deviation_expr = "nvl(try_divide(value - mean, max_value - min_value), 0D)"
    moment_exprs = {
        f"s{k}": f"sum(row_count * pow({deviation_expr}, {k})) / value_count"
        for k in range(1, 5)
    }
    moments_df = aggregate_by(
        broadcast_join(value_counts.table, totals_df), totals_df.columns, **moment_exprs
    )
    # s1 is the rounding error of the mean; correct for it to get the true central moments.
    central_moment_exprs = {
        "n": "CAST(value_count AS DOUBLE)",
        "m2": "greatest(s2 - s1 * s1, 0D)",
        "m3": "s3 - 3 * s1 * s2 + 2 * pow(s1, 3)",
        "m4": "s4 - 4 * s1 * s3 + 6 * s1 * s1 * s2 - 3 * pow(s1, 4)",
    }
    return with_sql_columns(moments_df, central_moment_exprs).selectExpr(
        *totals_df.columns,
        "IF(n > 1, (max_value - min_value) * sqrt(m2 * n / (n - 1)), NULL) AS sd",
        "IF(n > 2, try_divide(m3, pow(m2, 1.5)) * sqrt(n * (n - 1)) / (n - 2), NULL) AS skew",
        """IF(n > 3, ((n + 1) * (try_divide(m4, m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)),
              NULL) AS kurtosis""",
    )


def numeric_summary(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature with its moments and exact quartiles, scanning ``rows`` once."""
    value_counts = count_feature_values(rows, features)
    summary_df = broadcast_join(
        compute_moments(value_counts), compute_quantiles(value_counts, QUARTILES)
    )
    return fill_missing_features(summary_df, features, zero=["value_count"]).selectExpr(
        "feature",
        "value_count",
        "value_sum",
        "max_value",
        "min_value",
        "mean",
        "quantile_50 AS median",
        "sd",
        *QUARTILES,
        "skew",
        "kurtosis",
    )


def estimate_quartiles(
    rows: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count and range, and quartiles within ``rank_error``; only sketches are shuffled."""
    probabilities = ", ".join(map(double, QUARTILES.values()))
    estimates_df = aggregate_by(
        melt_numeric(rows, features),
        ["feature"],
        value_count="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        estimates=f"percentile_approx(value, array({probabilities}), {round(2 / rank_error)})",
    )
    quartiles_df = with_sql_columns(
        estimates_df, {name: f"estimates[{i}]" for i, name in enumerate(QUARTILES)}
    )
    return fill_missing_features(
        quartiles_df.drop("estimates"), features, zero=["value_count"]
    )


def estimate_cuts(
    rows: DataFrame, features: Sequence[str], count: int
) -> dict[str, list[float]]:
    """Estimate up to ``count`` ascending cuts per non-empty feature: its minimum and evenly spaced quantiles."""
    probabilities = ", ".join(double(i / count) for i in range(count))
    # Each cut point's rank error is at most 1/20 of the distance to the next one.
    cuts_expr = f"array_distinct(percentile_approx(value, array({probabilities}), {20 * count}))"
    return dict(
        aggregate_by(
            melt_numeric(rows, features), ["feature"], cuts=cuts_expr
        ).collect()
    )


def compute_exact_cuts(
    rows: DataFrame, features: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Compute ascending cuts that split each non-empty feature into at most ``max_bins`` right-closed bins.

    Each distinct value gets its own bin if there are enough bins. Otherwise the cuts are the minimum and
    exact quantiles: an eighth of the bins go to each 1% tail, where rare responders often concentrate, and
    the rest are equal-frequency. The result is independent of row order and partitioning.
    """
    tail_fractions = [
        (digit, 10**power) for power in range(3, 10) for digit in (7, 5, 3, 2, 1)
    ][: max_bins // 8]
    tail_sizes = [
        f"(total_rows * {digit} DIV {scale})" for digit, scale in tail_fractions
    ]
    tail_ranks = [
        *tail_sizes,
        *(f"total_rows - {tail_size}" for tail_size in tail_sizes),
    ]
    equal_freq_bins = max_bins - 1 - len(tail_ranks)
    rows_before = "(cum_rows - row_count)"
    is_tail_cut = " OR ".join(
        [
            "false",
            *(
                f"({rows_before} < {rank} AND {rank} <= cum_rows)"
                for rank in tail_ranks
            ),
        ]
    )
    is_cut = f"""{rows_before} = 0 OR {rows_before} * {equal_freq_bins} DIV total_rows < cum_rows * {equal_freq_bins} DIV total_rows
        OR (least({rows_before}, total_rows - cum_rows) * 100 < total_rows AND {is_tail_cut})"""
    with scratch_scope():
        value_counts = ValueCounts.of(
            partial_value_counts(rows, features), ["feature"], row_count="copies"
        )
        cardinalities = value_counts.table.groupBy("feature").count().collect()
        is_low_cardinality = col("feature").isin(
            [name for name, count in cardinalities if count <= max_bins]
        )
        edges_df = value_counts.table.where(is_low_cardinality).select(
            "feature", "value"
        )
        if (
            max_cardinality := max((count for _, count in cardinalities), default=0)
        ) > max_bins:
            cumulative_df = ValueCounts(
                value_counts.table.where(~is_low_cardinality),
                value_counts.groups,
                max_cardinality,
            ).running(detail=is_cut)
            edges_df = edges_df.union(
                cumulative_df.where(is_cut).select("feature", "value")
            )
        upper_edges = aggregate_by(
            edges_df, ["feature"], ends="sort_array(collect_list(value))"
        ).collect()
    return {name: values[:-1] for name, values in upper_edges}


def find_special_values(value_counts: ValueCounts) -> DataFrame:
    """Find the over-represented values of each non-constant feature, which are often sentinel values.

    There are at most nine per feature. ``five_times_expected`` flags those that also meet the
    stricter rule.
    """
    totals_df = aggregate_by(
        value_counts.table, ["feature"], total="sum(row_count)", level_count="count(*)"
    )
    return (
        broadcast_join(value_counts.table, totals_df)
        .where(f"level_count > 1 AND row_count * {SPECIAL_ONE_IN} > total")
        .selectExpr(
            "feature",
            "value AS special_value",
            "row_count AS value_count",
            "row_count / total AS share",
            "level_count",
            f"""CAST(row_count AS DECIMAL(19)) * level_count > {STRICT_MULTIPLE} * total
                AS five_times_expected""",
        )
    )
