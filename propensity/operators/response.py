"""Response statistics by feature, used for feature screening and encoding."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from propensity.functions.literals import quoted
from propensity.functions.values import as_level
from propensity.operators.columns import (
    MELTED_LABEL,
    with_sql_columns,
    build_column_exprs,
    melt_categorical,
    melt_numeric,
    response_counts,
    aggregate_by,
)
from propensity.operators.distributions import (
    fill_missing_features,
    count_feature_values,
)
from propensity.operators.lookups import broadcast_join
from propensity.operators.ordering import ValueCounts
from propensity.operators.separation import ks_both_directions, ks_of_tally
from propensity.runtime import create_local_df, ensure_min_partitions, materialize


def level_counts(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Build the risk tables: ``row_count`` and ``positives`` per ``feature`` and ``level_value``."""
    melted = melt_categorical(df, features, label).withColumnRenamed(
        "value", "level_value"
    )
    return response_counts(melted, ["feature", "level_value"], MELTED_LABEL)


def with_rate(counts: DataFrame) -> DataFrame:
    """Add the response ``rate`` to a table of ``row_count`` and ``positives``."""
    return with_sql_columns(counts, {"rate": "positives / row_count"})


def binned_response(
    df: DataFrame, features: Sequence[str], label: str, num_bins: int = 10
) -> DataFrame:
    """Compute the response rate in each non-empty equal-width bin of each feature.

    Bins are numbered from 1 and closed on the left; the last also includes the maximum.
    """
    melted = melt_numeric(df, features, label)
    ranges = aggregate_by(melted, ["feature"], low="min(value)", high="max(value)")
    bin_index = f"floor(({num_bins} * (value - low)) / (high - low))"
    bin_no = f"IF(high = low, 1, 1 + int(least({bin_index}, {num_bins - 1})))"
    binned = with_sql_columns(broadcast_join(melted, ranges), {"bin_no": bin_no})
    counts = response_counts(binned, ["feature", "bin_no", "low", "high"], MELTED_LABEL)
    left_edge = f"IF(bin_no = 1, low, low + (bin_no - 1) * (high - low) / {num_bins}) AS left_edge"
    return with_rate(
        counts.selectExpr("feature", "bin_no", left_edge, "row_count", "positives")
    )


def monotonicity(
    df: DataFrame, features: Sequence[str], label: str, num_bins: int = 10
) -> DataFrame:
    """Compute each feature's absolute Spearman correlation between bin order and response rate.

    Features near 1 can be used in a linear model as is; lower values call for binning.
    """
    rank_exprs = {
        "place": "row_number() OVER (PARTITION BY feature ORDER BY bin_no)",
        # Tied rates get the average of their first and last rank.
        "rate_rank": """(rank() OVER (PARTITION BY feature ORDER BY rate)
                         + count(*) OVER (PARTITION BY feature ORDER BY rate)) / 2""",
    }
    correlation = "try_divide(covar_pop(place, rate_rank), sqrt(var_pop(place) * var_pop(rate_rank)))"
    report = aggregate_by(
        with_sql_columns(binned_response(df, features, label, num_bins), rank_exprs),
        ["feature"],
        bin_count="int(count(*))",
        monotonicity=f"IF(abs({correlation}) > 1, 1D, abs({correlation}))",
    )
    return fill_missing_features(report, features, zero=["bin_count"])


def feature_ks(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute the KS of each feature used as a score, as is (``ks_high``) and negated (``ks_low``)."""
    report = ks_both_directions(count_feature_values(df, features, label))
    report = report.withColumnRenamed("row_count", "value_count")
    return fill_missing_features(report, features, zero=["value_count", "positives"])


def pair_ks(
    dev_df: DataFrame, val_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute the KS of each feature pair, scored by its joint risk table from ``dev_df``.

    All rows with the same two levels get the same score, so both samples are aggregated to counts
    per pair of levels in one pass, avoiding a row-level join to the risk tables.
    """
    feature_names = sorted(set(features), key=str.encode)
    pairs = list(itertools.combinations(range(len(feature_names)), 2))
    pair_names = create_local_df(
        dev_df.sparkSession,
        [
            (pair_no, feature_names[i], feature_names[j])
            for pair_no, (i, j) in enumerate(pairs)
        ],
        "pair_no int, feature_1 string, feature_2 string",
    )
    counts = materialize(_pair_counts(dev_df, val_df, feature_names, pairs, label))
    coverage = aggregate_by(
        counts,
        ["pair_no"],
        combinations="count_if(dev_rows > 0)",
        val_unscored="sum(IF(dev_rows = 0, val_rows, 0))",
    )
    scored = counts.where("dev_rows > 0").selectExpr(
        "pair_no",
        "dev_goods / dev_rows AS value",
        "stack(2, true, dev_rows, dev_goods, false, val_rows, val_goods) AS (in_dev, copies, goods)",
    )
    ks_by_pair = aggregate_by(
        ks_of_tally(ValueCounts.of(scored, ["pair_no", "in_dev"], "copies", "goods")),
        ["pair_no"],
        dev_ks="max(IF(in_dev, ks, NULL))",
        val_ks="max(IF(in_dev, NULL, ks))",
    )
    report = pair_names.join(coverage, "pair_no", "left").join(
        ks_by_pair, "pair_no", "left"
    )
    return report.fillna(0, ["combinations", "val_unscored"]).select(
        "feature_1", "feature_2", "combinations", "dev_ks", "val_unscored", "val_ks"
    )


def _pair_counts(
    dev_df: DataFrame,
    val_df: DataFrame,
    features: list[str],
    pairs: list[tuple[int, int]],
    label: str,
) -> DataFrame:
    def select_levels(df: DataFrame, in_dev: bool) -> DataFrame:
        level_exprs = build_column_exprs(df, features, as_level).values()
        columns = [f"{sql} AS level_{i}" for i, sql in enumerate(level_exprs)]
        return df.selectExpr(
            f"{in_dev} AS in_dev", f"{quoted(label)} = 1 AS good", *columns
        )

    pair_structs = ", ".join(
        f"struct({pair_no}, level_{i} AS first_level, level_{j} AS second_level)"
        for pair_no, (i, j) in enumerate(pairs)
    )
    struct_type = "STRUCT<pair_no: INT, first_level: STRING, second_level: STRING>"
    exploded = ensure_min_partitions(
        select_levels(dev_df, True).union(select_levels(val_df, False))
    ).selectExpr(
        "in_dev", "good", f"inline(CAST(array({pair_structs}) AS ARRAY<{struct_type}>))"
    )
    return aggregate_by(
        exploded,
        ["pair_no", "first_level", "second_level"],
        dev_rows="count_if(in_dev)",
        dev_goods="count_if(in_dev AND good)",
        val_rows="count_if(NOT in_dev)",
        val_goods="count_if(NOT in_dev AND good)",
    )
