"""Feature drift between a baseline population and a later one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from propensity.functions.values import as_level, as_number
from propensity.operators.columns import (
    with_sql_columns,
    build_column_exprs,
    melt,
    melt_numeric,
    aggregate_by,
)
from propensity.operators.gains import decile_edges, with_deciles
from propensity.operators.lookups import broadcast_join
from propensity.runtime import materialize_and_release, create_local_df, materialize


def population_stability(
    df: DataFrame, is_later: str, continuous: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Return each feature's ``kind``, ``bin_count``, ``unseen_rows`` and population stability index ``psi``.

    The SQL predicate ``is_later`` separates later rows from the baseline. Categorical features get one bin
    per level, continuous features use exact baseline deciles, and missing values get their own bin. Each
    non-empty bin is smoothed by adding 0.5 to both counts, so unseen levels give a finite PSI. ``unseen_rows``
    counts the later rows in bins with no baseline rows. ``psi`` is null if either population is empty.
    """
    spark = df.sparkSession
    feature_kinds = dict.fromkeys(categorical, "categorical") | dict.fromkeys(
        continuous, "continuous"
    )
    id_exprs = [f"{is_later} AS _later"]
    edges = decile_edges(
        melt_numeric(df.where(f"NOT ({is_later})"), continuous), ["feature"], "value"
    )
    numeric_df = with_deciles(
        melt(df, build_column_exprs(df, continuous, as_number), "double", id_exprs),
        edges,
        "value",
    )
    binned_df = with_sql_columns(
        numeric_df, {"value": "IF(value IS NULL, NULL, string(nvl(decile, 0)))"}
    ).drop("decile")
    categorical_only = [name for name in categorical if name not in continuous]
    long_df = binned_df.unionByName(
        melt(df, build_column_exprs(df, categorical_only, as_level), "string", id_exprs)
    )

    def compute_psi() -> DataFrame:
        counts_df = materialize(
            aggregate_by(
                long_df,
                ["feature", "value"],
                a="count_if(NOT _later)",
                b="count_if(_later)",
            )
        )
        totals_df = aggregate_by(
            counts_df, ["feature"], bin_count="count(*)", all_a="sum(a)", all_b="sum(b)"
        )
        expected, actual = (
            f"(({count_col} + 0.5D) / (nullif(all_{count_col}, 0) + 0.5D * bin_count))"
            for count_col in "ab"
        )
        return aggregate_by(
            broadcast_join(counts_df, totals_df),
            ["feature", "bin_count"],
            unseen_rows="sum(IF(a = 0, b, 0))",
            psi=f"sum(({actual} - {expected}) * ln({actual} / {expected}))",
        )

    features_df = create_local_df(
        spark, feature_kinds.items(), "feature string, kind string"
    )
    report_df = broadcast_join(
        features_df, materialize_and_release(spark, compute_psi), how="left"
    )
    return report_df.fillna(0, ["bin_count", "unseen_rows"])
