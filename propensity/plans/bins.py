"""Jobs for supervised, entropy-based binning of continuous features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from propensity.features.binning import BinModel, EntropyBinner
from propensity.features.risk import RiskEncoder
from propensity.functions.literals import quoted
from propensity.operators.columns import (
    MELTED_LABEL,
    with_sql_columns,
    melt,
    aggregate_by,
)
from propensity.operators.lookups import broadcast_join
from propensity.plans.tables import KEY, LABEL, CONTINUOUS_FEATURES, Tables
from propensity.runtime import create_local_df
from propensity.sources.campaigns import CAMPAIGN


def _bin_bounds(spark: SparkSession, model: BinModel) -> DataFrame:
    schema = "feature string, bin_no int, lower_cut double, upper_cut double"
    return create_local_df(spark, model.bins(), schema)


def _aggregate_per_bin(
    model: BinModel, df: DataFrame, passthrough_exprs: list[str], **aggregations: str
) -> DataFrame:
    """Return every bin with its bounds and ``aggregations``, which are null for empty bins."""
    labelled_df = with_sql_columns(df, {MELTED_LABEL: LABEL})
    bin_exprs = {name: quoted(name) for name in model.cuts}
    melted_df = melt(
        model.transform(labelled_df),
        bin_exprs,
        "int",
        [MELTED_LABEL, *passthrough_exprs],
    )
    bin_stats_df = aggregate_by(
        melted_df.withColumnRenamed("value", "bin_no"),
        ["feature", "bin_no"],
        **aggregations,
    )
    bounds_df = _bin_bounds(df.sparkSession, model)
    return broadcast_join(bounds_df, bin_stats_df, ["feature", "bin_no"], "left")


def entropy_bins(
    spark: SparkSession, data_dir: str, feature: str = "utilization"
) -> DataFrame:
    """Bin one feature of the later campaign using cut points fitted on the earlier one.

    ``merged_bin_no`` is the bin number after merging the two highest bins.
    """
    tables = Tables(spark, data_dir)
    model = EntropyBinner([feature], LABEL).fit(tables.earlier)
    binned_df = model.transform(tables.later).selectExpr(
        KEY, f"{quoted(feature)} AS bin_no"
    )
    top_merged_bin = len(model.with_top_merged().cuts[feature]) + 1
    return broadcast_join(binned_df, _bin_bounds(spark, model), "bin_no").selectExpr(
        KEY,
        "bin_no",
        "lower_cut",
        "upper_cut",
        f"least(bin_no, {top_merged_bin}) AS merged_bin_no",
    )


def entropy_bins_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the later campaign's continuous features using cut points fitted on the earlier one."""
    tables = Tables(spark, data_dir)
    model = EntropyBinner(CONTINUOUS_FEATURES, LABEL).fit(tables.earlier)
    return model.transform(tables.later.select(KEY, *CONTINUOUS_FEATURES))


def binned_risk_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the later campaign's continuous features as the response rates of their bins.

    This lets a linear model capture non-monotonic effects and requires no imputation.
    """
    tables = Tables(spark, data_dir)
    stages = [
        EntropyBinner(CONTINUOUS_FEATURES, LABEL),
        RiskEncoder(CONTINUOUS_FEATURES, LABEL, fill_unseen=True),
    ]
    return (
        Pipeline(stages=stages)
        .fit(tables.earlier)
        .transform(tables.later.select(KEY, *CONTINUOUS_FEATURES))
    )


def entropy_bin_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fitted bin's row count and response rate between the earlier and later campaigns."""
    tables = Tables(spark, data_dir)
    model = EntropyBinner(tables.continuous(tables.earlier), LABEL).fit(tables.earlier)
    report_df = _aggregate_per_bin(
        model,
        tables.stacked,
        [f"{CAMPAIGN} = 'A' AS _in_dev"],
        dev_rows="count_if(_in_dev)",
        dev_rate=f"avg(IF(_in_dev, {MELTED_LABEL}, NULL))",
        val_rows="count_if(NOT _in_dev)",
        val_rate=f"avg(IF(_in_dev, NULL, {MELTED_LABEL}))",
    )
    return report_df.fillna(0, ["dev_rows", "val_rows"])


def approx_entropy_bins(
    spark: SparkSession, data_dir: str, max_candidates: int = 100
) -> DataFrame:
    """Fit entropy bins from a limited set of candidate thresholds, for high-cardinality columns.

    Returns every bin with its bounds and its exact counts and response rate in the earlier campaign.
    """
    tables = Tables(spark, data_dir)
    binner = EntropyBinner(
        tables.continuous(tables.earlier), LABEL, max_candidates=max_candidates
    )
    report_df = _aggregate_per_bin(
        binner.fit(tables.earlier),
        tables.earlier,
        [],
        row_count="count(*)",
        positives=f"count_if({MELTED_LABEL} = 1)",
        rate=f"avg({MELTED_LABEL})",
    )
    return report_df.fillna(0, ["row_count", "positives"])
