"""Coefficient, feature importance and gains reports for fitted models."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from propensity.models.logistic import LinearScorer
from propensity.models.trees import TreeScorer
from propensity.operators.gains import gains_table, with_top_decile_ks
from propensity.runtime import create_local_df


def coefficient_report(
    spark: SparkSession, model: LinearScorer, c_value: float
) -> DataFrame:
    """Return each feature's coefficient on its original scale, or 0 if the L1 penalty eliminated it."""
    return create_local_df(
        spark,
        [
            (feature, c_value, coefficient, abs(coefficient), model.intercept)
            for feature, coefficient in model.flat_coefficients.items()
        ],
        "feature string, c_value double, coefficient double, abs_coefficient double, intercept double",
    )


def importance_report(spark: SparkSession, model: TreeScorer) -> DataFrame:
    """Return each feature's fraction of the total split gain, ranked from 1 with ties broken by name."""
    ranked = sorted(model.importances.items(), key=lambda item: (-item[1], item[0]))
    return create_local_df(
        spark,
        [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, 1)
        ],
        "feature string, importance double, importance_rank int",
    )


def gains_report(model: Transformer, df: DataFrame, label: str) -> DataFrame:
    """Return the model's decile gains table for ``df``, with the top-decile KS statistic on every row."""
    return with_top_decile_ks(gains_table(model.transform(df), label=label))
