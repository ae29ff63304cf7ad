"""Jobs that screen features for predictive power before model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.operators import response
from propensity.plans.tables import LABEL, Tables


def level_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the earlier campaign's risk tables: row count, positive count and response rate per level."""
    tables = Tables(spark, data_dir)
    features = tables.categorical(tables.earlier)
    return response.with_rate(response.level_counts(tables.earlier, features, LABEL))


def binned_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response rate in ten equal-width bins of every continuous feature."""
    tables = Tables(spark, data_dir)
    return response.binned_response(
        tables.earlier, tables.continuous(tables.earlier), LABEL
    )


def response_monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monotonicity of the response rate across each continuous feature's bins."""
    tables = Tables(spark, data_dir)
    return response.monotonicity(
        tables.earlier, tables.continuous(tables.earlier), LABEL
    )


def feature_ks_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate KS statistic of each continuous feature, in both directions."""
    tables = Tables(spark, data_dir)
    return response.feature_ks(tables.earlier, tables.continuous(tables.earlier), LABEL)


def pair_risk_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categorical feature pairs whose joint risk table generalises to the later campaign."""
    tables = Tables(spark, data_dir)
    return response.pair_ks(
        tables.earlier, tables.later, tables.categorical(tables.earlier), LABEL
    )
