"""Jobs that profile the columns of raw campaigns."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from propensity.operators import distributions, duplicates, profiling
from propensity.operators.columns import union_with_source
from propensity.operators.drift import population_stability
from propensity.plans.tables import KEY, Tables
from propensity.runtime import run_concurrently, create_local_df, resolve_output_folder
from propensity.sources.campaigns import CAMPAIGN
from propensity.sources.catalog import CONTINUOUS
from propensity.sources.csv_files import write_report


def infer_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the kind of every catalog column from its values, separately for each campaign."""
    tables = Tables(spark, data_dir)
    kinds = {
        name: profiling.infer_kinds(df, tables.catalog.listed(df.columns))
        for name, df in tables.campaigns.items()
    }
    return union_with_source(kinds, CAMPAIGN)


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each campaign's columns that have missing values, with their missing-value counts."""
    campaigns = Tables(spark, data_dir).campaigns
    counts = {
        name: profiling.missing_counts(df, df.columns) for name, df in campaigns.items()
    }
    return union_with_source(counts, CAMPAIGN)


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each campaign's columns that are exact duplicates of a later column."""
    campaigns = Tables(spark, data_dir).campaigns
    jobs = [
        functools.partial(duplicates.duplicate_columns, df, df.columns, [KEY])
        for df in campaigns.values()
    ]
    records = [
        (campaign, feature, kept_feature)
        for campaign, duplicate_map in zip(campaigns, run_concurrently(spark, jobs))
        for feature, kept_feature in duplicate_map.items()
    ]
    return create_local_df(
        spark, records, "campaign string, feature string, kept_feature string"
    )


def numeric_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report moments and exact quartiles of the continuous columns across both campaigns."""
    tables = Tables(spark, data_dir)
    summary_df = distributions.numeric_summary(
        tables.stacked, tables.continuous(tables.stacked)
    )
    folder = resolve_output_folder(spark, "numeric_summary", output_dir)
    return write_report(summary_df, f"{folder}/numeric_summary")


def categorical_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the cardinality and mode of the non-continuous catalog columns across both campaigns."""
    tables = Tables(spark, data_dir)
    features = tables.catalog.not_declared(CONTINUOUS, tables.stacked.columns)
    summary_df = profiling.categorical_summary(tables.stacked, features)
    folder = resolve_output_folder(spark, "categorical_summary", output_dir)
    return write_report(summary_df, f"{folder}/categorical_summary")


def features_with_min_levels(
    spark: SparkSession, data_dir: str, min_levels: int = 9
) -> DataFrame:
    """List the earlier campaign's columns that have at least ``min_levels`` levels."""
    tables = Tables(spark, data_dir)
    features = tables.catalog.listed(tables.earlier.columns)
    return profiling.features_with_min_levels(tables.earlier, features, min_levels)


def special_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find over-represented numeric values, such as sentinel values, in the earlier campaign."""
    tables = Tables(spark, data_dir)
    value_counts = distributions.count_feature_values(
        tables.earlier, tables.continuous(tables.earlier)
    )
    return distributions.find_special_values(value_counts)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the continuous columns' quartiles across both campaigns, within 0.1% rank error."""
    tables = Tables(spark, data_dir)
    return distributions.estimate_quartiles(
        tables.stacked, tables.continuous(tables.stacked)
    )


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every catalog column's cardinality across both campaigns, to help choose encodings."""
    tables = Tables(spark, data_dir)
    features = tables.catalog.listed(tables.stacked.columns)
    return profiling.estimate_level_counts(tables.stacked, features)


def campaign_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift (population stability) from the earlier to the later campaign."""
    tables = Tables(spark, data_dir)
    df = tables.stacked
    return population_stability(
        df, f"{CAMPAIGN} = 'B'", tables.continuous(df), tables.categorical(df)
    )
