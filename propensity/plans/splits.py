"""Jobs that split campaigns into samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.features.risk import CombinedRiskEncoder
from propensity.operators import sampling
from propensity.operators.columns import (
    select_columns,
    response_counts,
    separate_label,
    aggregate_by,
)
from propensity.operators.ordering import ValueCounts
from propensity.operators.sampling import SAMPLE
from propensity.operators.separation import ks_of_tally
from propensity.plans.tables import CAMPAIGN_KEYS, KEY, LABEL, Tables
from propensity.runtime import resolve_output_folder, materialize
from propensity.sources.parquet_files import write_table


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 10
) -> DataFrame:
    """Randomly assign exactly 80% of the combined campaign rows to 'dev' and the rest to 'val'.

    Writes the full ``rows`` and a separate ``labels`` table, both partitioned by sample.
    """
    split_df = sampling.holdout_split(
        Tables(spark, data_dir).stacked, CAMPAIGN_KEYS, seed=seed
    )
    folder = resolve_output_folder(spark, "holdout_split", output_dir)
    saved_df = write_table(split_df, f"{folder}/rows", [SAMPLE])
    _, labels_df = separate_label(saved_df, [*CAMPAIGN_KEYS, SAMPLE], LABEL)
    return write_table(labels_df, f"{folder}/labels", [SAMPLE]).withColumnRenamed(
        LABEL, "label"
    )


def four_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 100
) -> DataFrame:
    """Split the combined campaign rows 40/20/20/20 into 'dev', 'profile', 'val1' and 'val2'.

    Writes the full ``rows``, partitioned by sample.
    """
    split_df = sampling.four_way_split(
        Tables(spark, data_dir).stacked, CAMPAIGN_KEYS, seed=seed
    )
    folder = resolve_output_folder(spark, "four_way_split", output_dir)
    saved_df = write_table(split_df, f"{folder}/rows", [SAMPLE])
    return saved_df.selectExpr(*CAMPAIGN_KEYS, f"{LABEL} AS label", SAMPLE)


def kfold_split(
    spark: SparkSession, data_dir: str, held_out: int = 2, seed: int = 10
) -> DataFrame:
    """Randomly assign the combined campaign rows to five folds and hold one fold out."""
    return sampling.kfold_split(
        Tables(spark, data_dir).labels(), CAMPAIGN_KEYS, held_out, seed=seed
    )


def sample_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign rows outside the test group, i.e. not scored by any challenger model."""
    tables = Tables(spark, data_dir)
    test_group_df = tables.of_standing(tables.deliveries, "challenger")
    return sampling.exclude_sample(tables.labels(), test_group_df, CAMPAIGN_KEYS)


def holdout_risk_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a combined segment and channel risk encoding on dev and report its KS on dev and val."""
    features = ["segment", "channel"]
    df = select_columns(Tables(spark, data_dir).earlier, [KEY, *features, LABEL])
    split_df = sampling.holdout_split(df, [KEY])
    encoder = CombinedRiskEncoder(features, LABEL, "value").fit(
        split_df.where(f"{SAMPLE} = 'dev'")
    )
    counts_df = materialize(
        response_counts(encoder.transform(split_df), [SAMPLE, "value"], LABEL)
    )
    totals_df = aggregate_by(
        counts_df,
        [SAMPLE],
        row_count="sum(row_count)",
        positives="sum(positives)",
        unscored="sum(IF(value IS NULL, row_count, 0))",
    )
    ks_df = ks_of_tally(ValueCounts(counts_df.where("value IS NOT NULL"), [SAMPLE]))
    return totals_df.join(ks_df.select(SAMPLE, "ks"), SAMPLE, "left")
