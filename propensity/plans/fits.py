"""Jobs that fit a single model and report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.functions.literals import double
from propensity.models.boosting import BoostedTrees
from propensity.models.folds import out_of_fold_scores, pooled_ks
from propensity.models.forest import RandomForest
from propensity.models.learners import Learner
from propensity.models.logistic import L1Logistic
from propensity.models.reports import (
    coefficient_report,
    gains_report,
    importance_report,
)
from propensity.models.samples import Sample, with_class_weights
from propensity.operators.columns import union_with_source
from propensity.operators.sampling import SAMPLE
from propensity.plans.tables import KEY, LABEL, Tables
from propensity.runtime import resolve_output_folder
from propensity.sources.csv_files import write_csv, write_report

# Default hyperparameters for each model family, used when no search is run.
STANDARD_L1 = L1Logistic(c_value=0.1)
SPARSE_L1 = L1Logistic(c_value=0.02)
STANDARD_FOREST = RandomForest(depth=5, trees=50, criterion="entropy", min_leaf=20)
STANDARD_BOOSTED = BoostedTrees(
    eta=0.2, max_depth=3, rounds=20, col_sample=0.8, row_sample=0.8, positive_weight=3.0
)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the dev rows, giving both classes the same total weight."""
    labels_df = Tables(spark, data_dir).dev.rows.selectExpr(KEY, f"{LABEL} AS label")
    return with_class_weights(labels_df, "label")


def l1_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the coefficients of a sparse L1 model, showing which are shrunk to zero."""
    model = SPARSE_L1.fit(Tables(spark, data_dir).dev)
    output_path = resolve_output_folder(spark, "l1_coefficients", output_dir)
    return write_report(
        coefficient_report(spark, model, SPARSE_L1.c_value),
        f"{output_path}/coefficients",
    )


def forest_importances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report random forest feature importances as shares of the total entropy reduction."""
    model = STANDARD_FOREST.fit(Tables(spark, data_dir).dev)
    output_path = resolve_output_folder(spark, "forest_importances", output_dir)
    return write_report(importance_report(spark, model), f"{output_path}/importances")


def boosted_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report boosted tree feature importances as shares of the total split gain."""
    return importance_report(spark, STANDARD_BOOSTED.fit(Tables(spark, data_dir).dev))


def _holdout_gains(tables: Tables, learner: Learner) -> DataFrame:
    return gains_report(learner.fit(tables.dev), tables.val, LABEL)


def gains_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout gains table for an L1 logistic model."""
    return _holdout_gains(Tables(spark, data_dir), STANDARD_L1)


def gains_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout gains table for a random forest."""
    return _holdout_gains(Tables(spark, data_dir), STANDARD_FOREST)


def gains_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout gains table for boosted trees."""
    return _holdout_gains(Tables(spark, data_dir), STANDARD_BOOSTED)


def _out_of_fold(tables: Tables, learner: Learner, output_dir: str | None) -> DataFrame:
    combined_df = union_with_source({"dev": tables.dev.rows, "val": tables.val}, SAMPLE)
    scores_df = out_of_fold_scores(
        [learner], Sample.of(combined_df, LABEL, [SAMPLE, KEY]), KEY
    )
    ks_literal = double(pooled_ks(scores_df, LABEL).get(0))
    predictions_df = scores_df.selectExpr(
        SAMPLE, KEY, "fold", f"{LABEL} AS label", "score", f"{ks_literal} AS pooled_ks"
    )
    output_path = resolve_output_folder(
        tables.spark, f"out_of_fold_{learner.FAMILY}", output_dir
    )
    write_csv(predictions_df, f"{output_path}/predictions")
    return predictions_df


def out_of_fold_l1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold scores and pooled KS from 5-fold L1 logistic regression on dev and val."""
    return _out_of_fold(Tables(spark, data_dir), STANDARD_L1, output_dir)


def out_of_fold_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold scores and pooled KS from a 5-fold random forest on dev and val."""
    return _out_of_fold(Tables(spark, data_dir), STANDARD_FOREST, output_dir)
