"""Hyperparameter search and model comparison jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from propensity.models.boosting import BoostedTrees
from propensity.models.folds import out_of_fold_scores, pooled_ks
from propensity.models.forest import RandomForest
from propensity.models.learners import Learner, fit_models, build_grid, score_all
from propensity.models.logistic import L1Logistic
from propensity.models.reports import coefficient_report
from propensity.models.search import (
    GridSearch,
    select_best_fit,
    fit_and_evaluate,
    predictions,
)
from propensity.operators.separation import ks_statistic
from propensity.plans.fits import SPARSE_L1, STANDARD_BOOSTED, STANDARD_FOREST
from propensity.plans.tables import KEY, LABEL, Tables
from propensity.runtime import create_local_df, resolve_output_folder
from propensity.sources.csv_files import write_report

L1_GRID = build_grid(L1Logistic, c_value=[0.001, 0.005, 0.02, 0.1, 1.0])
SHORT_L1_GRID = build_grid(L1Logistic, c_value=[0.02, 0.1, 0.5])
FOREST_GRID = build_grid(
    RandomForest,
    depth=[3, 5],
    trees=[20],
    class_weight=["auto", "none"],
    max_features=["sqrt"],
    criterion=["gini", "entropy"],
    min_leaf=[20],
)
LONG_FOREST_GRID = build_grid(
    RandomForest, depth=[1, 2, 3], trees=[3, 5, 7], min_leaf=[10, 20, 40]
)
BOOSTED_GRID = build_grid(
    BoostedTrees,
    eta=[0.1, 0.3],
    max_depth=[2, 4],
    rounds=[10, 20],
    col_sample=[0.8],
    row_sample=[0.8],
    gamma=[0.0],
    min_child_weight=[1.0],
    alpha=[0.0],
    positive_weight=[3.0],
)
PENALTY_GRID = build_grid(
    BoostedTrees,
    eta=[0.3],
    max_depth=[4],
    rounds=[10],
    col_sample=[0.8],
    row_sample=[0.8],
    gamma=[1.0, 10.0],
    min_child_weight=[5.0, 50.0],
    alpha=[0.5, 10.0],
    positive_weight=[3.0],
)


def l1_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a grid search over L1 penalties and select the best model that does not overfit.

    Writes ``ks_scores``, ``val_predictions`` and, if a model is selected, its ``coefficients``.
    """
    tables = Tables(spark, data_dir)
    fits = fit_and_evaluate(L1_GRID, tables.dev, tables.val)
    best_fit = select_best_fit(fits, guarded=True)
    folder = resolve_output_folder(spark, "l1_grid_search", output_dir)
    models = {fit.fit_no: fit.model for fit in fits}
    predictions(models, tables.dev.with_rows(tables.val)).write.parquet(
        f"{folder}/val_predictions"
    )
    if best_fit:
        coefficients_df = coefficient_report(
            spark, best_fit.model, best_fit.learner.c_value
        )
        write_report(coefficients_df, f"{folder}/coefficients")
    results_df = create_local_df(
        spark,
        [
            (
                fit.fit_no,
                fit.learner.c_value,
                fit.dev_ks,
                fit.val_ks,
                fit.passes_guard,
                fit is best_fit,
            )
            for fit in fits
        ],
        "fit_no int, c_value double, dev_ks double, val_ks double, passes_guard boolean, chosen boolean",
    )
    return write_report(results_df, f"{folder}/ks_scores")


def l1_grid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each validation row's response probability for every L1 penalty in the grid."""
    tables = Tables(spark, data_dir)
    with tables.dev.held() as dev:
        models = dict(enumerate(fit_models(L1_GRID, dev)))
    c_value = lit([learner.c_value for learner in L1_GRID])[col("fit_no")]
    return score_all(tables.val, models, [KEY]).select(
        KEY, "fit_no", c_value.alias("c_value"), "score"
    )


def l1_cross_validated_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the L1 penalty by out-of-fold KS on dev, then evaluate only that model on val."""
    tables = Tables(spark, data_dir)
    cv_ks = pooled_ks(out_of_fold_scores(SHORT_L1_GRID, tables.dev, KEY), LABEL)
    valid_fit_nos = sorted(fit_no for fit_no, ks in cv_ks.items() if ks is not None)
    val_ks = {}
    if valid_fit_nos:
        best_fit_no = max(valid_fit_nos, key=cv_ks.get)
        scored_df = SHORT_L1_GRID[best_fit_no].fit(tables.dev).transform(tables.val)
        val_ks[best_fit_no] = ks_statistic(scored_df, label=LABEL).first().ks
    return create_local_df(
        spark,
        [
            (
                fit_no,
                learner.c_value,
                cv_ks.get(fit_no),
                fit_no in val_ks,
                val_ks.get(fit_no),
            )
            for fit_no, learner in enumerate(SHORT_L1_GRID)
        ],
        "fit_no int, c_value double, pooled_ks double, chosen boolean, val_ks double",
    )


def _run_and_save_search(
    tables: Tables, learners: Sequence[Learner], folder: str
) -> DataFrame:
    search = GridSearch(tables.spark, f"{folder}/progress")
    search.run(learners, tables.dev, tables.val)
    return write_report(search.results().drop("run_no"), f"{folder}/ks_scores")


def forest_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a random forest grid search, saving each fit's KS and validation predictions."""
    folder = resolve_output_folder(spark, "forest_grid_search", output_dir)
    return _run_and_save_search(Tables(spark, data_dir), FOREST_GRID, folder)


def boosted_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune boosting learning rate, depth and rounds, saving each fit's KS and validation predictions."""
    folder = resolve_output_folder(spark, "boosted_grid_search", output_dir)
    return _run_and_save_search(Tables(spark, data_dir), BOOSTED_GRID, folder)


def boosted_penalty_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the regularization of boosted trees: ``gamma``, ``min_child_weight`` and ``alpha``."""
    folder = resolve_output_folder(spark, "boosted_penalty_search", output_dir)
    return _run_and_save_search(Tables(spark, data_dir), PENALTY_GRID, folder)


def grid_search_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_saves: int = 0,
) -> DataFrame:
    """Resume a long random forest search from any checkpoint in ``output_dir`` and return its results.

    Progress is checkpointed every 25 fits. The run stops after ``max_saves`` checkpoints (0 for no limit).
    """
    tables = Tables(spark, data_dir)
    search = GridSearch(
        spark,
        f"{resolve_output_folder(spark, 'grid_search_resume', output_dir)}/progress",
    )
    search.run(LONG_FOREST_GRID, tables.dev, tables.val, max_saves or None)
    columns = ["fit_no", "depth", "trees", "min_leaf", "run_no", "dev_ks", "val_ks"]
    return search.results().select(*columns)


def model_family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one model from each family and select the best one that does not overfit."""
    tables = Tables(spark, data_dir)
    fits = fit_and_evaluate(
        [STANDARD_BOOSTED, STANDARD_FOREST, SPARSE_L1], tables.dev, tables.val
    )
    best_fit = select_best_fit(fits, guarded=True)
    return create_local_df(
        spark,
        [(fit.learner.FAMILY, fit.dev_ks, fit.val_ks, fit is best_fit) for fit in fits],
        "family string, dev_ks double, val_ks double, chosen boolean",
    )
