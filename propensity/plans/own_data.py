"""Jobs that run on user-supplied tables, column roles and hyperparameter grids."""

from __future__ import annotations

import dataclasses
import functools
import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from propensity.features.preparation import Preparation
from propensity.functions.literals import double, quoted
from propensity.functions.values import as_number
from propensity.models.boosting import BoostedTrees
from propensity.models.forest import RandomForest
from propensity.models.learners import Learner, build_grid
from propensity.models.logistic import L1Logistic, LinearScorer
from propensity.models.reports import coefficient_report
from propensity.models.samples import Sample
from propensity.models.search import (
    FitResult,
    select_best_fit,
    fit_and_evaluate,
    results_table,
)
from propensity.operators.columns import (
    with_sql_columns,
    validate_required_columns,
    union_with_source,
)
from propensity.operators.sampling import SAMPLE, holdout_split
from propensity.plans.tables import KEY, Tables
from propensity.runtime import run_concurrently, resolve_output_folder, stored_briefly
from propensity.sources.csv_files import (
    read_csv,
    replacing,
    write_csv,
    write_report,
    write_reports,
)
from propensity.sources.parquet_files import write_table

Settings = Mapping[str, Sequence]

L1_SETTINGS = {"c_value": [0.01, 0.3]}
FOREST_SETTINGS = {"depth": [4, 6], "trees": [30], "min_leaf": [25]}
BOOSTED_SETTINGS = {"eta": [0.15, 0.4], "max_depth": [3], "rounds": [15]}


def own_table_to_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "campaign_a",
    key: str = KEY,
    label: str = "has_card",
    numeric: Sequence[str] = ("age", "income", "credit_limit", "spend_1"),
    categorical: Sequence[str] = ("segment", "home_status"),
    c_values: Sequence[float] = (0.003, 0.03, 0.3),
) -> DataFrame:
    """Select an L1 model for any table with a nullable binary label, and score all its rows.

    Labelled rows are split 80/20 into 'dev' and 'val', and the rest are tagged 'unlabelled'.
    Preprocessing and models are fitted on dev, and the penalty is selected on val. Writes
    ``ks_scores``, ``coefficients`` and ``scores``, in which the key is renamed to ``row_id``.
    """
    learners = build_grid(L1Logistic, c_value=sorted(c_values))
    if not learners:
        raise ValueError("At least one C value is needed")
    df, aliases = _select_with_aliases(
        Tables(spark, data_dir), table, key, label, [*numeric, *categorical]
    )
    labelled_df = holdout_split(df.where("label IS NOT NULL"), [KEY])
    split_df = labelled_df.unionByName(
        with_sql_columns(df.where("label IS NULL"), {SAMPLE: "'unlabelled'"})
    )
    feature_groups = (
        [aliases[name] for name in dict.fromkeys(columns)]
        for columns in (numeric, categorical)
    )
    preparation = Preparation(*feature_groups, "label", flag_missing=False).fit(
        labelled_df.where(f"{SAMPLE} = 'dev'")
    )

    folder = resolve_output_folder(spark, "own_table_to_model", output_dir)
    with stored_briefly(preparation.transform(split_df), [SAMPLE]) as prepared_df:
        dev, val = (
            prepared_df.where(f"{SAMPLE} = '{name}'") for name in ("dev", "val")
        )
        fits = fit_and_evaluate(
            learners, Sample(dev, list(preparation.outputs), "label", [KEY]), val
        )
        best = select_best_fit(fits) or fits[0]
        best_fit_exprs = [
            f"{double(best.learner.c_value)} AS c_value",
            f"{double(best.val_ks)} AS val_ks",
        ]
        scored_df = best.model.transform(prepared_df).selectExpr(
            KEY, "label", SAMPLE, "score", *best_fit_exprs
        )
        written_df = write_table(scored_df, f"{folder}/scores")
    coefficients = {
        name: best.model.coefficients.get(alias, 0.0) for name, alias in aliases.items()
    }
    report_df = coefficient_report(
        spark, LinearScorer(coefficients, best.model.intercept), best.learner.c_value
    )
    write_reports(
        {"ks_scores": results_table(spark, fits), "coefficients": report_df}, folder
    )
    return written_df


def search_from_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dev_table: str = "model_dev",
    val_table: str = "model_val",
    key: str = KEY,
    label: str = "homeowner",
    features: Sequence[str] = (
        "affluence_index",
        "credit_index",
        "age_index",
        "debt_index",
        "urban_index",
        "has_loan",
    ),
    l1: Settings = L1_SETTINGS,
    forest: Settings = FOREST_SETTINGS,
    boosted: Settings = BOOSTED_SETTINGS,
) -> DataFrame:
    """Run a grid search per model family on any two samples, and export the holdout predictions.

    A grid maps each hyperparameter to its candidate values, and an empty grid skips the family.
    Writes ``exports/<family>/ks_scores`` and ``val_predictions``, a CSV table with the key and one
    column per fit. A rerun overwrites the exports. Returns the predictions read back from CSV.
    """
    settings = {L1Logistic: l1, RandomForest: forest, BoostedTrees: boosted}
    grids = {
        family.FAMILY: _build_grid(family, param_grid)
        for family, param_grid in settings.items()
        if param_grid
    }
    if not grids or not all(grids.values()) or not features:
        raise ValueError(
            "A search needs features, a grid, and at least one choice for each setting"
        )
    tables = Tables(spark, data_dir)
    (dev, _), (val, _) = (
        _select_with_aliases(tables, name, key, label, features)
        for name in (dev_table, val_table)
    )
    learners = list(itertools.chain(*grids.values()))
    fit_iter = iter(
        fit_and_evaluate(
            learners, Sample.of(dev.where("label IS NOT NULL"), "label", [KEY]), val
        )
    )
    results = {
        family: [
            dataclasses.replace(next(fit_iter), fit_no=fit_no)
            for fit_no in range(len(grid))
        ]
        for family, grid in grids.items()
    }

    folder = (
        f"{resolve_output_folder(spark, 'search_from_settings', output_dir)}/exports"
    )
    with replacing(spark, folder) as staging_dir:
        jobs = [
            functools.partial(
                _export_results, results[name], val, key, f"{staging_dir}/{name}"
            )
            for name in results
        ]
        schemas = dict(zip(results, run_concurrently(spark, jobs)))
    exports = {
        name: read_csv(spark, f"{folder}/{name}/val_predictions", schemas[name])
        for name in results
    }
    return union_with_source(
        {
            name: _melt_predictions(exports[name], fits)
            for name, fits in results.items()
        },
        "family",
    )


def _select_with_aliases(
    tables: Tables, table: str, key: str, label: str, features: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the required columns, aliased to avoid name collisions, and the feature-to-alias mapping."""
    df = tables.read(table)
    validate_required_columns(df, [key, label, *features], f"The table {table}")
    if label in features:
        raise ValueError(f"The label {label} cannot also be a feature")
    aliases = {
        name: f"feature_{index}" for index, name in enumerate(dict.fromkeys(features))
    }
    feature_exprs = (f"{quoted(name)} AS {alias}" for name, alias in aliases.items())
    key_and_label_exprs = (
        f"{quoted(key)} AS {KEY}",
        f"{_binary_label_expr(df.schema[label])} AS label",
    )
    return df.selectExpr(*key_and_label_exprs, *feature_exprs), aliases


def _binary_label_expr(field: StructField) -> str:
    """Return a SQL expression that parses a 0/1 label and maps any other value to null."""
    if isinstance(field.dataType, StringType):
        return f"CASE {quoted(field.name)} WHEN '0' THEN 0 WHEN '1' THEN 1 END"
    return f"CASE {as_number(field)} WHEN 0 THEN 0 WHEN 1 THEN 1 END"


def _build_grid(family: type[Learner], param_grid: Settings) -> list[Learner]:
    """Build the learner grid, converting list values (e.g. class weights) to tuples, which JSON lacks."""
    normalized_grid = {
        name: [tuple(value) if isinstance(value, list) else value for value in values]
        for name, values in param_grid.items()
    }
    return build_grid(family, **normalized_grid)


def _export_results(
    fits: Sequence[FitResult], val: DataFrame, key: str, folder: str
) -> StructType:
    """Write one family's KS table and wide-format predictions, and return the predictions schema."""
    prefix = "score" if key.lower().startswith("fit_") else "fit"
    models = {f"{prefix}_{fit.fit_no}": fit.model for fit in fits}
    wide_df = (
        fits[0].model.with_scores(val, models).select(KEY, *models).toDF(key, *models)
    )
    write_csv(wide_df, f"{folder}/val_predictions")
    write_report(results_table(val.sparkSession, fits), f"{folder}/ks_scores")
    return wide_df.schema


def _melt_predictions(wide_df: DataFrame, fits: Sequence[FitResult]) -> DataFrame:
    key, *columns = map(quoted, wide_df.columns)
    stack_args = ", ".join(
        f"{fit.fit_no}, {column}, {double(fit.val_ks)}"
        for fit, column in zip(fits, columns)
    )
    long_df = wide_df.selectExpr(
        f"{key} AS {KEY}",
        f"stack({len(fits)}, {stack_args}) AS (fit_no, score, val_ks)",
    )
    return long_df.select("fit_no", KEY, "score", "val_ks")
