"""End-to-end jobs that combine several pipeline stages."""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_uppercase

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from propensity.features.one_hot import VECTOR, OneHotEncoder
from propensity.features.preparation import Preparation
from propensity.functions.literals import double, quoted
from propensity.models.forest import RandomForest
from propensity.models.learners import build_grid
from propensity.models.logistic import L1Logistic
from propensity.models.reports import (
    coefficient_report,
    gains_report,
    importance_report,
)
from propensity.models.samples import Sample
from propensity.models.search import select_best_fit, fit_and_evaluate, results_table
from propensity.operators.columns import (
    melt,
    select_columns,
    validate_required_columns,
    union_with_source,
    aggregate_by,
)
from propensity.operators.sampling import FOUR_WAY_SAMPLES, SAMPLE, four_way_split
from propensity.operators.separation import ks_statistic
from propensity.plans.fits import STANDARD_L1
from propensity.plans.tables import KEY, LABEL, Tables
from propensity.runtime import (
    CODEGEN_SETTINGS,
    run_concurrently,
    create_local_df,
    resolve_output_folder,
    session_settings,
    materialize,
    stored_briefly,
)
from propensity.sources.campaigns import CAMPAIGN, load_campaigns
from propensity.sources.catalog import CATEGORICAL, CONTINUOUS, Catalog
from propensity.sources.csv_files import write_csv, write_reports
from propensity.sources.parquet_files import write_table

# Baseline hyperparameters: inverse L1 regularisation strengths, forest depths, tree count and minimum leaf size.
BASELINE_C_VALUES = [
    0.001,
    0.0025,
    0.0035,
    0.0045,
    0.005,
    0.0055,
    0.0065,
    0.0075,
    0.01,
    0.02,
]
BASELINE_DEPTHS = [2, 3, 4, 5]
BASELINE_TREES = 500
BASELINE_MIN_LEAF = 10_000

SCORECARD_CONTINUOUS = ["age", "income", "utilization", "months_inactive", "spend_4"]
SCORECARD_CATEGORICAL = ["channel", "segment", "region_code"]


def baseline_recipe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop duplicate features, search the fixed L1 and forest grids, and select the best fit of each.

    Writes ``l1_ks_scores``, ``l1_coefficients``, ``forest_ks_scores`` and ``forest_importances``.
    """
    tables = Tables(spark, data_dir)
    dev = tables.dev.without_duplicate_features()
    min_leaf = _baseline_min_leaf(dev.rows.count())
    l1_grid = build_grid(L1Logistic, c_value=BASELINE_C_VALUES)
    forest_grid = build_grid(
        RandomForest, depth=BASELINE_DEPTHS, trees=[BASELINE_TREES], min_leaf=[min_leaf]
    )
    fits = fit_and_evaluate([*l1_grid, *forest_grid], dev, tables.val)
    l1_fits = fits[: len(l1_grid)]
    forest_fits = fits[len(l1_grid) :]

    reports = {
        "l1_ks_scores": results_table(spark, l1_fits),
        "forest_ks_scores": results_table(spark, forest_fits),
    }
    best_fit_numbers = []
    if best := select_best_fit(l1_fits):
        reports["l1_coefficients"] = coefficient_report(
            spark, best.model, best.learner.c_value
        )
        best_fit_numbers.append(best.fit_no)
    if best := select_best_fit(forest_fits):
        reports["forest_importances"] = importance_report(spark, best.model)
        best_fit_numbers.append(best.fit_no)
    write_reports(reports, resolve_output_folder(spark, "baseline_recipe", output_dir))
    return results_table(spark, fits).select(
        "fit_no",
        lit([fit.learner.FAMILY for fit in fits])[col("fit_no")].alias("family"),
        "c_value",
        "depth",
        lit(len(dev.features)).alias("feature_count"),
        "dev_ks",
        "val_ks",
        col("fit_no").isin(best_fit_numbers).alias("chosen"),
    )


def _baseline_min_leaf(rows: int) -> int:
    """Return ``BASELINE_MIN_LEAF``, or 10% of the row count if the sample is too small for five such leaves."""
    return (
        BASELINE_MIN_LEAF
        if rows >= 5 * BASELINE_MIN_LEAF
        else max(math.ceil(rows / 10), 1)
    )


def campaign_to_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaigns: Sequence[str] = ("campaign_a", "campaign_b"),
    catalog: str = "feature_catalog",
    key: str = KEY,
    label: str = LABEL,
    c_values: Sequence[float] = (0.02, 0.1, 0.5),
) -> DataFrame:
    """Train, select, save and evaluate an L1 model from raw campaigns.

    Preprocessing is fitted on the profile sample, models are fitted on dev and selected on val1, and
    val2 is held out for final evaluation. Writes the ``prepared`` samples, in which the campaigns
    are named A, B, ... in the given order, the ``model`` (a ``PipelineModel`` for raw rows),
    ``ks_scores``, ``coefficients`` and ``val2_gains``.
    """
    tables = Tables(spark, data_dir)
    learners = build_grid(L1Logistic, c_value=sorted(c_values))
    folder = resolve_output_folder(spark, "campaign_to_model", output_dir)
    feature_catalog = Catalog.from_table(tables.read(catalog))
    keys = [CAMPAIGN, key]
    df = load_campaigns(
        {_index_to_letters(i): tables.read(name) for i, name in enumerate(campaigns)},
        feature_catalog,
        key,
    )
    validate_required_columns(df, [label], "The catalog")
    candidates = [name for name in df.columns if name not in (*keys, label)]
    continuous, categorical = (
        feature_catalog.declared(kind, candidates) for kind in (CONTINUOUS, CATEGORICAL)
    )

    # Keep one writer open per sample partition to avoid sorting the wide rows before the write.
    writer_settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(len(FOUR_WAY_SAMPLES) + 1)
    }
    with session_settings(spark, CODEGEN_SETTINGS | writer_settings):
        split_df = four_way_split(
            select_columns(df, [*keys, *continuous, *categorical, label]), keys
        )
        # Materialise only the profile sample, since no other sample is read repeatedly in raw form.
        with stored_briefly(_sample(split_df, "profile")) as profile_df:
            preparation = Preparation(
                continuous, categorical, label, flag_special_values=True
            ).fit(profile_df)
            features = list(preparation.outputs)
            transformed_df = select_columns(
                preparation.transform(split_df), [*keys, *features, label, SAMPLE]
            )
            prepared_df = write_table(transformed_df, f"{folder}/prepared", [SAMPLE])

        dev = Sample(_sample(prepared_df, "dev"), features, label, keys)
        fits = fit_and_evaluate(
            learners, dev.without_duplicate_features(), _sample(prepared_df, "val1")
        )
        # If val1 yields no best fit, fall back to the most strongly regularised one as the safest choice.
        best = select_best_fit(fits) or fits[0]
        reports = {
            "ks_scores": results_table(spark, fits),
            "coefficients": coefficient_report(spark, best.model, best.learner.c_value),
            "val2_gains": gains_report(best.model, _sample(prepared_df, "val2"), label),
        }
        ks_df, *_ = run_concurrently(
            spark,
            [
                lambda: ks_statistic(
                    best.model.transform(prepared_df), [SAMPLE], label=label
                ),
                lambda: PipelineModel([preparation, best.model]).save(
                    f"{folder}/model"
                ),
                lambda: write_reports(reports, folder),
            ],
        )
    records = [(name, best.learner.c_value) for name in FOUR_WAY_SAMPLES]
    report_df = create_local_df(
        spark, records, f"{SAMPLE} string, c_value double"
    ).join(ks_df, SAMPLE, "left")
    count_columns = ["row_count", "positives"]
    return report_df.fillna(0, count_columns).select(
        SAMPLE, *count_columns, "c_value", "ks"
    )


def _index_to_letters(place: int) -> str:
    """Convert a zero-based index to a letter code: A to Z, then AA, BB, ..., ZZ, and so on."""
    repeats, letter_index = divmod(place, len(ascii_uppercase))
    return ascii_uppercase[letter_index] * (repeats + 1)


def _sample(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(col(SAMPLE) == name)


def one_hot_to_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c_value: float = 0.1,
) -> DataFrame:
    """Fit an L1 model on the one-hot indicators that both campaigns share, and write its ``coefficients``.

    Each campaign is encoded separately, and the indicators are matched by name. The encoding is sparse,
    so the per-row cost is independent of cardinality. The earlier campaign is dev and the later is val.
    """
    tables = Tables(spark, data_dir)
    features = tables.categorical(tables.earlier.drop(KEY, LABEL))
    dev, val = (
        select_columns(df, [KEY, *features, LABEL])
        for df in (tables.earlier, tables.later)
    )
    encoder = OneHotEncoder(features, VECTOR)
    dev_encoder, val_encoder = run_concurrently(
        spark, [lambda: encoder.fit(dev), lambda: encoder.fit(val)]
    )
    shared_encoder = dev_encoder.matched_with(val_encoder)
    model = L1Logistic(c_value).fit(
        Sample(shared_encoder.transform(dev), features, LABEL, [KEY])
    )
    val_ks = (
        ks_statistic(model.transform(shared_encoder.transform(val)), label=LABEL)
        .first()
        .ks
    )

    by_feature_df = create_local_df(
        spark, model.coefficients.items(), "feature string, coefficients array<double>"
    )
    coefficients_df = by_feature_df.selectExpr(
        "feature", "posexplode(coefficients) AS (slot, coefficient)"
    )
    slots_df = shared_encoder.slots(
        union_with_source({"dev": dev, "val": val}, "_sample")
    )
    long_df = melt(
        slots_df, {name: quoted(name) for name in features}, "int", ["_sample"]
    )
    count_exprs = {
        f"{name}_rows": f"count_if(_sample = '{name}')" for name in ("dev", "val")
    }
    join_keys = ["feature", "slot"]
    counts_df = aggregate_by(
        long_df.withColumnRenamed("value", "slot"), join_keys, **count_exprs
    )
    report_df = (
        shared_encoder.legend()
        .join(counts_df, join_keys, "left")
        .join(coefficients_df, join_keys)
        .selectExpr(
            "feature",
            "level_value",
            "column_name",
            *(f"nvl({column}, 0) AS {column}" for column in count_exprs),
            "coefficient",
            f"{double(model.intercept)} AS intercept",
            f"{double(val_ks)} AS val_ks",
        )
    )
    report_df = materialize(report_df)
    write_csv(
        report_df,
        f"{resolve_output_folder(spark, 'one_hot_to_model', output_dir)}/coefficients",
    )
    return report_df


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write ``scores`` for the raw later campaign, using only a saved model.

    Without ``model_dir``, a small model is first fitted on the earlier campaign and saved as ``model``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, "saved_model_scoring", output_dir)
    if model_dir is None:
        model_dir = f"{folder}/model"
        _fit_scorecard(tables.earlier).save(model_dir)
    scored_df = PipelineModel.load(model_dir).transform(tables.later)
    return write_table(scored_df.select(KEY, "score"), f"{folder}/scores")


def _fit_scorecard(rows: DataFrame) -> PipelineModel:
    estimator = Preparation(
        SCORECARD_CONTINUOUS, SCORECARD_CATEGORICAL, LABEL, flag_missing=False
    )
    preparation = estimator.fit(rows)
    with stored_briefly(
        select_columns(preparation.transform(rows), [KEY, *preparation.outputs, LABEL])
    ) as prepared_df:
        return PipelineModel(
            [preparation, STANDARD_L1.fit(Sample.of(prepared_df, LABEL, [KEY]))]
        )
