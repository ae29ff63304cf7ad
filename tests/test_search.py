from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql.functions import expr
from pytest import approx

from propensity import files
from propensity.models.forest import RandomForest
from propensity.models.learners import build_grid
from propensity.models.logistic import L1Logistic
from propensity.models.samples import Sample
from propensity.models.search import (
    FitResult,
    GridSearch,
    select_best_fit,
    fit_and_evaluate,
)
from tests.support import (
    brute_force_ks,
    make_synthetic_sample,
    collect_sorted,
    stop_here,
)

PARAM_GRID = build_grid(RandomForest, depth=[1, 2], trees=[2], min_leaf=[5, 50, 100])


@pytest.fixture(scope="module")
def dev(spark) -> Sample:
    return Sample.of(
        spark.createDataFrame(make_synthetic_sample(600, seed=1)), "y", ["id"]
    )


@pytest.fixture(scope="module")
def val(spark):
    return spark.createDataFrame(make_synthetic_sample(200, seed=2))


def make_fits_from_metrics(*ks_pairs):
    return [
        FitResult(fit_no, L1Logistic(1.0), None, *pair)
        for fit_no, pair in enumerate(ks_pairs)
    ]


def test_last_grid_parameter_varies_fastest():
    assert [(learner.depth, learner.min_leaf) for learner in PARAM_GRID[2:4]] == [
        (1, 100),
        (2, 5),
    ]


def test_selects_best_fit_with_and_without_overfitting_guard():
    fits = make_fits_from_metrics(
        (30, 28), (40, 31), (36, 31), (37, 31), (45, 33), (None, None)
    )
    assert select_best_fit(fits).fit_no == 4
    assert select_best_fit(fits, guarded=True).fit_no == 2


def test_logs_when_no_fit_passes_overfitting_guard(caplog):
    assert (
        select_best_fit(
            make_fits_from_metrics((12, 10), (0, 0), (None, 5)), guarded=True
        )
        is None
    )
    assert "No model is chosen" in caplog.text


def test_validation_data_does_not_affect_training(dev, val):
    (baseline,), (single_class,) = (
        fit_and_evaluate(PARAM_GRID[:1], dev, df) for df in (val, val.where("y = 0"))
    )
    assert (
        baseline.model.trees == single_class.model.trees
        and baseline.dev_ks == single_class.dev_ks
    )
    assert single_class.val_ks is None and not single_class.passes_guard


def test_interrupted_search_resumes_without_missing_or_duplicate_fits(
    spark, dev, val, tmp_path, monkeypatch
):
    def run_search(**options):
        fits = GridSearch(spark, str(tmp_path), fits_per_save=4).run(
            PARAM_GRID, dev, val, **options
        )
        return [fit.fit_no for fit in fits]

    assert run_search(max_saves=1) == [0, 1, 2, 3]
    first_checkpoint = collect_sorted(GridSearch(spark, str(tmp_path)).results())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", stop_here)
        run_search()
    assert run_search() == [4, 5]
    assert run_search() == []

    search = GridSearch(spark, str(tmp_path))
    assert collect_sorted(search.results())[:4] == first_checkpoint
    predictions = search.val_predictions().toPandas()
    assert (
        len(predictions)
        == len(predictions.drop_duplicates(["id", "fit_no"]))
        == 200 * len(PARAM_GRID)
    )
    assert collect_sorted(search.results(), "fit_no", "run_no", "val_ks") == [
        (fit_no, 1 + fit_no // 4, approx(brute_force_ks(group.score, group.y)))
        for fit_no, group in predictions.groupby("fit_no")
    ]
    with pytest.raises(ValueError, match="different grid"):
        search.run(PARAM_GRID[::-1], dev, val)


def test_search_rejects_resume_with_different_data(spark, dev, val, tmp_path):
    search = GridSearch(spark, str(tmp_path))
    search.run(PARAM_GRID[:1], dev, val)
    assert search.run(PARAM_GRID[:1], dev.with_rows(dev.rows.repartition(3)), val) == []
    modified_val_df = val.withColumn("weak", expr("IF(id = 0, weak + 1, weak)"))
    single_feature_dev = dataclasses.replace(dev, features=["strong"])
    for samples in [
        (dev.with_rows(val), val),
        (dev, modified_val_df),
        (single_feature_dev, val),
    ]:
        with pytest.raises(ValueError, match="different samples"):
            search.run(PARAM_GRID[:1], *samples)
