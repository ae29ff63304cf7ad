from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pytest import approx

from propensity.features.binning import BinModel, EntropyBinner
from propensity.features.categorical import CategoricalEncoder
from propensity.features.components import WhitenedPca, select_num_components
from propensity.features.flags import MissingFlagger, SpecialValueFlagger
from propensity.features.preparation import Preparation
from propensity.features.risk import CombinedRiskEncoder
from propensity.features.scaling import (
    FillModel,
    MedianImputer,
    RangeScaler,
    Standardizer,
)
from propensity.operators.distributions import estimate_cuts
from propensity.runtime import create_local_df
from tests.support import collect_column, collect_sorted


def numbers(spark, values):
    return create_local_df(spark, enumerate(values), "id long, x double")


def test_imputer_and_standardizer_fit_on_non_null_training_values(spark):
    train_df = numbers(spark, [1, 2, 3, 10, None])
    test_df = numbers(spark, [None, 10])
    assert collect_column(
        MedianImputer(["x"]).fit(train_df).transform(test_df), "x"
    ) == [2.5, 10]
    assert collect_column(
        Standardizer(["x"]).fit(train_df).transform(test_df), "x"
    ) == [None, approx(1.469694)]
    imputed_df = Standardizer(["x"], fill_missing=True).fit(train_df).transform(test_df)
    assert collect_column(imputed_df, "x") == approx([-0.3674235, 1.469694])


@pytest.mark.parametrize("values", [[0.1] * 7, [5], [None], []])
@pytest.mark.parametrize(
    "learner", [Standardizer(["x"]), Standardizer(["x"], True), RangeScaler(["x"])]
)
def test_scalers_return_null_when_fit_on_fewer_than_two_distinct_values(
    spark, learner, values
):
    scaled_df = learner.fit(numbers(spark, values)).transform(numbers(spark, [1, None]))
    assert collect_column(scaled_df, "x") == [None, None]


@pytest.mark.parametrize(
    ("truncate", "expected"), [(False, [0, 0.5, 1]), (True, [-1 / 6, 0.5, 7 / 6])]
)
def test_range_scaling(spark, truncate, expected):
    df = numbers(spark, [-1.5, 0.5, 2.5])
    assert collect_column(
        RangeScaler(["x"], truncate).fit(df).transform(df), "x"
    ) == approx(expected)


def test_flags_only_features_with_missing_values(spark):
    df = numbers(spark, [1, math.nan, None])
    flagged_df = MissingFlagger(["id", "x"]).fit(df).transform(df)
    assert flagged_df.columns == ["id", "x", "x#Missing"]
    assert collect_column(flagged_df, "x#Missing") == [0, 1, 1]


def test_flags_special_values_above_ten_percent_frequency(spark):
    df = numbers(spark, [999] * 20 + [-0.5] * 5 + [77] * 4 + list(range(11)))
    flagged_df = (
        SpecialValueFlagger(["x"]).fit(df).transform(numbers(spark, [999, -0.5, None]))
    )
    assert flagged_df.columns == ["id", "x", "x_imp_-0p5", "x_imp_999"]
    assert collect_sorted(flagged_df) == [
        (0, 999, 0, 1),
        (1, -0.5, 1, 0),
        (2, None, 0, 0),
    ]
    assert SpecialValueFlagger(["x"], strict=True).fit(df).values == {"x": [999]}


def test_entropy_bins_match_worked_example(spark):
    train_df = spark.range(1, 16).selectExpr("id AS x", "int(id BETWEEN 6 AND 10) AS y")
    model = EntropyBinner(["x"], "y").fit(train_df)
    test_df = numbers(spark, [None, -99, 5.5, 6, 99])
    assert model.cuts == {"x": [5.5, 10.5]}
    assert collect_column(model.transform(test_df), "x") == [0, 1, 1, 2, 3]
    assert collect_column(model.with_top_merged().transform(test_df), "x") == [
        0,
        1,
        1,
        2,
        2,
    ]
    assert EntropyBinner(["x"], "y", max_intervals=2).fit(train_df).cuts == {"x": [5.5]}
    assert EntropyBinner(["x"], "y").fit(train_df.where("y = 0")).cuts == {"x": []}


def weighted_entropy(values, labels, cuts) -> float:
    weights = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    histogram = np.bincount(
        2 * np.searchsorted(sorted(cuts), values) + labels, weights, 2 * len(cuts) + 2
    )
    return sum(
        -w * math.log2(w / bin_weights.sum())
        for bin_weights in histogram.reshape(-1, 2)
        for w in bin_weights
        if w
    )


def brute_force_cuts(values, labels, num_cuts, candidates=None) -> list[float]:
    cuts = []
    candidates = candidates or [
        (a + b) / 2 for a, b in itertools.pairwise(np.unique(values))
    ]
    for _ in range(num_cuts):
        bin_sizes = np.bincount(np.searchsorted(cuts, values))
        eligible_cuts = [
            cut
            for cut in candidates
            if bin_sizes[np.searchsorted(cuts, cut)] >= len(values) // 5
        ]
        best_cut = min(
            eligible_cuts,
            key=lambda cut: round(weighted_entropy(values, labels, [*cuts, cut]), 12),
        )
        cuts = sorted([*cuts, best_cut])
    return cuts


@pytest.fixture(scope="module")
def wavy() -> pd.DataFrame:
    rng = np.random.default_rng(7)
    values = rng.normal(size=1500)
    labels = (rng.random(1500) < 0.2 + 0.18 * np.sin(3 * values)).astype(int)
    return pd.DataFrame({"smooth": values, "coarse": values.round(1), "y": labels})


@pytest.mark.usefixtures("either_route")
def test_entropy_cuts_match_brute_force(spark, wavy):
    model = EntropyBinner(["smooth", "coarse"], "y", 7).fit(spark.createDataFrame(wavy))
    assert model.cuts == {
        name: brute_force_cuts(wavy[name], wavy.y, 6) for name in model.cuts
    }


def test_approximate_cuts_retain_most_information_gain(spark, wavy):
    df = spark.createDataFrame(wavy).selectExpr("*", "'' AS empty", "3 AS constant")
    cuts = (
        EntropyBinner(["smooth", "empty", "constant"], "y", max_candidates=64)
        .fit(df)
        .cuts
    )
    baseline_entropy, approx_entropy, exact_entropy = (
        weighted_entropy(wavy.smooth, wavy.y, cut_points)
        for cut_points in ([], cuts["smooth"], brute_force_cuts(wavy.smooth, wavy.y, 4))
    )
    assert baseline_entropy - approx_entropy > 0.95 * (baseline_entropy - exact_entropy)
    thresholds = estimate_cuts(df, ["smooth"], 64)["smooth"]
    assert cuts["smooth"] == brute_force_cuts(wavy.smooth, wavy.y, 4, thresholds)
    assert cuts["empty"] == cuts["constant"] == []


def test_whitened_pca_matches_worked_example(spark):
    df = create_local_df(
        spark,
        [(0, 12, 10), (1, 8, 10), (2, 10, 11), (3, 10, 9)],
        "id long, a int, b int",
    )
    reduced_df = WhitenedPca(["a", "b"], "pair", components=2).fit(df).transform(df)
    magnitude = math.sqrt(1.5)
    assert reduced_df.columns == ["id", "pair@0", "pair@1"]
    assert collect_column(reduced_df, "pair@0") == approx([magnitude, -magnitude, 0, 0])
    assert collect_column(reduced_df, "pair@1") == approx([0, 0, magnitude, -magnitude])


@pytest.mark.parametrize("factors", [1, 3, 6])
def test_select_num_components_recovers_latent_factor_count(factors):
    rng = np.random.default_rng(factors)
    data = rng.normal(size=(3000, factors)) @ rng.normal(size=(factors, 8))
    data += 0.2 * rng.normal(size=data.shape)
    assert (
        select_num_components(np.linalg.eigvalsh(np.cov(data.T))[::-1], 3000) == factors
    )


def test_zero_variance_components_are_dropped_by_default_and_null_if_requested(spark):
    df = spark.range(50).selectExpr(
        "id", "id * 0.1D AS a", "id * 0.3D AS b", "0.7D AS c"
    )
    assert WhitenedPca(["a", "b", "c"], "v").fit(df).outputs == ["v@0"]
    assert WhitenedPca(["c"], "v").fit(df).outputs == []
    two_component_model = WhitenedPca(
        ["a", "b", "c"], "v", components=2, standardize=True
    ).fit(df)
    assert set(collect_column(two_component_model.transform(df), "v@1")) == {None}
    with pytest.raises(ValueError, match="4 components"):
        WhitenedPca(["a", "b", "c"], "v", components=4).fit(df)


def test_pipeline_with_all_stages_round_trips_through_save_and_load(spark, tmp_path):
    names = [
        "raw.1",
        "raw.2",
        "raw.3",
        "raw.4",
        "raw.5",
        "few.6",
        "many.7",
        "many.8",
        "many.9",
    ]
    columns = [f"nullif(id % {3 + i}, 1) AS `{name}`" for i, name in enumerate(names)]
    df = spark.range(200).selectExpr("id", *columns, "int(id % 4 = 0) AS y")
    stages = [
        MedianImputer(["raw.1"]),
        RangeScaler(["raw.1"]),
        EntropyBinner(["raw.2"], "y", max_intervals=2),
        WhitenedPca(["raw.3", "raw.4"], "pair", standardize=True),
        CombinedRiskEncoder(["many.8", "many.9"], "y", "both", drop_inputs=False),
        CategoricalEncoder(["few.6", "many.7"], "y", min_risk_levels=9),
        Preparation(["raw.5"], ["many.8"], "y", flag_special_values=True),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "recipe"))
    model = Pipeline.load(str(tmp_path / "recipe")).fit(df)
    model.save(str(tmp_path / "model"))
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    assert collect_sorted(reloaded.transform(df.drop("y"))) == collect_sorted(
        model.transform(df).drop("y")
    )


def test_saved_model_cannot_be_overwritten_or_loaded_as_another_type(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    FillModel({"x": 1.0}).save(model_dir)
    with pytest.raises(FileExistsError):
        FillModel({"x": 2.0}).save(model_dir)
    with pytest.raises(TypeError, match="FillModel"):
        BinModel.load(model_dir)
    assert FillModel.load(model_dir).fills == {"x": 1.0}
