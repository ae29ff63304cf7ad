from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from propensity.operators import gains, scores, selection, separation
from propensity.runtime import create_local_df
from tests.support import (
    brute_force_deciles,
    brute_force_ks,
    physical_plan,
    collect_sorted,
)


def scored(spark, values, labels):
    return create_local_df(spark, zip(values, labels), "score double, label int")


@pytest.fixture(scope="module")
def hard_groups() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    size = 6000
    signal = rng.normal(size=size)
    labels = (signal + rng.normal(size=size) > 1.5).astype("int32")
    groups = {
        "ordinary": (signal, labels),
        "inverted": (-signal, labels),
        "narrow": (0.5 + signal * 1e-12, labels),
        "tied": (signal.round(), labels),
        "constant": (np.full(size, 0.5), labels),
        "noise": (rng.random(size), labels),
        "two positives": (signal, (np.arange(size) < 2).astype("int32")),
        "one class": (signal, np.zeros(size, "int32")),
    }
    return pd.concat(
        pd.DataFrame({"g": g, "score": s, "label": y}) for g, (s, y) in groups.items()
    )


@pytest.mark.parametrize(
    ("values", "labels", "expected"),
    [
        ([0.9, 0.8, 0.7, 0.6, 0.5], [1, 0, 1, 0, 0], approx(200 / 3)),
        ([0.9, 0.8, 0.7, 0.6, 0.5], [0, 0, 0, 1, 1], 0),
        ([0.5, 0.5], [1, 0], 0),
        ([0.0, -0.0], [1, 0], 0),
        ([0.9, 0.1, math.nan, math.inf, None, 1.0], [1, 0, 0, 0, 0, None], 100),
        ([0.9, 0.1], [1, 1], None),
        ([], [], None),
    ],
)
def test_ks_matches_worked_examples(spark, values, labels, expected):
    assert separation.ks_statistic(scored(spark, values, labels)).first().ks == expected


@pytest.mark.usefixtures("either_route")
def test_ks_matches_brute_force(spark, hard_groups):
    actual = collect_sorted(
        separation.ks_statistic(spark.createDataFrame(hard_groups), ["g"])
    )
    assert actual == [
        (
            name,
            len(group),
            group.label.sum(),
            approx(brute_force_ks(group.score, group.label), abs=1e-9),
        )
        for name, group in hard_groups.groupby("g")
    ]


def test_estimated_ks_is_within_half_a_point(spark, hard_groups):
    actual = collect_sorted(
        separation.estimate_ks(spark.createDataFrame(hard_groups), ["g"])
    )
    assert actual == [
        (
            name,
            len(group),
            group.label.sum(),
            approx(brute_force_ks(group.score, group.label), abs=0.5),
        )
        for name, group in hard_groups.groupby("g")
    ]


@pytest.mark.usefixtures("either_route")
def test_ks_peak_breaks_ties_by_highest_cutoff(spark):
    # Floating-point rounding would make the last TPR - FPR gap (1 - 2/3) exceed the first (1/3 - 0).
    curve_df = separation.ks_curve(
        scored(spark, [6.0, 5.0, 4.0, 3.0, 2.0, 1.0], [1, 0, 1, 0, 1, 0])
    )
    assert collect_sorted(curve_df.where("is_peak"), "score") == [(6.0,)]


@pytest.mark.usefixtures("either_route")
def test_gains_match_brute_force(spark, hard_groups):
    expected = [
        (
            name,
            decile,
            bucket.score.min(),
            bucket.score.max(),
            len(bucket),
            bucket.label.sum(),
        )
        for name, group in hard_groups.groupby("g")
        for decile, bucket in group.groupby(brute_force_deciles(group.score))
    ]
    df = spark.createDataFrame(hard_groups)
    assert collect_sorted(gains.gains_table(df, ["g"])) == expected
    assert (
        collect_sorted(gains.gains_at_edges(df, gains.decile_edges(df, ["g"])))
        == expected
    )


def test_estimated_deciles_are_nearly_balanced_with_exact_counts(spark, hard_groups):
    df = spark.createDataFrame(hard_groups)
    gains_pdf = gains.gains_at_edges(
        df, gains.estimate_decile_edges(df, ["g"])
    ).toPandas()
    for name, group in hard_groups.groupby("g"):
        deciles = gains_pdf[gains_pdf.g == name].sort_values("decile")
        assert deciles.total.sum() == len(group)
        for row in deciles.itertuples():
            bucket = group[group.score.between(row.min_score, row.max_score)]
            assert (len(bucket), bucket.label.sum()) == (row.total, row.goods)
        if group.score.is_unique:
            assert list(deciles.total.cumsum() / len(group)) == approx(
                np.arange(1, 11) / 10, abs=0.002
            )


def test_top_decile_metrics(spark):
    ranks = range(1, 21)
    df = scored(
        spark,
        [rank / 20 for rank in ranks],
        [int(rank in (9, 15, 18, 20)) for rank in ranks],
    )
    gains_df = gains.gains_table(df)
    assert gains.top_decile_ks(gains_df).first() == approx((2, 1, 20.0, 18.75))
    assert (
        collect_sorted(gains.with_top_decile_ks(gains_df), "total", "top_decile_ks")
        == [(2, 20.0)] * 10
    )


def test_constant_scores_have_no_top_decile(spark):
    gains_df = gains.gains_table(scored(spark, [0.5] * 4, [1, 0, 0, 0]))
    assert collect_sorted(gains_df) == [(0, 0.5, 0.5, 4, 1)]
    assert gains.top_decile_ks(gains_df).first() == (0, 0, None, None)


def test_overfitting_check_excludes_overfit_candidates(spark):
    candidates_df = create_local_df(
        spark,
        [
            ("l1", 0.001, 30.0, 28.0),
            ("l1", None, 31.0, 31.0),
            ("l1", 0.005, 36.0, 31.0),
            ("l1", 0.01, 37.0, 31.0 + 1e-11),
            ("l1", 0.02, 45.0, 33.0),
            ("forest", None, 12.0, 10.0),
            ("forest", None, 0.0, 0.0),
        ],
        "family string, c double, dev_ks double, val_ks double",
    )
    best_df = selection.select_best_candidates(candidates_df, "family", ["c"])
    assert collect_sorted(best_df, "family", "val_ks") == [
        ("forest", 10.0),
        ("l1", 33.0),
    ]
    non_overfit_df = selection.select_best_non_overfit_candidates(
        candidates_df, "family", ["c"]
    )
    assert collect_sorted(non_overfit_df, "family", "passing_models", "c") == [
        ("forest", 0, None),
        ("l1", 4, 0.005),
    ]


@pytest.mark.parametrize("count", [3, 1500])
def test_top_entities_are_deduplicated(spark, count):
    df = spark.range(4000).selectExpr(
        "1 AS model", "id % 2000 AS person", "double(id DIV 2) AS score"
    )
    top_df = scores.get_top_entities(df, ["model"], "person", count)
    expected = sorted(range(2000), key=lambda person: (-(person // 2), person))[:count]
    assert collect_sorted(top_df, "score_rank", "person") == list(
        enumerate(expected, 1)
    )


def test_small_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr(
        "id % 2 AS model", "id AS person", "double(id) AS score"
    )
    assert "100, Partial" in physical_plan(
        scores.get_top_entities(df, ["model"], "person", 100)
    )
