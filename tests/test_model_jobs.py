"""Test the model jobs on the sample data, checking holdout performance and written outputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pytest import approx

from propensity import cli
from propensity.models.search import GridSearch
from propensity.plans import fits, own_data, recipes, searches, streams
from propensity.plans.tables import KEY, LABEL, CONTINUOUS_FEATURES, Tables
from tests.support import brute_force_ks, numbers_of, read_pandas, read_report


def by_name(job) -> str:
    return job.__name__


@pytest.fixture(scope="module")
def dev(data_dir) -> pd.DataFrame:
    return read_pandas(data_dir, "model_dev")


@pytest.fixture(scope="module")
def val(data_dir) -> pd.DataFrame:
    return read_pandas(data_dir, "model_val").sort_values(KEY)


@pytest.fixture(scope="module")
def features(dev) -> list[str]:
    return list(dev.columns.drop([KEY, LABEL]))


@pytest.fixture(scope="module")
def best_single_ks(val, features) -> float:
    return max(
        brute_force_ks(sign * val[name], val[LABEL])
        for name in features
        for sign in (1, -1)
    )


def fit_reference_l1(
    matrix: np.ndarray, labels: np.ndarray, c_value: float
) -> np.ndarray:
    """Fit L1 logistic regression to convergence by coordinate descent; return the intercept and coefficients."""
    means = matrix.mean(axis=0)
    columns = np.vstack([np.ones(len(matrix)), (matrix - means).T])
    weights = c_value * 2 * np.where(labels == 1, 1 - labels.mean(), labels.mean())
    solution = np.zeros(len(columns))
    margins = np.zeros(len(labels))
    max_step = 1.0
    while max_step > 1e-8:
        max_step = 0.0
        for i, values in enumerate(columns):
            if hessian_bound := weights @ values**2 / 4:
                target = (
                    solution[i]
                    - weights
                    * (1 / (1 + np.exp(-margins)) - labels)
                    @ values
                    / hessian_bound
                )
                step = (
                    np.sign(target) * max(abs(target) - (i > 0) / hessian_bound, 0)
                    - solution[i]
                )
                solution[i] += step
                margins += step * values
                max_step = max(max_step, abs(step))
    solution[0] -= means @ solution[1:]
    return solution


def compute_reference_l1_scores(
    train_pdf: pd.DataFrame, labels: pd.Series, c_value: float, test_pdf: pd.DataFrame
):
    solution = fit_reference_l1(train_pdf.to_numpy(float), labels.to_numpy(), c_value)
    return 1 / (1 + np.exp(-solution[0] - test_pdf.to_numpy(float) @ solution[1:]))


def test_l1_predictions_match_reference_solver(spark, data_dir, dev, val, features):
    actual = searches.l1_grid_predictions(spark, data_dir).orderBy(KEY).toPandas()
    assert list(actual.groupby("fit_no").c_value.first()) == [
        0.001,
        0.005,
        0.02,
        0.1,
        1,
    ]
    for c_value, group in actual.groupby("c_value"):
        expected = compute_reference_l1_scores(
            dev[features], dev[LABEL], c_value, val[features]
        )
        np.testing.assert_allclose(group.score, expected, atol=1e-4)


def test_l1_coefficient_sparsity_matches_reference_solver(
    spark, data_dir, dev, features, tmp_path
):
    fits.l1_coefficients(spark, data_dir, str(tmp_path))
    report = read_report(tmp_path / "coefficients").set_index("feature").loc[features]
    expected = fit_reference_l1(
        dev[features].to_numpy(float), dev[LABEL].to_numpy(), 0.02
    )
    # Duplicate columns can split a coefficient arbitrarily, so their sparsity is not comparable.
    comparable = ~dev[features].T.duplicated(keep=False) | (
        dev[features].nunique() == 1
    )
    assert list(report.coefficient[comparable] == 0) == list(
        expected[1:][comparable] == 0
    )
    assert report.abs_coefficient.sum() == approx(abs(expected[1:]).sum(), abs=1e-3)
    assert list(report.intercept) == approx([expected[0]] * len(features), abs=1e-3)


def test_l1_search_outputs_match_returned_results(spark, data_dir, tmp_path):
    results = (
        searches.l1_grid_search(spark, data_dir, str(tmp_path))
        .orderBy("fit_no")
        .toPandas()
    )
    pd.testing.assert_frame_equal(
        read_report(tmp_path / "ks_scores"), results, check_dtype=False
    )
    predictions = pd.read_parquet(tmp_path / "val_predictions").groupby("fit_no")
    assert list(results.val_ks) == approx(
        [brute_force_ks(group.score, group[LABEL]) for _, group in predictions]
    )
    assert list(results.passes_guard) == list(results.dev_ks / results.val_ks < 1.2)
    best_idx = results[results.passes_guard].val_ks.idxmax()
    assert list(results.index[results.chosen]) == [best_idx]
    assert set(read_report(tmp_path / "coefficients").c_value) == {
        results.c_value[best_idx]
    }


def test_cross_validation_evaluates_only_best_model_on_holdout(
    spark, tiny_dir, features
):
    results = (
        searches.l1_cross_validated_search(spark, tiny_dir).orderBy("fit_no").toPandas()
    )
    dev_pdf = read_pandas(tiny_dir, "model_dev")
    for row in results.itertuples():
        scores = np.zeros(len(dev_pdf))
        for in_fold in (dev_pdf[KEY] % 5 == fold for fold in range(5)):
            train_pdf = dev_pdf[~in_fold]
            scores[in_fold] = compute_reference_l1_scores(
                train_pdf[features],
                train_pdf[LABEL],
                row.c_value,
                dev_pdf[in_fold][features],
            )
        assert row.pooled_ks == approx(brute_force_ks(scores, dev_pdf[LABEL]), abs=0.2)
    is_best = results.index == results.pooled_ks.idxmax()
    assert list(results.chosen) == list(results.val_ks.notna()) == list(is_best)


@pytest.mark.parametrize(
    "job",
    [
        searches.forest_grid_search,
        searches.boosted_grid_search,
        searches.boosted_penalty_search,
    ],
    ids=by_name,
)
def test_all_tree_models_outperform_best_single_feature(
    spark, data_dir, val, best_single_ks, tmp_path, job
):
    results = job(spark, data_dir, str(tmp_path)).orderBy("fit_no").toPandas()
    assert list(results.fit_no) == list(range(8)) and results.dev_ks.nunique() == 8
    assert results.val_ks.min() > best_single_ks
    pd.testing.assert_frame_equal(
        read_report(tmp_path / "ks_scores"), results, check_dtype=False
    )
    predictions = (
        GridSearch(spark, str(tmp_path / "progress")).val_predictions().toPandas()
    )
    for fit_no, group in predictions.groupby("fit_no"):
        assert sorted(group[KEY]) == list(val[KEY])
        assert results.val_ks[fit_no] == approx(
            brute_force_ks(group.score, group[LABEL])
        )


def test_resumed_grid_search_runs_only_remaining_fits(spark, tiny_dir, tmp_path):
    assert (
        searches.grid_search_resume(spark, tiny_dir, str(tmp_path), max_saves=1).count()
        == 25
    )
    results = (
        searches.grid_search_resume(spark, tiny_dir, str(tmp_path))
        .orderBy("fit_no")
        .toPandas()
    )
    assert list(results.run_no) == [1] * 25 + [2] * 2
    assert list(results.iloc[25][["depth", "trees", "min_leaf"]]) == [3, 7, 20]


def test_all_model_families_outperform_best_single_feature(
    spark, data_dir, best_single_ks
):
    results = (
        searches.model_family_comparison(spark, data_dir).orderBy("family").toPandas()
    )
    assert list(results.family) == ["boosted", "forest", "l1"]
    assert results.val_ks.min() > best_single_ks
    best_idx = results[results.dev_ks / results.val_ks < 1.2].val_ks.idxmax()
    assert list(results.index[results.chosen]) == [best_idx]


@pytest.mark.parametrize(
    "job", [fits.forest_importances, fits.boosted_importances], ids=by_name
)
def test_importances_rank_most_correlated_feature_highly(
    spark, data_dir, dev, features, job
):
    report = (
        job(spark, data_dir).orderBy("importance_rank").toPandas().set_index("feature")
    )
    non_constant_cols = [name for name in features if dev[name].nunique() > 1]
    assert list(report.importance_rank) == list(range(1, len(features) + 1))
    assert (
        report.importance.sum() == approx(1)
        and report.importance.is_monotonic_decreasing
    )
    assert set(report.importance.drop(non_constant_cols)) == {0}
    assert (
        report.importance_rank[
            dev[non_constant_cols].corrwith(dev[LABEL]).abs().idxmax()
        ]
        <= 8
    )


@pytest.mark.parametrize(
    "job", [fits.gains_l1, fits.gains_forest, fits.gains_boosted], ids=by_name
)
def test_top_decile_response_rate_exceeds_single_feature_baselines(
    spark, data_dir, val, features, job
):
    gains = job(spark, data_dir).orderBy("decile").toPandas()
    top_decile = gains.iloc[-1]
    positives = val[LABEL].sum()
    assert (gains.total.sum(), gains.goods.sum()) == (len(val), positives)
    assert (gains.min_score.to_numpy()[1:] > gains.max_score.to_numpy()[:-1]).all()
    extreme_deciles = (
        select(len(val) // 10, name)
        for name in features
        for select in (val.nlargest, val.nsmallest)
    )
    assert top_decile.goods / top_decile.total > max(
        decile[LABEL].mean() for decile in extreme_deciles
    )
    expected = 100 * (
        top_decile.goods / positives - (top_decile.total - top_decile.goods) / len(val)
    )
    assert list(gains.top_decile_ks) == approx([expected] * 10)


@pytest.mark.parametrize(
    "job", [fits.out_of_fold_l1, fits.out_of_fold_forest], ids=by_name
)
def test_out_of_fold_scores_cover_both_samples(
    spark, data_dir, dev, val, best_single_ks, tmp_path, job
):
    actual = job(spark, data_dir, str(tmp_path)).toPandas()
    assert actual.sample_name.value_counts().to_dict() == {
        "dev": len(dev),
        "val": len(val),
    }
    assert (actual.fold == actual[KEY] % 5).all()
    (pooled_ks,) = set(actual.pooled_ks)
    assert (
        pooled_ks == approx(brute_force_ks(actual.score, actual.label))
        and pooled_ks > best_single_ks
    )
    assert sorted(read_report(tmp_path / "predictions").score) == sorted(actual.score)


def test_baseline_selects_and_reports_one_model_per_family(
    spark, data_dir, best_single_ks, tmp_path
):
    results = (
        recipes.baseline_recipe(spark, data_dir, str(tmp_path))
        .orderBy("fit_no")
        .toPandas()
    )
    assert list(results.family) == ["l1"] * 10 + ["forest"] * 4
    assert list(results.index[results.chosen]) == sorted(
        results.groupby("family").val_ks.idxmax()
    )
    assert results[results.chosen].val_ks.min() > best_single_ks
    for family, group in results.groupby("family"):
        assert list(read_report(tmp_path / f"{family}_ks_scores").val_ks) == list(
            group.val_ks
        )
    for report in ("l1_coefficients", "forest_importances"):
        selected_features = set(read_report(tmp_path / report).feature)
        assert {len(selected_features)} == set(results.feature_count)
        assert selected_features & {"wealth_index", "affluence_index"} == {
            "affluence_index"
        }


def test_saved_pipeline_reproduces_metrics_from_raw_data(spark, awkward_dir, tmp_path):
    report = (
        recipes.campaign_to_model(spark, awkward_dir, str(tmp_path))
        .toPandas()
        .set_index("sample_name")
    )
    assert report.row_count.to_dict() == {
        "dev": 280,
        "profile": 140,
        "val1": 140,
        "val2": 140,
    }
    prepared = pd.read_parquet(tmp_path / "prepared")
    assert prepared.notna().all(axis=None)

    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(
        Tables(spark, awkward_dir).stacked
    )
    scores = scored_df.select("campaign", KEY, "score").toPandas().merge(prepared)
    for name, group in scores.groupby("sample_name", observed=True):
        assert report.positives[name] == group[LABEL].sum()
        assert report.ks[name] == approx(brute_force_ks(group.score, group[LABEL]))
    search_results = read_report(tmp_path / "ks_scores")
    assert set(report.c_value) == {
        search_results.c_value[search_results.val_ks.idxmax()]
    }
    assert read_report(tmp_path / "val2_gains").total.sum() == 140


def test_saved_model_scores_match_pandas_reference(spark, data_dir):
    campaign_a, campaign_b = (
        read_pandas(data_dir, f"campaign_{name}").sort_values(KEY) for name in "ab"
    )
    train_pdf = pd.DataFrame()
    test_pdf = pd.DataFrame()
    for name in recipes.SCORECARD_CONTINUOUS:
        x_train, x_test = (
            pd.to_numeric(pdf[name], "coerce").where(np.isfinite)
            for pdf in (campaign_a, campaign_b)
        )
        train_pdf[name], test_pdf[name] = (
            (x.fillna(x_train.median()) - x_train.mean()) / x_train.std()
            for x in (x_train, x_test)
        )
    for name in recipes.SCORECARD_CATEGORICAL:
        x_train, x_test = campaign_a[name].fillna(""), campaign_b[name].fillna("")
        rates = campaign_a[LABEL].groupby(x_train).mean()
        train_pdf[name], test_pdf[name] = x_train.map(rates), x_test.map(rates).fillna(
            campaign_a[LABEL].mean()
        )
    actual = recipes.saved_model_scoring(spark, data_dir).orderBy(KEY).toPandas()
    np.testing.assert_allclose(
        actual.score,
        compute_reference_l1_scores(train_pdf, campaign_a[LABEL], 0.1, test_pdf),
        atol=1e-4,
    )


def test_streaming_scores_match_reference_solver(spark, data_dir, dev, val, features):
    actual = streams.stream_model_scoring(spark, data_dir).orderBy(KEY).toPandas()
    expected = compute_reference_l1_scores(
        dev[features], dev[LABEL], 0.1, val[features]
    )
    np.testing.assert_allclose(actual.score, expected, atol=1e-4)


def test_pipeline_outperforms_each_continuous_feature_without_overfitting(
    spark, data_root, tmp_path
):
    input_dir = str(data_root / "sf0.1")
    ks = dict(
        recipes.campaign_to_model(spark, input_dir, str(tmp_path))
        .select("sample_name", "ks")
        .collect()
    )
    raw_pdf = pd.concat(
        read_pandas(input_dir, f"campaign_{name}").assign(campaign=name.upper())
        for name in "ab"
    )
    val2 = raw_pdf.merge(
        pd.read_parquet(
            tmp_path / "prepared/sample_name=val2", columns=["campaign", KEY]
        )
    )
    feature_values = [numbers_of(val2[name]).dropna() for name in CONTINUOUS_FEATURES]
    univariate_ks = [
        brute_force_ks(sign * x, val2[LABEL][x.index]) or 0
        for x in feature_values
        for sign in (1, -1)
    ]
    assert (
        len(raw_pdf) >= 50_000
        and ks["val2"] >= max(univariate_ks)
        and abs(ks["dev"] - ks["val2"]) < 8
    )


def test_one_hot_model_is_optimal_and_reports_every_shared_level(
    spark, data_dir, tmp_path
):
    report = (
        recipes.one_hot_to_model(spark, data_dir, str(tmp_path))
        .toPandas()
        .fillna({"level_value": ""})
    )
    assert report.column_name.str.lower().is_unique
    assert sorted(read_report(tmp_path / "coefficients").column_name) == sorted(
        report.column_name
    )
    feature_cols = sorted(set(report.feature))
    dev_pdf, val_pdf = (
        read_pandas(data_dir, f"campaign_{name}")[[*feature_cols, LABEL]].fillna("")
        for name in "ab"
    )
    levels = list(zip(report.feature, report.level_value))
    assert set(levels) == {
        (c, level)
        for c in feature_cols
        for level in {*dev_pdf[c], ""} & {*val_pdf[c], ""}
    }
    x_dev, x_val = (
        np.array([pdf[c] == level for c, level in levels], float).T
        for pdf in (dev_pdf, val_pdf)
    )
    assert (list(report.dev_rows), list(report.val_rows)) == (
        list(x_dev.sum(0)),
        list(x_val.sum(0)),
    )
    coefficients = report.coefficient.to_numpy()
    labels = dev_pdf[LABEL].to_numpy()
    assert report.val_ks[0] == approx(
        brute_force_ks((x_val @ coefficients).round(12), val_pdf[LABEL])
    )

    def objective(solution: np.ndarray) -> float:
        margins = solution[0] + x_dev @ solution[1:]
        weights = 2 * np.where(labels == 1, 1 - labels.mean(), labels.mean())
        return abs(solution[1:]).sum() + 0.1 * weights @ (
            np.logaddexp(0, margins) - labels * margins
        )

    reference_loss = objective(fit_reference_l1(x_dev, labels, 0.1))
    assert (
        objective(np.append(report.intercept[0], coefficients)) < 1.001 * reference_loss
    )


def test_custom_table_scores_match_pandas_reference(spark, data_dir, tmp_path):
    renames = {
        KEY: "score",
        "has_card": "has.card",
        "income": "label",
        "age": KEY,
        "segment": "sample_name",
    }
    pdf = read_pandas(data_dir, "campaign_a").sort_values(KEY, ignore_index=True)[
        [*renames, "postage"]
    ]
    pdf.loc[:3, "has_card"] = [None, "", " 1", "yes"]
    pdf.rename(columns=renames).to_parquet(tmp_path / "people.parquet")
    column_roles = {
        "key": "score",
        "label": "has.card",
        "numeric": ["label", KEY],
        "categorical": ["sample_name"],
    }
    scored_df = own_data.own_table_to_model(
        spark, str(tmp_path), str(tmp_path), "people", **column_roles
    )
    actual = scored_df.orderBy(KEY).toPandas()

    labels = pdf.has_card.map({"0": 0, "1": 1})
    in_dev = actual.sample_name == "dev"
    assert (
        list(actual.sample_name == "unlabelled") == list(labels.isna())
        and labels.isna().any()
    )
    assert in_dev.sum() == int(0.8 * labels.count())
    inputs = pdf[["income", "age"]].apply(numbers_of)
    inputs = (inputs.fillna(inputs[in_dev].median()) - inputs[in_dev].mean()) / inputs[
        in_dev
    ].std()
    segments = pdf.segment.fillna("")
    inputs["segment"] = segments.map(labels[in_dev].groupby(segments).mean()).fillna(
        labels[in_dev].mean()
    )
    search_results = read_report(tmp_path / "ks_scores")
    (c_value,), val = set(actual.c_value), actual[actual.sample_name == "val"]
    assert c_value == search_results.c_value[search_results.val_ks.idxmax()]
    assert actual.val_ks[0] == approx(brute_force_ks(val.score, val.label))
    expected = compute_reference_l1_scores(
        inputs[in_dev], labels[in_dev], c_value, inputs
    )
    np.testing.assert_allclose(actual.score, expected, atol=1e-3)
    assert set(read_report(tmp_path / "coefficients").feature) == {
        "label",
        KEY,
        "sample_name",
    }


def test_every_family_is_searched_and_exported(spark, data_dir, val):
    actual = own_data.search_from_settings(spark, data_dir).orderBy(KEY).toPandas()
    by_fit = actual.groupby(["family", "fit_no"])
    assert list(by_fit.groups) == [
        (family, fit_no) for family in ("boosted", "forest", "l1") for fit_no in (0, 1)
    ]
    for _, group in by_fit:
        assert list(group[KEY]) == list(val[KEY])
        assert list(group.val_ks.unique()) == approx(
            [brute_force_ks(group.score, val.homeowner)]
        )
    assert actual.val_ks.min() >= brute_force_ks(val.affluence_index, val.homeowner) - 5


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"features": ["wealth"]}, "lacks the listed columns: wealth"),
        ({"features": ["homeowner"]}, "cannot also be a feature"),
        ({"forest": {"leaves": [3]}}, "no setting leaves"),
        ({"boosted": {"eta": [7]}}, "cannot honour eta"),
        ({"l1": {"c_value": []}}, "at least one choice"),
    ],
)
def test_rejects_invalid_settings(spark, tiny_dir, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        own_data.search_from_settings(spark, tiny_dir, **options)


def test_cli_accepts_custom_tables_columns_and_param_grids(spark, tiny_dir, tmp_path):
    column_renames = {KEY: "offer", LABEL: "applied"}
    table_renames = {
        "campaign_a": "spring",
        "feature_catalog": "columns",
        "model_dev": "train",
        "model_val": "test",
    }
    for source, target in table_renames.items():
        renamed_pdf = (
            read_pandas(tiny_dir, source)
            .rename(columns=column_renames)
            .replace({"feature": column_renames})
        )
        renamed_pdf.to_parquet(tmp_path / f"{target}.parquet")
    common_args = [
        str(tmp_path),
        "--output-dir",
        str(tmp_path / "out"),
        "--key",
        "offer",
        "--label",
        "applied",
    ]

    cli.main(
        [
            "campaign_to_model",
            *common_args,
            *"--campaigns spring --catalog columns --c-values 2 0.3".split(),
        ]
    )
    assert list(read_report(tmp_path / "out/ks_scores").c_value) == [0.3, 2]

    search_args = "--dev-table train --val-table test --features age_index has_loan --forest {} --boosted {} --l1"
    for grid in ('{"c_value": [5]}', '{"c_value": [0.1, 1, 10]}'):
        cli.main(["search_from_settings", *common_args, *search_args.split(), grid])
    exported = read_report(tmp_path / "out/exports/l1/val_predictions")
    assert list(exported) == ["offer", "fit_0", "fit_1", "fit_2"]
    assert sorted(exported.offer) == sorted(read_pandas(tiny_dir, "model_val")[KEY])
