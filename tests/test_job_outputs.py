"""Tests for job output files and for results that cannot be expressed as reference SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from propensity import files
from propensity.features.preparation import PreparationModel
from propensity.features.scaling import ScaleModel
from propensity.plans import (
    bins,
    encodings,
    evaluation,
    evaluation_sql,
    loading,
    preparation,
    profiles,
    publishing,
    splits,
)
from propensity.plans.tables import LABEL, CONTINUOUS_FEATURES, SPEND, Tables
from propensity.plans.tables_sql import CELLS
from tests.support import read_pandas, read_report, collect_sorted, run_sql


@pytest.fixture(scope="module")
def tables(spark, tiny_dir) -> Tables:
    return Tables(spark, tiny_dir)


@pytest.mark.parametrize(
    "job",
    [loading.load_campaigns, publishing.prediction_matrix_export],
    ids=lambda job: job.__name__,
)
def test_rerun_overwrites_output(spark, tiny_dir, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert collect_sorted(job(spark, tiny_dir, str(tmp_path))) == collect_sorted(
        job(spark, tiny_dir)
    )


def test_rerun_leaves_single_matrix_at_same_path(
    spark, tiny_dir, awkward_dir, tmp_path
):
    for input_dir in (awkward_dir, tiny_dir):
        predictions = publishing.prediction_matrix_export(
            spark, input_dir, str(tmp_path)
        ).toPandas()
    assert files.list_names(spark, str(tmp_path)) == ["matrix"]
    matrix = read_report(tmp_path / "matrix")
    assert list(matrix) == ["row_id", *map(str, sorted(set(predictions.model_id)))]
    assert sorted(matrix.row_id) == sorted(set(predictions.row_id))


def test_quarantine_contains_all_unparsed_values(spark, awkward_dir, tmp_path):
    report = loading.catalog_validation(spark, awkward_dir, str(tmp_path)).toPandas()
    quarantine = pd.read_parquet(tmp_path / "quarantine")
    assert list(quarantine) == ["campaign", "row_id", "feature", "raw_value"]
    assert len(quarantine) == report.unparsed_count.sum()
    assert {" ", "1e999", "Infinity"} <= set(quarantine.raw_value)


@pytest.mark.parametrize("name", ["numeric_summary", "categorical_summary"])
def test_written_summary_matches_returned_summary(spark, tiny_dir, tmp_path, name):
    summary = (
        getattr(profiles, name)(spark, tiny_dir, str(tmp_path))
        .orderBy("feature")
        .toPandas()
    )
    pd.testing.assert_frame_equal(
        read_report(tmp_path / name).fillna(-1), summary.fillna(-1)
    )


def test_holdout_split_writes_full_rows(spark, tables, tmp_path):
    split_df = splits.holdout_split(spark, tables.folder, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / "rows"))
    assert written_df.drop("sample_name").exceptAll(tables.stacked).isEmpty()
    assert collect_sorted(
        written_df, "campaign", "row_id", LABEL, "sample_name"
    ) == collect_sorted(split_df)


def test_written_indicators_match_returned_slots(spark, tables, tmp_path):
    slots = encodings.one_hot_matched(spark, tables.folder, str(tmp_path)).toPandas()
    encoded = {
        name: pd.read_parquet(tmp_path / f"encoded/campaign={name}") for name in "AB"
    }
    assert list(encoded["A"]) == list(encoded["B"])
    assert not {"batch_tag", "print_shop", *encodings.MATCHED_FEATURES} & set(
        encoded["A"]
    )
    for (campaign, feature), group in slots.sort_values("row_id").groupby(
        ["campaign", "feature"]
    ):
        indicators = (
            encoded[campaign].sort_values("row_id").filter(regex=f"^{feature}_")
        )
        expected = group.slot.to_numpy()[:, None] == np.arange(group.width.iloc[0])
        assert np.array_equal(indicators, expected)
        legend = (
            read_report(tmp_path / "legend")
            .query("feature == @feature")
            .sort_values("slot")
        )
        assert list(indicators) == list(legend.column_name)


def test_special_value_flags_preserve_original_columns(spark, tables, tmp_path):
    preparation.special_value_flags(spark, tables.folder, str(tmp_path))
    flagged_df = spark.read.parquet(str(tmp_path / "flagged"))
    flag_cols = list(read_report(tmp_path / "added_columns").flag_name)
    assert "tenure_months_imp_999" in flag_cols
    assert tables.later.exceptAll(flagged_df.drop(*flag_cols)).isEmpty()


def test_saved_scaler_reproduces_job_output(spark, tables, tmp_path):
    result_df = preparation.impute_and_standardize(spark, tables.folder, str(tmp_path))
    reproduced_df = ScaleModel.load(str(tmp_path / "scaler")).transform(tables.later)
    assert collect_sorted(
        reproduced_df, "row_id", *CONTINUOUS_FEATURES
    ) == collect_sorted(result_df)


def test_model_input_has_no_missing_values_and_is_reproducible(spark, tables, tmp_path):
    preparation.prepare_model_input(spark, tables.folder, str(tmp_path))
    model_input_df = spark.read.parquet(str(tmp_path / "model_input"))
    assert model_input_df.dropna().count() == tables.later.count()
    reproduced_df = PreparationModel.load(str(tmp_path / "preparation")).transform(
        tables.later
    )
    assert collect_sorted(reproduced_df, *model_input_df.columns) == collect_sorted(
        model_input_df
    )


def reference_whitened_pca(
    data_dir: str, features: list[str], standardize: bool
) -> np.ndarray:
    """Compute all whitened principal components for both campaigns via SVD, with rows in key order."""
    pdfs = [
        read_pandas(data_dir, f"campaign_{name}").sort_values("row_id")[features]
        for name in "ab"
    ]
    campaign_a, campaign_b = (pdf.where(np.isfinite(pdf)) for pdf in pdfs)
    if standardize:
        campaign_a, campaign_b = (
            (pdf - campaign_a.mean()) / campaign_a.std()
            for pdf in (campaign_a, campaign_b)
        )
    centered = (
        pd.concat([campaign_a, campaign_b]).fillna(0) - campaign_a.fillna(0).mean()
    ).to_numpy()
    _, singular_values, components = np.linalg.svd(
        centered[: len(campaign_a)], full_matrices=False
    )
    signs = np.sign([max(component, key=abs) for component in components])
    return (
        centered @ components.T * signs / singular_values * np.sqrt(len(campaign_a) - 1)
    )


def test_spend_components_match_numpy(spark, awkward_dir, tmp_path):
    components = preparation.whitened_pca(spark, awkward_dir, str(tmp_path)).toPandas()
    actual = components.pivot(
        index=["campaign", "row_id"], columns="component_no", values="component_value"
    )
    num_components = actual.shape[1]
    assert 1 <= num_components <= 7
    np.testing.assert_allclose(
        actual,
        reference_whitened_pca(awkward_dir, SPEND, False)[:, :num_components],
        atol=1e-9,
    )
    written = pd.read_parquet(tmp_path / "campaigns").filter(regex="^spend")
    assert list(written) == [f"spend@{i}" for i in range(num_components)]


def test_scaled_components_match_numpy(spark, awkward_dir):
    actual_df = preparation.scaled_whitened_pca(spark, awkward_dir).orderBy(
        "campaign", "row_id"
    )
    expected = reference_whitened_pca(
        awkward_dir, preparation.MIXED_UNIT_FEATURES, True
    )[:, :3]
    np.testing.assert_allclose(
        actual_df.toPandas().filter(like="component_"), expected, atol=1e-9
    )


@pytest.fixture(scope="module")
def cells(data_dir) -> pd.DataFrame:
    return run_sql(f"WITH {CELLS} SELECT * FROM listed", data_dir).to_pandas()


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir, cells):
    report = profiles.approx_quartiles(spark, data_dir).collect()
    assert {row.feature for row in report} == set(CONTINUOUS_FEATURES)
    for row in report:
        values = cells.number[cells.feature == row.feature].dropna()
        assert row.value_count == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[-3:]):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_level_counts_are_within_two_percent(spark, data_dir, cells):
    assert collect_sorted(profiles.approx_level_counts(spark, data_dir)) == [
        (feature, levels.isna().sum(), approx(levels.nunique(dropna=False), rel=0.02))
        for feature, levels in cells.groupby("feature")["level"]
    ]


def test_approx_entropy_bins_have_exact_counts(spark, data_dir, cells):
    campaign_a_by_feature = dict(list(cells[cells.campaign == "A"].groupby("feature")))
    report = bins.approx_entropy_bins(spark, data_dir).toPandas()
    assert set(report.feature) == set(CONTINUOUS_FEATURES) and report.bin_no.max() == 5
    for row in report.fillna({"lower_cut": -np.inf, "upper_cut": np.inf}).itertuples():
        group = campaign_a_by_feature[row.feature]
        in_bin = group.number.between(row.lower_cut, row.upper_cut, "right")
        labels = group.label[in_bin if row.bin_no else group.number.isna()]
        assert (row.row_count, row.positives) == (len(labels), labels.sum())


def test_approx_ks_is_within_half_a_point(spark, data_dir):
    exact = run_sql(f"{evaluation_sql.KS_STATISTIC} ORDER BY ALL", data_dir).to_pandas()
    expected = [
        (*row[:-1], approx(row.ks, abs=0.5)) for row in exact.itertuples(index=False)
    ]
    assert collect_sorted(evaluation.approx_ks(spark, data_dir)) == expected


def test_approx_gains_table_preserves_row_counts(spark, awkward_dir):
    exact = run_sql(
        f"{evaluation_sql.KS_STATISTIC} ORDER BY ALL", awkward_dir
    ).to_pandas()
    gains_df = evaluation.approx_gains_table(spark, awkward_dir)
    totals_df = gains_df.groupBy("model_id", "campaign").sum("total", "goods")
    assert collect_sorted(totals_df) == [
        row[:-1] for row in exact.itertuples(index=False)
    ]
