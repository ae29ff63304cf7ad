"""Test the physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest

from propensity import files
from propensity.operators.gains import gains_table
from propensity.operators.separation import ks_statistic
from propensity.plans import evaluation
from propensity.plans.tables import KEY, Tables
from propensity.runtime import get_shared_folder, materialize
from propensity.sources.parquet_files import bucketed_copy
from tests.support import SKEW_TEST_SETTINGS, physical_plan, read_pandas, settings


def test_champion_filter_is_pushed_down_to_scores_scan(spark, tiny_dir):
    tables = Tables(spark, tiny_dir)
    plan = physical_plan(tables.of_standing(tables.scores, "champion"))
    assert (
        re.search(r"PushedFilters: \[[^]]*(EqualTo|In)\(model_id", plan)
        and "Join" not in plan
    )


@pytest.mark.parametrize(
    "job", [evaluation.scores_with_labels, evaluation.approx_ks], ids=["left", "inner"]
)
def test_label_join_splits_skewed_partition(spark, data_dir, tmp_path, job):
    for name in ("campaign_a", "campaign_b"):
        read_pandas(data_dir, name).to_parquet(tmp_path / f"{name}.parquet")
    scores_df = Tables(spark, data_dir).read("candidate_scores").repartition(8)
    skewed_df = scores_df.withColumn(
        KEY, scores_df[KEY] * (scores_df[KEY] % 3 > 0).cast("int")
    )
    skewed_df.write.parquet(str(tmp_path / "candidate_scores.parquet"))
    with settings(spark, SKEW_TEST_SETTINGS):
        result_df = job(spark, str(tmp_path))
        result_df.toArrow()
        assert "skew=true" in physical_plan(result_df)


@pytest.mark.usefixtures("large_data_routes")
@pytest.mark.parametrize("measure", [ks_statistic, gains_table])
def test_metric_leaves_only_final_result_in_shared_folder(spark, measure):
    shared_dir = get_shared_folder(spark)
    existing_entries = set(files.list_names(spark, shared_dir))
    result_df = measure(
        spark.range(5000).selectExpr("id / 7 AS score", "id % 2 AS label")
    )
    (new_entry,) = set(files.list_names(spark, shared_dir)) - existing_entries
    assert (
        spark.read.parquet(f"{shared_dir}/{new_entry}").count()
        == result_df.count()
        <= 10
    )


@pytest.mark.usefixtures("large_data_routes")
def test_bucketed_copy_is_reused_and_not_shuffled_in_join(spark, tmp_path):
    labels_df = materialize(spark.range(100).selectExpr("id", "id % 2 AS label"))
    first_df, second_df = (
        bucketed_copy(labels_df, "id", str(tmp_path)) for _ in range(2)
    )
    assert sorted(first_df.inputFiles()) == sorted(second_df.inputFiles())
    joined_df = materialize(spark.range(90, 110)).join(second_df, "id")
    assert physical_plan(joined_df).count("Exchange") == 1 and joined_df.count() == 10
    assert (
        bucketed_copy(
            materialize(labels_df.where("id < 5")), "id", str(tmp_path)
        ).count()
        == 5
    )
