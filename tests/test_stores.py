from __future__ import annotations

import datetime
import math

import pytest

from propensity import files
from propensity.plans import publishing
from propensity.runtime import create_local_df
from propensity.stores import versioned
from propensity.stores.risk import RiskTableStore
from propensity.stores.scores import ScoreStore
from propensity.stores.versioned import TableStore
from tests.support import read_pandas, collect_sorted, stop_here


def counts(spark, *rows):
    return create_local_df(spark, rows, "route int, row_count long, positives long")


def make_predictions_df(spark, *rows):
    """Build a predictions DataFrame from (model_id, row_id, prediction, day of March 2024) tuples."""
    return create_local_df(
        spark,
        [
            (model_id, "A", row_id, value, datetime.datetime(2024, 3, day))
            for model_id, row_id, value, day in rows
        ],
        "model_id long, campaign string, row_id long, prediction double, scored_at timestamp_ntz",
    )


def test_reader_keeps_snapshot_and_stale_writer_is_rejected(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    stale_store = TableStore(spark, str(tmp_path))
    with store.batch("first") as batch:
        batch.replace("numbers", spark.range(2))
    snapshot_df = store.read("numbers")
    with store.batch("second") as batch:
        batch.replace("numbers", spark.range(5, 6))
    with pytest.raises(FileExistsError), stale_store.batch("other") as batch:
        batch.replace("numbers", spark.range(9))
    assert collect_sorted(snapshot_df) == [(0,), (1,)]
    assert collect_sorted(TableStore(spark, str(tmp_path)).read("numbers")) == [(5,)]


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="numbers"):
        TableStore(spark, str(tmp_path)).read("numbers")


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def open_store():
        return RiskTableStore(spark, str(tmp_path))

    open_store().merge("spring", counts(spark, (1, 4, 1), (None, 2, 0)))
    rows_before = collect_sorted(open_store().read())
    summer_df = counts(spark, (None, 2, 1), (2, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", stop_here)
        open_store().merge("summer", summer_df)
    assert collect_sorted(open_store().read()) == rows_before

    assert [open_store().merge("summer", summer_df) for _ in range(2)] == [True, False]
    assert collect_sorted(open_store().read()) == [
        (None, 4, 1, "updated", 0.25),
        (1, 4, 1, "kept", 0.25),
        (2, 1, 1, "inserted", 1.0),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 2, 1, 0)])
def test_current_scores_are_independent_of_batch_order(spark, tmp_path, order):
    batches = [
        make_predictions_df(
            spark, (1, 1, 0.9, 1), (1, 2, 0.3, 5), (2, 1, 0.7, 1), (2, 1, 0.7, 1)
        ),
        make_predictions_df(spark, (1, 1, 0.2, 2), (1, 2, 0.4, 5)),
        make_predictions_df(
            spark, (1, 1, math.inf, 9), (1, 2, None, 9), (1, 3, math.nan, 9)
        ),
    ]
    store = ScoreStore(spark, str(tmp_path))
    for batch_index in order:
        store.upsert(str(batch_index), batches[batch_index])
    expected = [(1, 1, 0.2), (1, 2, 0.4), (2, 1, 0.7)]
    assert collect_sorted(store.scores(), "model_id", "row_id", "score") == expected
    assert collect_sorted(store.quarantine(), "row_id") == [(1,), (2,), (3,)]


def test_upsert_across_all_models_writes_only_updated_rows(
    spark, tmp_path, monkeypatch
):
    store = ScoreStore(spark, str(tmp_path))
    store.upsert(
        "all",
        make_predictions_df(
            spark, *((model, row, 0.5, 1) for model in range(30) for row in range(50))
        ),
    )
    files_before = set(store.scores().inputFiles())
    updates_df = make_predictions_df(
        spark, *((model, 1, 0.6, 2) for model in range(30)), (3, 2, None, 2)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", stop_here)
        store.upsert("some", updates_df)
    assert (
        set(store.scores().inputFiles()) == files_before
        and store.quarantine().isEmpty()
    )

    store.upsert("some", updates_df)
    assert (
        spark.read.parquet(*set(store.scores().inputFiles()) - files_before).count()
        == 30
    )
    assert collect_sorted(store.scores().groupBy("score").count()) == [
        (0.5, 1470),
        (0.6, 30),
    ]


def test_compaction_keeps_manifest_small_and_removes_merged_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLDERS_PER_TIER", 2)
    for i in range(12):
        RiskTableStore(spark, str(tmp_path)).merge(
            f"batch-{i}", counts(spark, (i % 2, 3, 1))
        )
    risk_table = RiskTableStore(spark, str(tmp_path))
    assert not risk_table.merge("batch-0", counts(spark, (0, 3, 1)))
    assert collect_sorted(risk_table.read()) == [
        (0, 18, 6, "kept", 1 / 3),
        (1, 18, 6, "updated", 1 / 3),
    ]
    assert (
        len(risk_table.store.paths("risk_table")) <= 6
        and risk_table.store.unused_folders() == []
    )
    assert "batch-10" not in max((tmp_path / "manifests").glob("*.json")).read_text()


def test_unused_folders_from_other_runs_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    with store.batch() as batch:
        batch.replace("numbers", spark.range(1))
    previous_run_paths = store.paths("numbers")
    monkeypatch.setattr(versioned, "_written_here", {})
    for table_name in ("numbers", "numbers", "other"):
        with store.batch() as batch:
            batch.replace(table_name, spark.range(2))
    assert store.unused_folders() == previous_run_paths


def test_risk_table_merge_applies_new_campaigns_and_skips_retries(
    spark, tiny_dir, data_dir, tmp_path, caplog
):
    def merge_and_count(input_dir, **options):
        merged_df = publishing.risk_table_merge(
            spark, input_dir, str(tmp_path), **options
        )
        return merged_df.toPandas().row_count.sum()

    base_count = merge_and_count(tiny_dir)
    added_count = len(read_pandas(data_dir, "campaign_b"))
    assert merge_and_count(tiny_dir) == base_count and "skipped" in caplog.text
    assert (
        merge_and_count(data_dir, campaigns=["campaign_b"]) == base_count + added_count
    )
    kwargs = {"campaigns": ["campaign_b"], "batch_id": "autumn"}
    assert (
        merge_and_count(data_dir, **kwargs)
        == merge_and_count(tiny_dir, **kwargs)
        == base_count + 2 * added_count
    )


def test_appended_input_files_are_processed_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in box"
    store_dir = str(tmp_path / "store")
    for rows in ([(1, 1, 0.2, 1), (1, 2, None, 1)], [(1, 1, 0.7, 2), (1, 3, 0.1, 2)]):
        make_predictions_df(spark, *rows).write.mode("append").parquet(
            f"{input_dir}/candidate_scores.parquet"
        )
        for _ in range(2):
            scores_df = publishing.score_store_upsert(spark, str(input_dir), store_dir)
    assert collect_sorted(scores_df, "row_id", "score") == [(1, 0.7), (3, 0.1)]
    assert ScoreStore(spark, store_dir).quarantine().count() == 1
