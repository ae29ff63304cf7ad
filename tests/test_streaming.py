"""Streaming recovery tests: each job fails after publishing a batch but before Spark commits it."""

from __future__ import annotations

import datetime
import functools
import math

import pytest
from pyspark.errors import StreamingQueryException

from propensity import files
from propensity.features.preparation import Preparation
from propensity.operators.columns import blanks_to_nulls
from propensity.operators.gains import decile_edges, gains_at_edges
from propensity.operators.response import level_counts, with_rate
from propensity.runtime import create_local_df, materialize
from propensity.sources.parquet_files import bucketed_copy
from propensity.streaming.ingest import CampaignIngest
from propensity.streaming.monitors import GainsMonitor, LiveRiskTables
from propensity.streaming.queries import read_parquet_stream
from propensity.streaming.scoring import TransformSink
from tests.support import collect_sorted


@pytest.fixture
def rows(spark):
    timestamps = [
        datetime.datetime(2024, 6, 30, 23, 59),
        datetime.datetime(2024, 1, 1),
        None,
    ]
    return create_local_df(
        spark,
        [
            (
                key,
                timestamps[key % 3],
                ["a", "", " ", None][key % 4],
                key / 7 if key % 5 else math.nan,
                key % 2,
            )
            for key in range(60)
        ],
        "id long, mailed_at timestamp_ntz, c string, score double, label int",
    )


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that streams a DataFrame to a job in three batches, failing on the second."""
    input_dir = str(tmp_path / "inbox")
    original_publish = files.publish_text

    def publish_and_fail(*args):
        original_publish(*args)
        raise InterruptedError

    def stream_in_batches(df, start_queries):
        def run_batch(condition):
            df.where(condition).coalesce(1).write.mode("append").parquet(input_dir)
            for query in start_queries(
                read_parquet_stream(spark, input_dir, df.schema)
            ):
                query.awaitTermination()

        run_batch("id >= 40")
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "publish_text", publish_and_fail)
            run_batch("id < 10")
        run_batch("id >= 10 AND id < 40")

    return stream_in_batches


def test_ingest_writes_rows_exactly_once_and_counts_by_event_date(
    spark, rows, deliver, tmp_path
):
    job = CampaignIngest(spark, str(tmp_path))
    deliver(
        rows,
        lambda stream_df: job.start(
            stream_df, "id", ["c", "score"], "label", "mailed_at"
        ),
    )
    assert collect_sorted(job.rows()) == collect_sorted(
        blanks_to_nulls(rows), "id", "c", "score"
    )
    days = [None, datetime.date(2024, 1, 1), datetime.date(2024, 6, 30)]
    assert collect_sorted(job.daily_counts()) == [(day, 20, 10, 14) for day in days]


def test_streaming_risk_tables_match_batch_aggregation(spark, rows, deliver, tmp_path):
    job = LiveRiskTables(spark, str(tmp_path))
    deliver(rows, lambda stream_df: [job.start(stream_df, ["c", "id"], "label")])
    assert collect_sorted(job.read()) == collect_sorted(
        with_rate(level_counts(rows, ["c", "id"], "label"))
    )


@pytest.mark.usefixtures("either_route")
def test_streaming_transform_matches_batch_transform(spark, rows, deliver, tmp_path):
    model = Preparation(["score"], ["c"], "label").fit(rows.where("id < 30"))
    job = TransformSink(spark, str(tmp_path))
    columns = ["id", *model.outputs]
    deliver(rows, lambda stream_df: [job.start(stream_df, model, columns)])
    assert collect_sorted(job.read()) == collect_sorted(model.transform(rows), *columns)


def test_streaming_gains_match_batch_gains(spark, rows, deliver, tmp_path):
    scores_df = rows.selectExpr("id", "id % 7 AS model", "score")
    labels_df = rows.select("id", "label").where("id != 12")
    edges = decile_edges(scores_df.where("id < 45 AND model > 0"), ["model"])
    job = GainsMonitor(spark, str(tmp_path))
    get_bucketed_labels = functools.partial(
        bucketed_copy, materialize(labels_df), "id", str(tmp_path / "labels")
    )
    deliver(
        scores_df,
        lambda stream_df: [job.start(stream_df, get_bucketed_labels(), ["id"], edges)],
    )
    assert collect_sorted(job.read()) == collect_sorted(
        gains_at_edges(scores_df.join(labels_df, "id"), edges)
    )
    assert job.read().where("model = 0").isEmpty()
