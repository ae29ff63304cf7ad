from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pytest import approx

from propensity.llm import jobs
from propensity.llm.curriculum import (
    plan_mix,
    assign_schedules_round_robin,
    training_order,
)
from propensity.runtime import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, sort_records
from tests.support import read_pandas, collect_sorted, settings


def corpus(spark, n_docs: int, source_expr: str):
    """Create ten-word documents whose source is given by the SQL expression ``source_expr``."""
    return spark.range(n_docs).selectExpr(
        "id AS doc_id", "repeat('word ', 10) AS text", f"{source_expr} AS source"
    )


def make_schedules_df(spark, **schedules):
    return create_local_df(
        spark, schedules.items(), "source string, schedule array<double>"
    )


def test_assigns_schedules_in_code_point_order_with_nulls_last(spark):
    docs = create_local_df(
        spark, [(name,) for name in ["b", None, "Z", "é", "a", "b"]], "source string"
    )
    assigned_df = assign_schedules_round_robin(
        docs, [(3, 3), (1, 1), (2, 2)]
    ).selectExpr("source", "schedule[0]")
    assert dict(assigned_df.collect()) == {"Z": 3, "a": 1, "b": 2, "é": 3, None: 1}


def test_redistributes_all_excess_budget_from_exhausted_sources(spark):
    docs = corpus(
        spark,
        100,
        "CASE WHEN id < 5 THEN 'a' WHEN id < 25 THEN 'b' WHEN id < 90 THEN 'c' END",
    )
    plan_df = plan_mix(
        docs,
        make_schedules_df(spark, a=[3, 3], b=[1, 1], c=[2, 2]),
        budget=1.5,
        max_epochs=2,
    )
    # Of the 1500-word budget, a is capped at 100 of its 750, then b at 400 of its 467; c supplies the rest.
    totals_df = plan_df.groupBy("source").agg(
        F.max("mix.target"), F.sum("mix.taken"), F.max("mix.taken")
    )
    expected = [
        (None, 0, 0, 0),
        ("a", 100, 100, 20),
        ("b", 400, 400, 20),
        ("c", 1000, 1000, 20),
    ]
    assert collect_sorted(totals_df) == expected


def test_training_order_follows_cumulative_schedule_weights(spark):
    schedules = {"falls": [2, 0], "peaks": [0, 2, 0], "waits": [0, 0, 4]}
    docs = corpus(spark, 1500, "array('falls', 'peaks', 'waits')[int(id % 3)]")
    plan_df = plan_mix(
        docs, make_schedules_df(spark, **schedules), budget=1.6, max_epochs=2
    )
    samples = training_order(plan_df).toPandas()
    assert (
        len(samples) == 2400
        and samples.position.is_monotonic_increasing
        and samples.position.between(0, 1).all()
    )
    times = (np.arange(10_000) + 0.5) / 10_000
    for source, schedule in schedules.items():
        source_samples = samples[samples.source == source]
        expected = (
            800
            * np.interp(times, np.linspace(0, 1, len(schedule)), schedule).cumsum()
            / len(times)
        )
        assert (
            np.abs(np.searchsorted(source_samples.position, times) - expected).max() < 1
        )
        assert source_samples.doc_id[:500].is_unique


def test_plan_balances_skewed_source_and_is_independent_of_partition_count(spark):
    docs = corpus(spark, 6000, "IF(id % 10 = 0, 'rare', 'hot')")
    schedules_df = make_schedules_df(spark, hot=[1, 2], rare=[2, 1])

    def collect_plan(n_partitions: int, seed: int = 0):
        conf = {
            "spark.sql.shuffle.partitions": str(n_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with settings(spark, conf):
            plan_df = plan_mix(docs, schedules_df, 0.5, seed=seed).withColumn(
                "task", spark_partition_id()
            )
            result = plan_df.selectExpr(
                "doc_id", "task", "get(mix.positions, 0) AS position"
            ).toPandas()
        return result.set_index("doc_id").sort_index()

    baseline = collect_plan(2)
    repartitioned = collect_plan(8)
    reseeded = collect_plan(8, seed=1)
    assert baseline.position.equals(
        repartitioned.position
    ) and not repartitioned.position.equals(reseeded.position)
    assert repartitioned.task.value_counts().max() < 0.3 * len(repartitioned)


def test_plan_preserves_edge_case_rows_and_columns(odd_docs, no_docs):
    plan_df = plan_mix(
        odd_docs,
        assign_schedules_round_robin(odd_docs, jobs.SCHEDULES),
        budget=5,
        max_epochs=2,
    )
    assert sorted(plan_df.columns) == sorted(odd_docs.columns)
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = sort_records((doc_id, size, 2 * size, "extra") for doc_id, size in sizes)
    assert (
        collect_sorted(plan_df, "doc_id", "mix.size", "mix.taken", "mix_key")
        == expected
    )
    assert (
        training_order(
            plan_mix(no_docs, assign_schedules_round_robin(no_docs, jobs.SCHEDULES))
        ).collect()
        == []
    )


@pytest.mark.parametrize("schedule", [[1], [1, -1], [1, None], [1, float("nan")]])
def test_rejects_invalid_schedule(spark, schedule):
    with pytest.raises(ValueError, match="web needs one schedule"):
        plan_mix(corpus(spark, 1, "'web'"), make_schedules_df(spark, web=schedule))


def test_source_mix_job_matches_reference_budget_allocation(spark, data_dir):
    result = (
        jobs.source_mix(spark, data_dir)
        .toPandas()
        .merge(read_pandas(data_dir, "documents"))
    )
    by_source = result.groupby("source")
    sizes = by_source["size"].sum().to_numpy()
    weights = np.resize([3.0, 1.0, 2.0], len(sizes))
    targets = 1.5 * sizes.sum() * weights / weights.sum()
    while (excess := np.maximum(targets - 2 * sizes, 0).sum()) > 0:
        weights = weights * (targets < 2 * sizes)
        targets = np.minimum(targets, 2 * sizes) + excess * weights / weights.sum()
    assert by_source.target.max().tolist() == approx(targets.tolist())
    assert (abs(by_source.taken.sum() - targets) <= by_source["size"].max() / 2).all()
    assert set(result.taken / result["size"]) == {0, 1, 2}


def test_source_mix_job_writes_all_samples_in_training_order(spark, data_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = jobs.source_mix(spark, data_dir, output_dir=str(tmp_path)).toPandas()
    part_files = sorted((tmp_path / "training_order").glob("part-*"))
    samples = pd.concat(map(pd.read_parquet, part_files))
    assert len(part_files) > 1 and samples.position.is_monotonic_increasing
    sampled_docs = result[result.taken > 0].set_index("doc_id")
    samples_by_doc = samples.groupby("doc_id")
    assert samples_by_doc["size"].sum().to_dict() == sampled_docs.taken.to_dict()
    assert (
        samples_by_doc.position.first().to_dict()
        == sampled_docs.first_position.to_dict()
    )
    assert (
        samples_by_doc.position.last().to_dict() == sampled_docs.last_position.to_dict()
    )
    assert len(sampled_docs) < len(result) == len(read_pandas(data_dir, "documents"))
