from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from propensity.models import samples
from propensity.models.samples import Sample


@pytest.mark.parametrize("empty_splits", [0, 2])
def test_held_sample_has_bounded_partition_size(spark, monkeypatch, empty_splits):
    monkeypatch.setattr(samples, "_MIN_CELLS_PER_TASK", 100)
    monkeypatch.setattr(samples, "_MAX_CELLS_PER_TASK", 1000)
    cores = spark.sparkContext.defaultParallelism
    num_rows = 4000 * cores
    num_partitions = 1 + empty_splits * cores
    df = spark.range(0, num_rows * num_partitions, 1, num_partitions).where(
        f"id < {num_rows}"
    )
    with Sample.of(
        df.selectExpr("id", "id AS x", "int(id % 4 = 0) AS y"), "y", ["id"]
    ).held() as sample:
        assert sample.counts == (num_rows, num_rows // 4)
        partition_sizes = (
            sample.rows.groupBy(spark_partition_id()).count().toPandas()["count"]
        )
    assert partition_sizes.sum() == num_rows and partition_sizes.max() < 1200
