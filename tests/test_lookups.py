from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from propensity.operators.lookups import Lookup, _find_hot_key_hashes, join_lookups
from propensity.runtime import BROADCAST_BYTES, create_local_df
from tests.support import collect_column, physical_plan, settings


@pytest.mark.usefixtures("either_route")
def test_join_is_null_safe_and_preserves_row_count(spark):
    lookup_df = create_local_df(
        spark,
        [("a", None, 1), (None, "a", 2), ("", "", 3)],
        "p string, q string, n int",
    )
    keys = [("a", None), (None, "a"), (None, None), ("", ""), ("a", None)]
    df = create_local_df(
        spark, [(i, *key) for i, key in enumerate(keys)], "id long, p string, q string"
    )
    enriched = join_lookups(df, Lookup.of(lookup_df, ["p", "q"]))
    assert enriched.columns == ["id", "p", "q", "n"]
    assert collect_column(enriched, "n") == [1, 2, None, 3, 1]


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    lookup = Lookup.of(
        spark.range(100).selectExpr("id", "repeat('x', 1000) AS text"), ["id"]
    )
    assert "BroadcastHashJoin" in physical_plan(join_lookups(spark.range(10), lookup))
    with settings(spark, {BROADCAST_BYTES.setting: "100000"}):
        assert "Broadcast" not in physical_plan(join_lookups(spark.range(10), lookup))


@pytest.mark.usefixtures("large_data_routes")
@pytest.mark.parametrize(
    "hot_key", ["7", "-1", "NULL"], ids=["known", "unknown", "null"]
)
def test_hot_key_is_distributed_across_partitions(spark, hot_key):
    df = spark.range(0, 48_000, 1, 8).selectExpr(
        f"int(IF(id % 2 = 0, {hot_key}, id)) AS k"
    )
    lookup = Lookup.of(spark.range(48_000).selectExpr("id AS k", "id + 1 AS n"), ["k"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        enriched = (
            join_lookups(df, lookup).withColumn("task", spark_partition_id()).toPandas()
        )
    assert len(enriched) == 48_000
    assert enriched.task.value_counts().max() < 1.2 * 48_000 / 8
    has_match = enriched.k >= 0
    assert (enriched.n[has_match] == enriched.k[has_match] + 1).all() and enriched.n[
        ~has_match
    ].isna().all()


def test_hot_key_detection_is_exact_with_many_shuffle_partitions(spark):
    df = spark.range(100_000).selectExpr("IF(id < 1600, id % 20, id) AS k")
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        actual = _find_hot_key_hashes(df, {"k": "k"})
    assert sorted(actual) == sorted(
        row[0] for row in spark.range(20).selectExpr("xxhash64(id)").collect()
    )


@pytest.mark.parametrize(
    "key, hot_keys", [("id", 0), ("IF(id % 5 = 0, NULL, id)", 1)], ids=["even", "hot"]
)
def test_hot_key_detection_shuffles_few_rows(spark, monkeypatch, capsys, key, hot_keys):
    df = spark.range(0, 100_000, 1, 4)
    original_collect = type(df).collect

    def collect_and_explain(self):
        rows = original_collect(self)
        self.explain("formatted")
        return rows

    monkeypatch.setattr(type(df), "collect", collect_and_explain)
    assert len(_find_hot_key_hashes(df, {"k": key})) == hot_keys
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 5000


@pytest.mark.parametrize("size, hot", [(1600, ["NULL", "-1L"]), (1, ["NULL"]), (0, [])])
def test_hot_key_must_exceed_half_the_average_partition_size(spark, size, hot):
    # With 1600 rows in 8 partitions the threshold is 100 rows: null and -1 have 101 each, -2 has exactly 100.
    key_expr = "CASE WHEN id < 101 THEN NULL WHEN id < 202 THEN -1 WHEN id < 302 THEN -2 ELSE id DIV 2 END"
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        actual = _find_hot_key_hashes(spark.range(size), {"k": key_expr})
    assert sorted(actual) == sorted(
        spark.sql(f"SELECT xxhash64({value})").first()[0] for value in hot
    )
