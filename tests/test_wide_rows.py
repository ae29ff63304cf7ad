"""Tests that wide rows are encoded without being shuffled and match the join-based result."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from propensity.features.risk import CombinedRiskEncoder
from propensity.operators.wide_rows import transform_columns
from propensity.plans import encodings, encodings_sql
from propensity.plans.tables import KEY, Tables
from propensity.runtime import materialize
from tests.support import assert_matches_sql, collect_sorted, settings

pytestmark = pytest.mark.usefixtures("large_data_routes")


@pytest.fixture
def odd_rows(spark):
    """Return duplicated rows with null IDs, missing levels and a skewed key covering 20% of the rows."""
    df = spark.range(0, 3000, 1, 5).selectExpr(
        "nullif(id % 1000, 7) AS id",
        "IF(id % 5 = 0, NULL, id % 400) AS `route.id`",
        "IF(id % 5 = 0, '1', array('1', '11', '', ' ', NULL, 'é')[int(id % 6)]) AS offer",
        # Deliberately invalid UTF-8 to simulate corrupted text.
        "IF(id % 3 = 0, string(X'41FF42'), NULL) AS `free.text`",
        "array(double('NaN'), double('-Inf'), NULL, id)[int(id % 4)] AS balance",
        "timestamp'1582-10-10 01:02:03.000004' AS mailed_at",
        "timestamp_ntz'2024-03-31 02:30:00.000001' AS loaded_at",
        "int(id % 7 = 0) AS y",
    )
    return materialize(df.union(df))


@pytest.mark.parametrize(
    "output, drop_inputs", [("risk", True), ("risk", False), ("balance", True)]
)
def test_transform_scan_matches_transform(odd_rows, output, drop_inputs):
    encoder = CombinedRiskEncoder(
        ["route.id", "offer"], "y", output, drop_inputs=drop_inputs
    )
    model = encoder.fit(odd_rows.where("id < 300"))
    encoded_df = model.transform_scan(odd_rows)
    expected_df = model.transform(odd_rows)
    assert encoded_df.dtypes == expected_df.dtypes
    assert encoded_df.count() == 6000 and encoded_df.exceptAll(expected_df).isEmpty()


@pytest.mark.parametrize("kept", ["id < 0", "id = 11"], ids=["no rows", "empty splits"])
def test_transform_scan_handles_empty_input_and_empty_partitions(odd_rows, kept):
    model = CombinedRiskEncoder(["offer"], "y", "risk").fit(odd_rows)
    scan_df = odd_rows.where(kept).select("id", "offer")
    assert collect_sorted(model.transform_scan(scan_df)) == collect_sorted(
        model.transform(scan_df)
    )


def test_transform_columns_rejects_nondeterministic_input(spark):
    nondeterministic_df = spark.range(100).withColumn(
        "code", expr("reflect('java.util.UUID', 'randomUUID')")
    )
    with pytest.raises(Exception, match="changed order"):
        transform_columns(nondeterministic_df, ["code"], lambda df: df).collect()


@pytest.mark.parametrize(
    "own", [{}, {"spark.sql.files.minPartitionNum": "3"}], ids=["unset", "set"]
)
def test_transform_columns_preserves_min_partition_num_config(spark, odd_rows, own):
    config_key = "spark.sql.files.minPartitionNum"
    with settings(spark, own):
        assert (
            transform_columns(odd_rows, ["offer"], lambda df: df.repartition(4)).count()
            == 6000
        )
        assert spark.conf.get(config_key) == own.get(config_key)


def test_encoded_campaigns_are_written_without_shuffle(spark, tiny_dir, tmp_path):
    result_df = encodings.combined_risk_encode(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(result_df, encodings_sql.COMBINED_RISK_ENCODE, tiny_dir)
    for campaign, source_df in Tables(spark, tiny_dir).campaigns.items():
        written_df = spark.read.parquet(f"{tmp_path}/encoded/campaign={campaign}")
        assert set(source_df.columns) - set(written_df.columns) == set(
            encodings.COMBINED_FEATURES
        )
        assert written_df.select(KEY).collect() == source_df.select(KEY).collect()
