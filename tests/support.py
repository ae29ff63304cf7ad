"""Helpers for comparing results, and brute-force reference implementations of the metrics."""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "campaign_a",
    "campaign_b",
    "feature_catalog",
    "model_dev",
    "model_val",
    "candidate_models",
    "candidate_scores",
]

# Lower the AQE thresholds so that a few thousand rows are enough to trigger skew join handling.
SKEW_TEST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by all columns with nulls first."""
    df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def collect_column(df: DataFrame, column: str, order_by: str = "id") -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def numbers_of(values: pd.Series) -> pd.Series:
    """Cast a raw column to float, replacing unparseable and non-finite values with NaN."""
    return pd.to_numeric(values, "coerce").astype(float).where(np.isfinite)


def read_report(report_dir: Path | str) -> pd.DataFrame:
    """Read a directory of CSV files with pandas, as a consumer outside Spark would."""
    options = {
        "keep_default_na": False,
        "na_values": [""],
        "float_precision": "round_trip",
    }
    parts = [
        pd.read_csv(file, **options) for file in sorted(Path(report_dir).glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def stop_here(*_: object) -> None:
    """Simulate the job being killed during the step this stub replaces."""
    raise InterruptedError


def make_synthetic_sample(num_rows: int, seed: int) -> pd.DataFrame:
    """Generate low-cardinality model input in which the label depends on only two features."""
    rng = np.random.default_rng(seed)
    strong, weak, noise = rng.integers(0, 10, (3, num_rows))
    labels = rng.logistic(size=num_rows) < 0.5 * strong - 0.3 * weak - 2.5
    columns = {"strong": strong, "weak": weak * 0.1, "noise": noise, "constant": 0.7}
    return pd.DataFrame(
        {
            "id": np.arange(num_rows) - num_rows // 2,
            **columns,
            "y": labels.astype("int32"),
        }
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the DuckDB result, ignoring row order and float rounding."""
    actual, expected = result_df.toArrow(), run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], field.name


def brute_force_ks(scores, labels) -> float | None:
    scores, labels = np.asarray(scores, float), np.asarray(labels)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return None
    return 100 * max(
        (positives >= cutoff).mean() - (negatives >= cutoff).mean()
        for cutoff in np.unique(scores)
    )


def brute_force_deciles(scores) -> np.ndarray:
    sorted_scores = np.sort(scores)
    return sum(
        np.asarray(scores) > sorted_scores[k * (len(sorted_scores) - 1) // 10]
        for k in range(1, 10)
    )
