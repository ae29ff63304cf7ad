"""Read and write spreadsheet-compatible RFC 4180 CSV, preserving whitespace, quotes and line breaks."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from propensity import files
from propensity.functions.literals import quoted
from propensity.runtime import run_concurrently

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame of any size to a new folder of CSV files, each with a header."""
    df.write.options(**CSV_OPTIONS).csv(folder)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder that replaces ``folder`` if the block completes without error.

    This gives readers one complete export at a stable path. Any previous export is archived in a
    sibling ``_superseded`` folder rather than deleted.
    """
    parent, _, name = folder.rpartition("/")
    version = f"{name}-{uuid.uuid4().hex}"
    yield f"{parent}/_draft-{version}"
    if files.exists(spark, folder):
        files.move(spark, folder, f"{parent}/_superseded/{version}")
    files.move(spark, f"{parent}/_draft-{version}", folder)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files, validating headers against ``schema``; without one, all columns are strings."""
    # Only string columns can contain line breaks, and multiLine makes files unsplittable across tasks.
    has_string_columns = schema is None or any(
        isinstance(field.dataType, StringType) for field in schema
    )
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=has_string_columns, enforceSchema=False
    )
    return reader.csv(path, schema=schema)


def write_report(report: DataFrame, folder: str) -> DataFrame:
    """Write a small report (one row per feature, fit or decile) as a single sorted CSV file.

    Returns the materialized report so that callers can reuse it without recomputation.
    """
    local_df = report.sparkSession.createDataFrame(report.toArrow(), report.schema)
    write_csv(
        local_df.coalesce(1).sortWithinPartitions(quoted(report.columns[0])), folder
    )
    return local_df


def write_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    """Write reports concurrently, each to a subfolder of ``folder`` named after the report."""
    jobs = [
        functools.partial(write_report, df, f"{folder}/{name}")
        for name, df in reports.items()
    ]
    run_concurrently(next(iter(reports.values())).sparkSession, jobs)
