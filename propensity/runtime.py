"""Runtime utilities for all jobs: size thresholds, shared storage, caching and concurrency."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from propensity.files import TempFolder


@dataclass(frozen=True)
class ConfigThreshold:
    """A configurable size at which an operator switches execution strategy. It never affects results."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


WINDOW_ROWS = ConfigThreshold("spark.propensity.maxWindowRows", 200_000)
BROADCAST_BYTES = ConfigThreshold("spark.propensity.maxBroadcastBytes", 64 << 20)
HISTOGRAM_BYTES = ConfigThreshold("spark.propensity.maxHistogramBytes", 128 << 20)
CONCURRENT_JOBS = ConfigThreshold("spark.propensity.maxConcurrentJobs", 8)

# The JVM does not JIT-compile larger methods. This limit makes Spark use smaller ones for wide rows.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# By default Parquet first checks page size after 100 rows, which is too late when each row is a large block.
_PAGE_SIZE_CHECK_OPTIONS = {"parquet.page.size.row.check.min": "4"}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a folder in its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/propensity"
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job in the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame backed by that copy.

    This truncates the lineage, so losing an executor later costs only a re-read. The copy is kept
    until the enclosing ``scratch_scope`` exits or, if there is none, until the application ends.
    """
    return _write_and_reload(rows, _scoped_folder(rows.sparkSession))


@contextmanager
def stored_briefly(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy when the ``with`` block exits."""
    folder = TempFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    try:
        yield _write_and_reload(rows, folder, partition_by)
    finally:
        folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything this thread wrote with ``materialize`` inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize_and_release(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a small result and delete the larger intermediate tables used to compute it."""
    folder = _scoped_folder(spark)
    with scratch_scope():
        return _write_and_reload(compute(), folder)


def _scoped_folder(spark: SparkSession) -> TempFolder:
    folder = TempFolder(spark, get_shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


def _write_and_reload(
    rows: DataFrame, folder: TempFolder, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.mode("append").options(**_PAGE_SIZE_CHECK_OPTIONS).partitionBy(
        *partition_by
    ).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark SQL settings for the duration of a ``with`` block."""
    with ExitStack() as stack:
        for key, value in values.items():
            if (previous_value := spark.conf.get(key)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side records, such as one per feature or per fit."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS.get(spark)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
