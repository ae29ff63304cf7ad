"""Parquet read and write helpers for jobs."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from propensity import files
from propensity.functions.literals import quoted


def write_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back, with the partition columns last."""
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def arrow_location(spark: SparkSession, folder: str) -> tuple[FileSystem, str] | None:
    """Return the Arrow file system and path for ``folder``, or None if Arrow cannot resolve it."""
    folder = files.qualify_path(spark, folder)
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    try:
        return FileSystem.from_uri(folder)
    except (pa.ArrowException, OSError):
        return None


def write_row_groups(
    rows: DataFrame,
    build_row_groups: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]],
    empty_df: DataFrame,
    folder: str,
    **options: object,
) -> None:
    """Write a new table with Arrow's columnar writer, calling ``build_row_groups`` on each partition.

    ``empty_df`` supplies the schema when there is no output, and ``arrow_location`` must be able to
    resolve ``folder``. The commit is atomic and includes only files from task attempts Spark accepted.
    """
    spark = rows.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    staging = files.ManagedFolder(
        spark, files.qualify_path(spark, folder).rpartition("/")[0], "_draft"
    )
    fs, arrow_path = arrow_location(spark, staging.path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        for row_group in build_row_groups(batches):
            writer = writer or pq.ParquetWriter(
                f"{arrow_path}/{name}", row_group.schema, fs, **options
            )
            writer.write_table(row_group)
        if writer:
            writer.close()
            yield pa.record_batch({"name": [name]})

    try:
        written_files = rows.mapInArrow(write_partition, "name string").collect()
        for index, (name,) in enumerate(written_files):
            files.move(
                spark,
                f"{staging.path}/{name}",
                f"{staging.path}/table/part-{index:05}-{name}",
            )
        if not written_files:
            empty_df.write.parquet(f"{staging.path}/table")
        files.touch(spark, f"{staging.path}/table/_SUCCESS")
        files.move(spark, f"{staging.path}/table", folder)
    finally:
        staging.remove()


def input_files(rows: DataFrame) -> dict[str, str]:
    """Return the input file paths of ``rows``, keyed by file fingerprint."""
    return {
        files.file_fingerprint(rows.sparkSession, path): path
        for path in map(unquote, rows.inputFiles())
    }


def bucketed_copy(rows: DataFrame, key: str, folder: str) -> DataFrame:
    """Return a copy of ``rows`` bucketed by ``key``, so that joins on that key do not shuffle it.

    ``rows`` must be a projection of a stored table. The copy is cached in ``folder`` and rewritten
    only when the input files, schema, key or bucket count change.
    """
    spark = rows.sparkSession
    folder = files.qualify_path(spark, folder)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ddl = rows.schema.toNullable().toDDL()
    version = hashlib.sha256(
        repr([sorted(input_files(rows)), ddl, key, n_buckets]).encode()
    ).hexdigest()
    copy_paths = (
        f"{folder}/{version}/{name}"
        for name in files.list_names(spark, f"{folder}/{version}")
    )
    cached_path = next(
        (path for path in copy_paths if files.exists(spark, f"{path}/_SUCCESS")), None
    )
    table_name = f"bucketed_{uuid.uuid4().hex}"
    if cached_path:
        layout = f"USING parquet CLUSTERED BY ({quoted(key)}) INTO {n_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({ddl}) {layout} LOCATION :path",
            {"path": cached_path},
        )
    else:
        writer = rows.repartition(n_buckets, quoted(key)).write.bucketBy(n_buckets, key)
        writer.saveAsTable(
            table_name, "parquet", path=f"{folder}/{version}/{table_name}"
        )
    bucketed_df = spark.table(table_name)
    # The table is external, so dropping it removes the catalog entry but keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
