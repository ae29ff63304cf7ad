"""Transform a subset of a wide table's columns without shuffling the rest."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id
from pyspark.sql.types import StructType

from propensity.functions.literals import quoted
from propensity.operators.columns import with_sql_columns, select_columns
from propensity.runtime import session_settings

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def transform_columns(
    scan_df: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the rows of ``transform(scan_df)``, shuffling only ``columns``.

    ``transform`` must read only ``columns``, pass other columns through, and emit one row per input row.
    Each result is shuffled back to its source partition and zipped with the rest of its row, so
    ``scan_df`` must be a direct file scan with deterministic contents and row order. The job fails if
    the two scans do not match.

    Column pruning does not apply: all other columns are read, whatever is selected from the result.
    """
    if scan_df.isEmpty():
        return transform(scan_df)
    spark = scan_df.sparkSession
    checksum = F.hash(*map(quoted, columns))
    tracking_columns = {
        "_split": spark_partition_id(),
        "_place": monotonically_increasing_id(),
        "_sent": checksum,
    }
    # Pin the partition count: file splits depend on the core count, which can change between scans.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_CONF) or str(
        spark.sparkContext.defaultParallelism
    )
    with session_settings(spark, {_MIN_PARTITIONS_CONF: min_partitions}):
        passthrough_df = scan_df.withColumn("_kept", checksum).drop(*columns)
        transformed_df = (
            transform(select_columns(scan_df, columns).withColumns(tracking_columns))
            .repartitionById(passthrough_df.rdd.getNumPartitions(), "_split")
            .sortWithinPartitions("_place")
            .drop("_split", "_place")
        )
        zipped_df = _zip_by_position(
            passthrough_df.drop(*transformed_df.columns), transformed_df
        )
    alignment_check = "assert_true(_sent = _kept, 'The rows changed order between two readings') IS NULL"
    validated_df = zipped_df.where(alignment_check).drop("_sent", "_kept")
    return select_columns(
        validated_df,
        [
            name
            for name in scan_df.columns + transformed_df.columns
            if name in validated_df.columns
        ],
    )


def _zip_by_position(left: DataFrame, right: DataFrame) -> DataFrame:
    """Zip rows by position. Only RDDs support this, and Java RDDs avoid Python serialization."""
    spark = left.sparkSession
    # Legacy Java date classes cannot represent the dates skipped by the Gregorian calendar cutover.
    with session_settings(spark, {"spark.sql.datetime.java8API.enabled": "true"}):
        left_jdf = _cast_strings_to_binary(left)._jdf
        right_jdf = _cast_strings_to_binary(right)._jdf
        encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
            left_jdf.encoder(), right_jdf.encoder()
        )
        pairs = spark._jsparkSession.createDataset(
            left_jdf.javaRDD().zip(right_jdf.javaRDD()).rdd(), encoder
        )
    schema = StructType([*left.schema, *right.schema]).toNullable()
    return DataFrame(pairs.toDF(), spark).select("_1.*", "_2.*").to(schema)


def _cast_strings_to_binary(df: DataFrame) -> DataFrame:
    """Cast string columns to binary to skip RDD decoding, which is slow and corrupts invalid UTF-8."""
    return with_sql_columns(
        df,
        {
            name: f"binary({quoted(name)})"
            for name, dtype in df.dtypes
            if dtype == "string"
        },
    )
