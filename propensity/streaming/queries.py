"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from propensity.stores.versioned import Batch, TableStore


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use ``count`` state store partitions for queries started in this block."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_store_query(
    writer: DataStreamWriter,
    folder: str,
    interval: str | None,
    process_batch: Callable[[DataFrame, TableStore, Batch], object],
) -> StreamingQuery:
    """Start a query that applies ``process_batch`` to the store in ``folder`` exactly once per micro-batch.

    After a failure, Spark replays the last micro-batch with the same batch ID. The replay is skipped
    if the store has already committed it.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, folder)
        if store.skips(str(batch_id)):
            # A stateful query commits its state only when its output is consumed, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.batch(str(batch_id)) as batch:
            process_batch(batch_df, store, batch)

    return start(writer.foreachBatch(commit_batch), f"{folder}/checkpoint", interval)
