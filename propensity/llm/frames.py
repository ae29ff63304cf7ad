"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from propensity.runtime import materialize, stored_briefly

# Small Arrow batches limit off-heap memory usage on the executors.
ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
# Delete an intermediate table's shuffle files as soon as the table is written.
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``rows``, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_key() -> Column:
    """Build a non-null key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a table of any size, using salting to handle skewed join keys. ``rows`` is read twice.

    The salt is derived from ``spread_by``. Each table row is replicated only for the salts that occur
    with its key, so a rare key needs one copy while a hot key is distributed across all tasks.
    """
    salt_col = unique_column_name(rows, "salt")
    salted_rows = rows.withColumn(
        salt_col, pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows)))
    )
    replicated_table = salted_rows.select(key, salt_col).distinct().join(table, key)
    return salted_rows.join(replicated_table, [key, salt_col], how).drop(salt_col)


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Run a left ``salted_join`` against a lookup table with one row per key, keeping unmatched rows."""
    return salted_join(rows, table, key, spread_by, "left")


def bounded_sample(rows: DataFrame, sample_hash: Column, max_rows: int) -> pa.Table:
    """Collect the ``max_rows`` rows with the lowest 64-bit ``sample_hash``, in deterministic order.

    Rows are downsampled before sorting, so tasks send about twice ``max_rows`` in total instead of
    that many each.
    """
    fraction = 2 * max_rows / max(rows.count(), 1)
    sampled_rows = rows.where(sample_hash / 2.0**64 + 0.5 <= fraction)
    return sampled_rows.orderBy(sample_hash, *rows.columns).limit(max_rows).toArrow()


def kept(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and return a copy that lazy results can safely read."""
    with _low_footprint_conf(rows):
        return materialize(rows)


class ScratchTables(ExitStack):
    """Context manager for intermediate tables in the shared directory, which are deleted on exit."""

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a temporary table and return a DataFrame that reads from it."""
        with _low_footprint_conf(rows):
            return self.enter_context(stored_briefly(rows))


@contextmanager
def _low_footprint_conf(rows: DataFrame) -> Iterator[None]:
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        for name, value in (ARROW_BATCH_SIZE_CONF, _SHUFFLE_CLEANUP_CONF):
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        yield
