"""Many-to-one joins that stay balanced when the lookup table is large and the keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod
from pyspark.sql.types import LongType, StringType

from propensity.functions.literals import quoted
from propensity.runtime import BROADCAST_BYTES, materialize

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8

# With this value, an average hash bucket holds a quarter of the hot-key row threshold.
_BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key.

    ``on`` maps each key column to the matching SQL expression on the DataFrame being enriched.
    Key comparison is null-safe. ``size`` is the table's measured size in bytes.
    """

    table: DataFrame
    on: Mapping[str, str]
    size: int

    @classmethod
    def of(cls, table: DataFrame, keys: Iterable[str]) -> Lookup:
        """Materialize and measure a table whose join keys have the same names on both sides."""
        return cls.measured(materialize(table), keys)

    @classmethod
    def measured(cls, table: DataFrame, keys: Iterable[str]) -> Lookup:
        """Like ``of``, but for a table that is already materialized and cheap to read twice."""
        size = table.selectExpr(f"sum({row_size_expr(table)})").first()[0] or 0
        return cls(table, {key: quoted(key) for key in keys}, size)


def broadcast_join(
    df: DataFrame, table: DataFrame, on: str | list[str] = "feature", how: str = "inner"
) -> DataFrame:
    """Broadcast-join a table with a few rows per data column, such as per-column ranges.

    The table's size is bounded by the schema and does not depend on the data's row count.
    """
    return df.join(broadcast(table), on, how)


def row_size_expr(table: DataFrame) -> str:
    """Build a SQL expression for the bytes that one row of a flat table takes in a hash join."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(table.columns)
    string_cols = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    return " + ".join(
        [
            f"{fixed_bytes}L",
            *(f"nvl(octet_length({quoted(c)}), 0)" for c in string_cols),
        ]
    )


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join each lookup's non-key columns onto ``df``, with nulls for unmatched keys.

    Tables are broadcast, smallest first, while their combined size stays within the broadcast
    limit. The rest use a shuffle join in which the hot keys of ``df`` are salted, so that no
    single task receives all the rows of a hot key.
    """
    broadcast_budget = BROADCAST_BYTES.get(df.sparkSession)
    result = df
    for lookup in sorted(lookups, key=lambda lookup: lookup.size):
        dtypes = dict(lookup.table.dtypes)
        key_aliases = {key: f"_key_{i}" for i, key in enumerate(lookup.on)}
        table = lookup.table.withColumnsRenamed(key_aliases)
        on = {
            key_aliases[key]: f"CAST({sql} AS {dtypes[key]})"
            for key, sql in lookup.on.items()
        }
        if not on:
            table = table.withColumn("_key", lit(0))
            on = {"_key": "0"}
        broadcast_budget -= lookup.size
        if broadcast_budget >= 0:
            result = _left_join(result, broadcast(table), on)
        else:
            result = _salted_join(result, table, on, _find_hot_key_hashes(df, on))
    return result


def _left_join(
    df: DataFrame, table: DataFrame, on: Mapping[str, str], also: str = "true"
) -> DataFrame:
    condition = " AND ".join([also, *(f"({sql}) <=> {key}" for key, sql in on.items())])
    return df.join(table, expr(condition), "left").drop(*on)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_key_hashes(df: DataFrame, on: Mapping[str, str]) -> list[int]:
    """Return hashes of keys that fill over half a shuffle partition (fewer than two per partition).

    Counting every key would shuffle them all, so count hash buckets first, then count individual
    keys only in buckets large enough to contain a hot key.
    """
    num_partitions = _shuffle_partitions(df)
    key_hash = expr(_key_hash(on.values()))
    bucket = pmod(key_hash, _BUCKETS_PER_PARTITION * num_partitions)
    bucket_sizes = dict(df.groupBy(bucket.alias("bucket")).count().collect())
    hot_threshold = sum(bucket_sizes.values()) / (2 * num_partitions)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > hot_threshold
    ]
    if not hot_buckets:
        return []
    key_counts = (
        df.where(bucket.isin(hot_buckets)).groupBy(key_hash.alias("key_hash")).count()
    )
    return [
        row.key_hash for row in key_counts.where(col("count") > hot_threshold).collect()
    ]


def _salted_join(
    df: DataFrame, table: DataFrame, on: Mapping[str, str], hot_hashes: list[int]
) -> DataFrame:
    """Left-join with hot keys salted across all partitions and other keys hash-partitioned."""
    num_partitions = _shuffle_partitions(df)
    hot_hashes_sql = ", ".join(["NULL", *(f"{value}L" for value in hot_hashes)])
    left_hash = _key_hash(on.values())
    right_hash = _key_hash(on)
    # Salt on the input partition and ids: unlike rand(), they are reproducible on task retry.
    id_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, LongType)
    ]
    salt = f"bigint(spark_partition_id()) + hash({', '.join(['0', *id_cols])})"
    left_partition = f"int(pmod(IF({left_hash} IN ({hot_hashes_sql}), {salt}, {left_hash}), {num_partitions})) AS _row_task"
    right_partitions = f"""explode(IF({right_hash} IN ({hot_hashes_sql}), sequence(0, {num_partitions - 1}),
                                 array(int(pmod({right_hash}, {num_partitions}))))) AS _task"""
    joined = _left_join(
        df.selectExpr("*", left_partition).repartitionById(num_partitions, "_row_task"),
        table.selectExpr("*", right_partitions)
        .repartitionById(num_partitions, "_task")
        .hint("merge"),
        on,
        also="_row_task = _task",
    )
    return joined.drop("_row_task", "_task")


def _key_hash(keys: Iterable[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
