"""Exact running totals and ranks that never sort a large group in one task.

``Window.partitionBy(group).orderBy(value)`` sends a whole group to a single task, so it is used
only for groups known to be small. Larger groups are range-partitioned into slices of similar size.
Each slice is sorted independently and offset by the totals of the preceding slices.
The slice boundaries are approximate, but they only affect partitioning: results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from propensity.functions.literals import quoted
from propensity.operators.columns import with_sql_columns, aggregate_by, union_all
from propensity.operators.lookups import Lookup, join_lookups
from propensity.runtime import WINDOW_ROWS, materialize

# Maps each count column of ValueCounts to the suffix of its cum_* and total_* columns.
_MEASURES = {"row_count": "rows", "positives": "positives"}
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

_SLICE_ROWS = 1_000_000
_MAX_SLICES = 20_000
# Finer slices mean fewer value-count rows have to be sorted.
_MIN_VALUE_COUNT_SLICES = 256


@dataclass(frozen=True)
class ValueCounts:
    """``row_count`` and ``positives`` for each distinct finite ``value`` within ``groups``.

    Equal values are aggregated before the shuffle, so even a heavily skewed value costs one row.
    Quantiles, KS, gains and entropy splits are all derived from these counts. Callers that already
    know the number of values in the largest group can pass ``largest_group`` to skip recounting.
    """

    table: DataFrame
    groups: Sequence[str]
    largest_group: float = math.inf

    @classmethod
    def of(
        cls,
        df: DataFrame,
        groups: Sequence[str],
        row_count: str = "1",
        positives: str = "0",
    ) -> ValueCounts:
        """Sum the ``row_count`` and ``positives`` SQL expressions per group and non-null ``value``."""
        counts = aggregate_by(
            df,
            [*groups, "value"],
            row_count=f"sum(IF(value IS NULL, 0, {row_count}))",
            positives=f"sum(CAST({positives} AS BIGINT))",
        )
        # A filter on the value itself would be pushed down and compute a model's scores twice.
        return cls(materialize(counts.where("row_count > 0")), groups)

    def running(self, descending: bool = False, detail: str = "true") -> DataFrame:
        """Return the value counts with running totals in value order.

        Adds ``cum_rows`` and ``cum_positives`` (current row included), the group's ``total_rows``
        and ``total_positives``, and ``next_value`` (null for the last row).

        Most callers need individual values only in a few ranges, such as around a quantile. A slice
        that does not match the SQL predicate ``detail`` is not sorted, and is returned as one
        summary row spanning ``first_value`` to ``value``. The predicate is evaluated on that
        summary row and may use ``OVER whole_group``.
        """
        order = "value DESC" if descending else "value"
        small_df, sliced_df = self._small_and_sliced
        small_totals = _with_totals(
            with_sql_columns(small_df, {"first_value": "value"}), self.groups, order
        )
        if sliced_df is None:
            return small_totals

        slice_keys = [*self.groups, "_slice"]
        first_expr, last_expr = (
            ("max(value)", "min(value)") if descending else ("min(value)", "max(value)")
        )
        sum_exprs = {measure: f"sum({measure})" for measure in _MEASURES}
        slices = aggregate_by(
            sliced_df, slice_keys, first_value=first_expr, value=last_expr, **sum_exprs
        )
        needs_detail = (
            f"nvl({detail.replace('whole_group', _group_window(self.groups))}, false)"
        )
        slices = materialize(
            with_sql_columns(
                _with_totals(slices, self.groups, order), {"_wanted": needs_detail}
            )
        )
        expanded = _expand_slices(slices.where("_wanted"), sliced_df, slice_keys, order)
        return union_all([small_totals, expanded, slices.where("NOT _wanted")]).drop(
            "_slice", "_wanted"
        )

    @cached_property
    def _small_and_sliced(self) -> tuple[DataFrame, DataFrame | None]:
        """The rows of small groups, and the rows of large groups with a ``_slice`` id (or None)."""
        spark = self.table.sparkSession
        max_window_rows = WINDOW_ROWS.get(spark)
        if (
            self.largest_group <= max_window_rows
            or (num_rows := self.table.count()) <= max_window_rows
        ):
            return self.table, None
        large_groups = Lookup.of(
            _find_large_groups(self.table, self.groups), self.groups
        )
        if not large_groups.size:
            return self.table, None
        joined = join_lookups(self.table, large_groups)
        small_df, large_df = (
            joined.where(f"_rows IS {check}").drop("_rows")
            for check in ("NULL", "NOT NULL")
        )
        # All groups can share the boundaries, because a group's subset of a small slice is also small.
        num_slices = max(_slice_count(spark, num_rows), _MIN_VALUE_COUNT_SLICES)
        boundaries = large_df.approxQuantile(
            "value", [i / num_slices for i in range(num_slices)], 0.5 / num_slices
        )
        return small_df, bucketize(
            with_sql_columns(large_df, {"_slice": "value"}), {"_slice": boundaries}
        )


def _find_large_groups(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    return aggregate_by(df, groups, _rows="count(*)").where(
        f"_rows > {WINDOW_ROWS.get(df.sparkSession)}"
    )


def _expand_slices(
    slices: DataFrame, values: DataFrame, slice_keys: Sequence[str], order: str
) -> DataFrame:
    """Expand slices to one row per value, with running totals offset by the preceding slices."""
    offsets = slices.selectExpr(
        *map(quoted, slice_keys),
        "next_value",
        *(
            f"cum_{suffix} - {measure} AS cum_{suffix}"
            for measure, suffix in _MEASURES.items()
        ),
        *(f"total_{suffix}" for suffix in _MEASURES.values()),
    )
    exprs = {
        "first_value": "value",
        "next_value": f"nvl(lead(value) OVER {_ordered_window(slice_keys, order)}, next_value)",
    }
    for measure, suffix in _MEASURES.items():
        exprs[f"cum_{suffix}"] = (
            f"cum_{suffix} + sum({measure}) OVER {_cumulative_window(slice_keys, order)}"
        )
    matched = join_lookups(values, Lookup.measured(offsets, slice_keys)).where(
        "total_rows IS NOT NULL"
    )
    return with_sql_columns(matched, exprs)


def _with_totals(counts: DataFrame, groups: Sequence[str], order: str) -> DataFrame:
    exprs = {"next_value": f"lead(first_value) OVER {_ordered_window(groups, order)}"}
    for measure, suffix in _MEASURES.items():
        exprs[f"cum_{suffix}"] = (
            f"sum({measure}) OVER {_cumulative_window(groups, order)}"
        )
        # Use the same ordering so that Spark computes all the columns in one window operator.
        exprs[f"total_{suffix}"] = (
            f"sum({measure}) OVER {_ordered_window(groups, order, _UNBOUNDED_FRAME)}"
        )
    return with_sql_columns(counts, exprs)


def bucketize(df: DataFrame, boundaries: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each value in the given columns with the number of distinct boundaries strictly below it.

    Every column needs at least one boundary. Uses binary search, so it scales to thousands of them.
    """
    if not boundaries:
        return df
    input_cols = {f"_number_{i}": quoted(name) for i, name in enumerate(boundaries)}
    output_cols = {name: f"_band_{i}" for i, name in enumerate(boundaries)}
    splits = [
        sorted(
            {
                -math.inf,
                *(math.nextafter(boundary, math.inf) for boundary in col_boundaries),
                math.inf,
            }
        )
        for col_boundaries in boundaries.values()
    ]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(input_cols),
        outputCols=list(output_cols.values()),
    )
    bucketed = bucketizer.transform(with_sql_columns(df, input_cols))
    result = with_sql_columns(
        bucketed,
        {name: f"int({output_col})" for name, output_col in output_cols.items()},
    )
    return result.drop(*input_cols, *output_cols.values())


def with_row_number(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    output_col: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Add a unique, consecutive row number within each group, starting at 1 in the given order.

    ``max_rows`` is an upper bound on the row count, for callers that already know one.
    """
    spark = df.sparkSession
    max_rows = df.count() if max_rows is None else max_rows
    group_cols = [quoted(group) for group in groups]
    if max_rows <= WINDOW_ROWS.get(spark) or _find_large_groups(df, groups).isEmpty():
        window = Window.partitionBy(*group_cols).orderBy(*order)
        return df.withColumn(output_col, row_number().over(window).cast("bigint"))

    # Break ties by input partition id, so that even a long run of identical rows is split into slices.
    sorted_df = materialize(
        df.withColumn("_slice", spark_partition_id())
        .repartitionByRange(
            _slice_count(spark, max_rows), *group_cols, *order, "_slice"
        )
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    slice_keys = [*groups, "_slice"]
    slices = aggregate_by(sorted_df, slice_keys, _rows="count(*)", _last="max(_place)")
    offset_expr = f"sum(_rows) OVER {_cumulative_window(groups, '_slice')} - _last"
    offsets = with_sql_columns(slices, {"_shift": offset_expr}).drop("_rows", "_last")
    numbered = with_sql_columns(
        join_lookups(sorted_df, Lookup.of(offsets, slice_keys)),
        {output_col: "_place + _shift"},
    )
    return numbered.drop("_slice", "_place", "_shift")


def _slice_count(spark: SparkSession, num_rows: int) -> int:
    num_slices = max(
        num_rows // _SLICE_ROWS + 1, 4 * spark.sparkContext.defaultParallelism
    )
    return min(num_slices, _MAX_SLICES)


def _partition_by_clause(groups: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(map(quoted, groups))}" if groups else ""


def _group_window(groups: Sequence[str]) -> str:
    return f"({_partition_by_clause(groups)})"


def _ordered_window(groups: Sequence[str], order: str, frame: str = "") -> str:
    return f"({_partition_by_clause(groups)} ORDER BY {order} {frame})"


def _cumulative_window(groups: Sequence[str], order: str) -> str:
    return _ordered_window(groups, order, "ROWS UNBOUNDED PRECEDING")
