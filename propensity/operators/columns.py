"""Changing the shape of a wide table. Nothing here runs a job."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructField

from propensity.functions.literals import quoted
from propensity.functions.values import as_level, as_number, blank_to_null

# The name under which melted tables carry the label, so that no feature can collide with it.
MELTED_LABEL = "_label"


class MissingColumnsError(ValueError):
    """A table lacks columns that the caller listed."""


def validate_required_columns(
    rows: DataFrame, names: Iterable[str], source: str
) -> None:
    """Raise if ``rows`` lacks any of ``names``, compared exactly."""
    absent = sorted(set(names) - set(rows.columns))
    if absent:
        raise MissingColumnsError(
            f"{source} lacks the listed columns: {', '.join(absent)}"
        )


def select_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, each once."""
    return rows.selectExpr(*map(quoted, dict.fromkeys(names)))


def with_sql_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns, given as SQL text, in a single projection."""
    if not expressions:
        return rows
    columns = {name: quoted(name) for name in rows.columns}
    columns.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return rows.selectExpr(*columns.values())


def build_column_exprs(
    rows: DataFrame, names: Iterable[str], expression: Callable[[StructField], str]
) -> dict[str, str]:
    """One SQL expression for each named column."""
    names = list(names)
    validate_required_columns(rows, names, "The table")
    fields = {field.name: field for field in rows.schema}
    return {name: expression(fields[name]) for name in names}


def blanks_to_nulls(rows: DataFrame) -> DataFrame:
    """Turn empty text and NaN into null in every column."""
    return with_sql_columns(rows, build_column_exprs(rows, rows.columns, blank_to_null))


def parse_numeric_columns(rows: DataFrame, features: Iterable[str]) -> DataFrame:
    """Turn ``features`` into doubles; whatever is not a finite number becomes null."""
    return with_sql_columns(rows, build_column_exprs(rows, features, as_number))


def select_common_columns(
    dev: DataFrame, val: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Keep the columns that both tables have, in the order of ``dev``."""
    in_val = set(val.columns)
    common = [name for name in dev.columns if name in in_val]
    return select_columns(dev, common), select_columns(val, common)


def separate_label(
    rows: DataFrame, keys: Sequence[str], label: str
) -> tuple[DataFrame, DataFrame]:
    """The table without its label, and the label with the row keys."""
    return rows.drop(label), select_columns(rows, [*keys, label])


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping repeated rows; an absent column is null."""
    return functools.reduce(lambda top, more: top.unionByName(more, True), tables)


def union_with_source(tables: Mapping[str, DataFrame], origin: str) -> DataFrame:
    """Append tables under a first column, ``origin``, that names where each row came from."""
    return union_all(
        rows.select(lit(name).alias(origin), "*") for name, rows in tables.items()
    )


def melt(
    rows: DataFrame,
    values: Mapping[str, str],
    value_type: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One (``feature``, ``value``) row per input row and entry of ``values``.

    Grouping this long form handles any number of features in one job and one small piece of
    generated code. ``carry`` holds SQL expressions that are repeated on each of those rows.
    """
    if not values:
        empty = ["'' AS feature", f"CAST(NULL AS {value_type}) AS value"]
        return rows.selectExpr(*carry, *empty).where("false")
    cells = [
        f"CAST({sql} AS {value_type}) AS {quoted(name)}" for name, sql in values.items()
    ]
    wide = rows.selectExpr(*carry, *cells)
    carried = [quoted(name) for name in wide.columns[: len(carry)]]
    return wide.unpivot(carried, None, "feature", "value")


def melt_numeric(
    rows: DataFrame, features: Iterable[str], label: str | None = None
) -> DataFrame:
    """The long form of the finite numbers in ``features``; missing cells give no row."""
    cells = melt(
        rows,
        build_column_exprs(rows, features, as_number),
        "double",
        _melted_label_exprs(label),
    )
    return cells.where("value IS NOT NULL")


def melt_categorical(
    rows: DataFrame, features: Iterable[str], label: str | None = None
) -> DataFrame:
    """The long form of ``features`` as category levels, with null for the missing level."""
    return melt(
        rows,
        build_column_exprs(rows, features, as_level),
        "string",
        _melted_label_exprs(label),
    )


def _melted_label_exprs(label: str | None) -> list[str]:
    return [f"{quoted(label)} AS {MELTED_LABEL}"] if label else []


def aggregate_by(
    rows: DataFrame, groups: Iterable[str], /, **measures: str
) -> DataFrame:
    """Group by literal column names and compute named aggregates given as SQL text."""
    aggregates = [expr(f"{sql} AS {quoted(name)}") for name, sql in measures.items()]
    return rows.groupBy(*map(quoted, groups)).agg(*aggregates)


def response_counts(rows: DataFrame, groups: Iterable[str], label: str) -> DataFrame:
    """``row_count`` and ``positives`` for each group."""
    positives = f"count_if({quoted(label)} = 1)"
    return aggregate_by(rows, groups, row_count="count(*)", positives=positives)
