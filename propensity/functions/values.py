"""Library-wide rules for parsing raw values as missing values, numbers and category levels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from propensity.functions.literals import quoted

# Matches an ASCII decimal number with optional sign, exponent and surrounding spaces. Stricter than
# Spark's cast, which also accepts strings such as '1d', '0x1p3' and 'Infinity'.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

_FLOAT_TYPES = (FloatType, DoubleType)


def blank_to_null(field: StructField) -> str:
    """Return SQL that converts empty strings and NaN to null, preserving the data type and whitespace."""
    column = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return f"IF({column} = '', NULL, {column})"
    if isinstance(field.dataType, _FLOAT_TYPES):
        return f"IF(isnan({column}), NULL, {column})"
    return column


def is_missing(field: StructField) -> str:
    """Return a SQL predicate that is true when the column is null, an empty string or NaN."""
    return f"({blank_to_null(field)} IS NULL)"


def as_number(field: StructField) -> str:
    """Return SQL that casts the column to a finite double, or null for values such as 'n/a' or infinity."""
    column = quoted(field.name)
    if isinstance(field.dataType, _FLOAT_TYPES):
        return _finite_or_null(f"CAST({column} AS DOUBLE)")
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return f"CAST({column} AS DOUBLE)"
    text = f"CAST({column} AS STRING)"
    return _finite_or_null(
        f"IF({text} RLIKE r'{DECIMAL_PATTERN}', try_cast({text} AS DOUBLE), NULL)"
    )


def _finite_or_null(expr: str) -> str:
    # x - x is NaN for an infinity and +0.0 for finite x, so this also normalises -0.0 to 0.0.
    return f"nanvl({expr} + ({expr} - {expr}), NULL)"


def as_level(field: StructField) -> str:
    """Return SQL that casts the column to a string category level, mapping all missing values to null."""
    expr = blank_to_null(field)
    if isinstance(field.dataType, _FLOAT_TYPES):
        expr = f"{expr} + 0.0F"
    return f"CAST({expr} AS STRING)"


def count_edges_below(expr: str, edges: Iterable[str]) -> str:
    """Return SQL that counts the ascending ``edges`` strictly below ``expr``, or null if ``expr`` is null."""
    edges = list(edges)
    when_clauses = " ".join(
        f"WHEN {expr} <= {edge} THEN {i}" for i, edge in enumerate(edges)
    )
    return f"CASE {when_clauses} WHEN {expr} IS NOT NULL THEN {len(edges)} END"
