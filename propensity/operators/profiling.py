"""Data profiling for raw tables: missing values, inferred column kinds and categorical levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from propensity.functions.literals import quoted
from propensity.functions.values import as_number, blank_to_null, is_missing
from propensity.operators.columns import (
    with_sql_columns,
    build_column_exprs,
    melt,
    melt_categorical,
    aggregate_by,
)
from propensity.operators.distributions import fill_missing_features

# Maximum number of distinct values, including missing, for each column kind.
BINARY_LEVELS = 2
CATEGORICAL_LEVELS = 4
NUMERIC_LEVELS = 70

# A sketch of 2**16 registers has a relative standard error of 0.4%.
_SKETCH_BITS = 16


def missing_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``missing_count`` and ``row_count`` for each feature that has missing values."""
    melted = melt(df, build_column_exprs(df, features, is_missing), "boolean")
    counts = aggregate_by(
        melted, ["feature"], missing_count="count_if(value)", row_count="count(*)"
    )
    return counts.where("missing_count > 0")


def infer_kinds(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Infer each column's kind from its values, regardless of its data type.

    The first matching rule applies: 'Nulls' if all values are missing, 'String' if any value is
    non-numeric, 'Integers' if the sum has a fractional part, and otherwise 'Binary', 'Categorical',
    'Numeric' or 'Integers' by increasing cardinality. 'Integers' therefore covers any continuous or
    high-cardinality measure; ``is_integral`` indicates whether the values are actually integers.
    """

    def number_or_nan(field: StructField) -> str:
        return f"coalesce({as_number(field)}, IF({is_missing(field)}, NULL, double('NaN')))"

    melted = melt(df, build_column_exprs(df, features, number_or_nan), "double")
    value_counts = aggregate_by(melted, ["feature", "value"], copies="count(*)")
    # Sum fractional parts as integer millionths, so that the result is independent of row order.
    millionths = "CAST(CAST(value AS DECIMAL(24, 6)) % 1 * 1000000 AS BIGINT)"
    has_fraction = "NOT isnan(value) AND value != rint(value)"
    stats = aggregate_by(
        value_counts,
        ["feature"],
        present="count(value)",
        distinct_values="count(*)",
        has_text="bool_or(isnan(value))",
        is_integral=f"count_if({has_fraction}) = 0",
        fraction=f"sum(IF({has_fraction}, {millionths} * (copies % 1000000) % 1000000, 0))",
    )
    kind_expr = f"""CASE WHEN present = 0 THEN 'Nulls'
                    WHEN has_text THEN 'String'
                    WHEN fraction % 1000000 != 0 THEN 'Integers'
                    WHEN distinct_values <= {BINARY_LEVELS} THEN 'Binary'
                    WHEN distinct_values <= {CATEGORICAL_LEVELS} THEN 'Categorical'
                    WHEN distinct_values <= {NUMERIC_LEVELS} THEN 'Numeric'
                    ELSE 'Integers' END"""
    return with_sql_columns(
        fill_missing_features(stats, features, zero=["present"]), {"kind": kind_expr}
    ).selectExpr(
        "feature",
        "kind",
        "IF(kind IN ('Nulls', 'String'), NULL, distinct_values) AS distinct_values",
        "IF(kind IN ('Nulls', 'String'), NULL, is_integral) AS is_integral",
    )


def categorical_summary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's row count, level count and mode, treating missing as a level.

    Ties for the mode go to the missing level, then to the lexicographically smallest one.
    """
    level_counts = aggregate_by(
        melt_categorical(df, features), ["feature", "value"], copies="count(*)"
    )
    summary = aggregate_by(
        level_counts,
        ["feature"],
        row_count="sum(copies)",
        level_count="count(*)",
        top_level="min(struct(-copies, value)).value",
        top_count="max(copies)",
    )
    return fill_missing_features(
        summary, features, zero=["row_count", "level_count", "top_count"]
    )


def features_with_min_levels(
    df: DataFrame, features: Sequence[str], min_levels: int
) -> DataFrame:
    """Return exact level counts for features with at least ``min_levels`` levels, including missing."""
    levels = melt_categorical(df, features).distinct()
    return aggregate_by(levels, ["feature"], level_count="count(*)").where(
        f"level_count >= {min_levels}"
    )


def estimate_level_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute an exact ``missing_count`` and a HyperLogLog ``level_estimate``, shuffling only sketches."""

    def hash_or_null(field: StructField) -> str:
        return f"IF({is_missing(field)}, NULL, xxhash64({quoted(field.name)}))"

    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(value, {_SKETCH_BITS}))"
    counts = aggregate_by(
        melt(df, build_column_exprs(df, features, hash_or_null), "bigint"),
        ["feature"],
        missing_count="count_if(value IS NULL)",
        level_estimate=f"{estimate_expr} + least(count_if(value IS NULL), 1)",
    )
    return fill_missing_features(
        counts, features, zero=["missing_count", "level_estimate"]
    )


def find_unparseable_values(
    df: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the non-missing values that numeric parsing would silently convert to null."""

    def unparseable_or_null(field: StructField) -> str:
        return f"IF({as_number(field)} IS NULL, {blank_to_null(field)}, NULL)"

    key_exprs = [f"{quoted(key)} AS _key_{i}" for i, key in enumerate(keys)]
    melted = melt(
        df, build_column_exprs(df, features, unparseable_or_null), "string", key_exprs
    )
    return melted.where("value IS NOT NULL").toDF(*keys, "feature", "raw_value")
