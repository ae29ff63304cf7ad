"""Lookups that map category levels to their fitted encodings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from propensity.functions.literals import double, quoted
from propensity.functions.values import as_level
from propensity.operators.columns import with_sql_columns, build_column_exprs
from propensity.operators.lookups import Lookup, join_lookups
from propensity.runtime import BROADCAST_BYTES

# Roughly 100 levels. Below this size, a map literal lookup is cheaper than a join, which copies the
# entire row once per feature.
_MAX_CONSTANT_BYTES = 8192


def replace_levels(
    df: DataFrame,
    lookup_df: DataFrame,
    table_bytes: Mapping[str, int],
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Replace features with ``encoded`` from a lookup table keyed by ``feature`` and ``level_value``.

    ``table_bytes`` maps each feature to the size of its lookup rows, which determines the lookup
    strategy. Levels absent from the table become null.
    """
    level_exprs = build_column_exprs(df, table_bytes, as_level)
    max_inline_bytes = (
        0 if also_on else min(_MAX_CONSTANT_BYTES, BROADCAST_BYTES.get(df.sparkSession))
    )
    inline_exprs = {
        name: expr
        for name, expr in level_exprs.items()
        if table_bytes[name] < max_inline_bytes
    }
    joined_cols = {
        name: f"_encoded_{index}"
        for index, name in enumerate(level_exprs)
        if name not in inline_exprs
    }
    lookups = []
    for name, output_col in joined_cols.items():
        join_keys = {
            "level_value": level_exprs[name],
            **{key: quoted(key) for key in also_on},
        }
        feature_df = lookup_df.where(col("feature") == name).selectExpr(
            *map(quoted, join_keys), f"encoded AS {output_col}"
        )
        lookups.append(Lookup(feature_df, join_keys, table_bytes[name]))
    encoded_df = with_sql_columns(
        join_lookups(df, *lookups),
        joined_cols | _map_lookup_exprs(lookup_df, inline_exprs),
    )
    return encoded_df.drop(*joined_cols.values())


def _map_lookup_exprs(
    lookup_df: DataFrame, level_exprs: Mapping[str, str]
) -> dict[str, str]:
    """Build a SQL map literal lookup for each feature, using '' as the key for the missing level."""
    if not level_exprs:
        return {}
    entries: dict[str, list[str]] = {name: [] for name in level_exprs}
    # Levels come from the data, so hex-encode them instead of interpolating raw text into the SQL.
    filtered_df = lookup_df.where(col("feature").isin(list(level_exprs)))
    for name, level_hex, encoded_value in filtered_df.selectExpr(
        "feature", "hex(level_value)", "encoded"
    ).collect():
        entries[name].append(f"string(X'{level_hex or ''}'), {double(encoded_value)}")
    encoded_type = dict(lookup_df.dtypes)["encoded"]
    return {
        name: f"CAST(map({', '.join(entries[name])}) AS MAP<STRING, {encoded_type}>)[nvl({expr}, '')]"
        for name, expr in level_exprs.items()
    }
