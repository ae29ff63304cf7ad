"""Hash-based detection of duplicate columns that avoids comparing every pair."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from propensity.functions.literals import quoted
from propensity.functions.values import blank_to_null
from propensity.operators.columns import (
    with_sql_columns,
    build_column_exprs,
    melt,
    aggregate_by,
)


def duplicate_columns(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> dict[str, str]:
    """Map each duplicate feature to the last identical column in ``features``.

    Duplicates have the same data type and are equal on every row, with missing values treated as equal.
    One pass fingerprints each column, and columns with equal fingerprints are then compared value by
    value, so a hash collision can cost an extra pass but never causes a false match.
    """
    value_exprs = build_column_exprs(rows, features, blank_to_null)
    duplicate_of: dict[str, str] = {}
    candidate_groups = _group_by_fingerprint(rows, value_exprs, keys)
    while candidate_groups := [group for group in candidate_groups if len(group) > 1]:
        pairs = {name: group[-1] for group in candidate_groups for name in group[:-1]}
        mismatch_exprs = {
            name: f"NOT {value_exprs[name]} <=> {value_exprs[reference]}"
            for name, reference in pairs.items()
        }
        mismatches_df = (
            melt(rows, mismatch_exprs, "boolean")
            .where("value")
            .select("feature")
            .distinct()
        )
        mismatched_cols = {row.feature for row in mismatches_df.collect()}
        duplicate_of.update(
            {
                name: reference
                for name, reference in pairs.items()
                if name not in mismatched_cols
            }
        )
        candidate_groups = [
            [name for name in group if name in mismatched_cols]
            for group in candidate_groups
        ]
    return duplicate_of


def deduplicate_features(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> list[str]:
    """Return ``features`` without duplicates, keeping the last of each group of identical columns."""
    duplicates = duplicate_columns(rows, features, keys)
    return [name for name in features if name not in duplicates]


def _group_by_fingerprint(
    rows: DataFrame, value_exprs: dict[str, str], keys: Sequence[str]
) -> list[list[str]]:
    keyed_df = with_sql_columns(
        rows, {"_row_hash": f"xxhash64({', '.join(map(quoted, keys))})"}
    )
    hashes_df = melt(
        keyed_df,
        {name: f"xxhash64(_row_hash, {sql})" for name, sql in value_exprs.items()},
        "bigint",
    )
    fingerprints = dict(
        aggregate_by(hashes_df, ["feature"], fingerprint="bit_xor(value)").collect()
    )
    dtypes = dict(rows.dtypes)
    groups = defaultdict(list)
    for name in value_exprs:
        groups[dtypes[name], fingerprints.get(name)].append(name)
    return list(groups.values())
