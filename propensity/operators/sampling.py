"""Deterministic, unstratified splits of a table into samples.

A row's sample depends only on the seed and the table's keys, which must be unique and non-null.
Full rows are never shuffled: an exact split finds each sample's boundary hash from the key columns
alone, then assigns each row by comparing its seeded hash with those boundaries.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, struct, when

from propensity.functions.draws import HASH_BITS, random_fold, seeded_row_hash
from propensity.functions.literals import quoted
from propensity.operators.columns import with_sql_columns, select_columns
from propensity.operators.ordering import with_row_number

SAMPLE = "sample_name"
FOUR_WAY_SAMPLES = ("dev", "profile", "val1", "val2")

_BUCKET_EXPR = f"shiftright(_draw, {HASH_BITS - 10})"


def holdout_sizes(total: int, dev_share: float) -> dict[str, int]:
    """Return the row counts for 'dev' (rounded down) and 'val'."""
    dev = math.floor(total * dev_share)
    return {"dev": dev, "val": total - dev}


def four_way_sizes(total: int, shares: Sequence[float]) -> dict[str, int]:
    """Return row counts per sample, allocating 'val2', 'val1' and 'profile' in order, rounded up."""
    dev_share, profile_share, val1_share, val2_share = shares
    val2 = math.ceil(total * val2_share)
    val1 = math.ceil((total - val2) * (val1_share / (1 - val2_share)))
    profile = math.ceil(
        (total - val2 - val1) * (profile_share / (dev_share + profile_share))
    )
    return dict(
        zip(FOUR_WAY_SAMPLES, (total - val2 - val1 - profile, profile, val1, val2))
    )


def holdout_split(
    df: DataFrame, keys: Sequence[str], dev_share: float = 0.8, seed: int = 10
) -> DataFrame:
    """Add ``sample_name``: 'dev' for exactly ``floor(N * dev_share)`` rows, 'val' for the rest."""
    if not 0 <= dev_share <= 1:
        raise ValueError(f"dev_share must lie between 0 and 1, not {dev_share}")
    return exact_split(df, keys, seed, lambda total: holdout_sizes(total, dev_share))


def four_way_split(
    df: DataFrame,
    keys: Sequence[str],
    shares: Sequence[float] = (0.4, 0.2, 0.2, 0.2),
    seed: int = 100,
) -> DataFrame:
    """Add ``sample_name``: 'dev', 'profile', 'val1' or 'val2', with exact sample sizes.

    Preprocessing is fitted on the profile sample, which prevents target leakage into the dev
    features. Val1 is for model selection and val2 for final evaluation.
    """
    if len(shares) != 4 or min(shares) <= 0 or not math.isclose(sum(shares), 1):
        raise ValueError(
            f"shares must be four positive numbers that sum to 1, not {shares}"
        )
    return exact_split(df, keys, seed, lambda total: four_way_sizes(total, shares))


def kfold_split(
    df: DataFrame,
    keys: Sequence[str],
    held_out: int,
    num_folds: int = 5,
    seed: int = 10,
) -> DataFrame:
    """Add a random ``fold``, and ``sample_name``: 'val' in the held-out fold, else 'dev'."""
    if not 0 <= held_out < num_folds:
        raise ValueError(
            f"held_out must be a fold from 0 to {num_folds - 1}, not {held_out}"
        )
    folds_df = with_sql_columns(df, {"fold": random_fold(keys, num_folds, seed)})
    return with_sql_columns(folds_df, {SAMPLE: f"IF(fold = {held_out}, 'val', 'dev')"})


def exclude_sample(
    df: DataFrame, sample_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in ``sample_df``."""
    return df.join(select_columns(sample_df, keys).distinct(), list(keys), "left_anti")


def exact_split(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    sizes_fn: Callable[[int], dict[str, int]],
) -> DataFrame:
    """Assign rows, ordered by seeded hash and keys, to samples of ``sizes_fn(N)`` rows."""
    hashed = with_sql_columns(df, {"_draw": seeded_row_hash(keys, seed)})
    key_hashes = select_columns(hashed, ["_draw", *keys])
    bucket_counts = sorted(key_hashes.groupBy(expr(_BUCKET_EXPR)).count().collect())
    sizes = sizes_fn(sum(count for _, count in bucket_counts))
    *leading_samples, last_sample = [name for name, size in sizes.items() if size] or [
        next(iter(sizes))
    ]
    end_positions = list(itertools.accumulate(sizes[name] for name in leading_samples))

    sample_col = lit(last_sample)
    for name, boundary_row in reversed(
        list(
            zip(
                leading_samples,
                _get_rows_at_positions(key_hashes, bucket_counts, end_positions),
            )
        )
    ):
        sample_col = when(_is_at_or_before(key_hashes, boundary_row), name).otherwise(
            sample_col
        )
    return hashed.withColumn(SAMPLE, sample_col).drop("_draw")


def _get_rows_at_positions(
    key_hashes: DataFrame, bucket_counts: Sequence[Row], positions: Sequence[int]
) -> list[Row]:
    """Return the rows at the given one-based positions in hash order, sorting only their buckets."""
    if not positions:
        return []
    offsets = [0, *itertools.accumulate(count for _, count in bucket_counts)]
    bucket_indices = [
        bisect.bisect_left(offsets, position) - 1 for position in positions
    ]
    targets = [
        (bucket_counts[i][0], position - offsets[i])
        for i, position in zip(bucket_indices, positions)
    ]
    candidates = with_sql_columns(key_hashes, {"_bucket": _BUCKET_EXPR}).where(
        col("_bucket").isin([bucket for bucket, _ in targets])
    )
    order = [col(quoted(name)) for name in key_hashes.columns]
    ranked = with_row_number(
        candidates,
        ["_bucket"],
        order,
        "_rank",
        sum(bucket_counts[i][1] for i in bucket_indices),
    )
    is_target = " OR ".join(
        f"(_bucket = {bucket} AND _rank = {rank})" for bucket, rank in targets
    )
    rows_by_target = {
        (row["_bucket"], row["_rank"]): row for row in ranked.where(is_target).collect()
    }
    return [rows_by_target[target] for target in targets]


def _is_at_or_before(key_hashes: DataFrame, boundary_row: Row) -> Column:
    upper_bound = [
        lit(boundary_row[field.name]).cast(field.dataType)
        for field in key_hashes.schema
    ]
    return struct(*map(quoted, key_hashes.columns)) <= struct(*upper_bound)
