"""Deterministic pseudo-random numbers derived only from a seed and a row's key.

Unlike ``rand()``, they are stable across task retries and repartitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from propensity.functions.literals import quoted

HASH_BITS = 32


def seeded_row_hash(keys: Sequence[str], seed: int) -> str:
    """Return SQL for a uniform integer in [0, 2**32): the first eight hex digits of MD5('seed:key:key...').

    MD5 is used so that a split can be reproduced in any database.
    """
    key_exprs = ", ".join(f"CAST({quoted(key)} AS STRING)" for key in keys)
    digest = f"md5(concat_ws(':', '{int(seed)}', {key_exprs}))"
    return f"CAST(conv(left({digest}, {HASH_BITS // 4}), 16, 10) AS BIGINT)"


def random_fold(keys: Sequence[str], num_folds: int, seed: int) -> str:
    """Return SQL that assigns each row to one of ``num_folds`` equally likely folds, numbered from 0."""
    return f"CAST(pmod({seeded_row_hash(keys, seed)}, {int(num_folds)}) AS INT)"


def key_fold(key: str, num_folds: int) -> str:
    """Return SQL for an integer key modulo ``num_folds``, non-negative even for negative keys."""
    return f"CAST(pmod({quoted(key)}, {int(num_folds)}) AS INT)"
