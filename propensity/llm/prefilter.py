"""A size-limited Bloom filter that drops most unmatched rows before they are shuffled for a join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from propensity.llm.batches import cache_per_worker

HashFilter = Callable[[np.ndarray], np.ndarray]

_WORDS_PER_HASH = 4
# Cap the bitmap at 32 MB. Larger tables produce more false positives, but the join result is unchanged.
_MOST_WORDS = 1 << 22
# Blocked Bloom filter: each hash sets three bits in one word, selected by the hash bits at these offsets.
_BIT_CHOICES = (0, 40, 46)


def build_hash_filter(hashes: DataFrame) -> HashFilter:
    """Build a Bloom filter predicate for unsigned hashes from a materialized single-column table."""
    n_words = min(1 << (_WORDS_PER_HASH * hashes.count()).bit_length(), _MOST_WORDS)
    hashes_by_word = hashes.toDF("hash").groupBy(
        expr(f"shiftright(hash, 6) & {n_words - 1} AS word")
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_CHOICES
    )
    nonzero_words = hashes_by_word.agg(expr(f"bit_or({mask_expr}) AS bits")).toArrow()
    bitmap = np.zeros(n_words, np.uint64)
    bitmap[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    get_bitmap = cache_per_worker(np.asarray, bitmap)

    def might_contain(values: np.ndarray) -> np.ndarray:
        words = get_bitmap()[(values >> 6).view(np.int64) & (n_words - 1)]
        matches = words >> (values & 63) & 1 == 1
        for shift in _BIT_CHOICES[1:]:
            remaining = np.flatnonzero(matches)
            matches[remaining] = (
                words[remaining] >> (values[remaining] >> shift & 63) & 1 == 1
            )
        return matches

    return might_contain


def filtered_semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join wide ``rows`` to a materialized table of any size, prefiltering on ``key`` to reduce the shuffle."""
    might_contain = build_hash_filter(keys.select(xxhash64(key)))

    @arrow_udf("boolean")
    def may_match(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(hashes.to_numpy().view(np.uint64)))

    # Use a sort-merge join. A broadcast join would run the caller's next Python step in the same task,
    # so executors would start twice as many Python workers, which stay alive and retain their memory.
    return rows.where(may_match(xxhash64(key))).join(keys.hint("merge"), key, "semi")
