"""Weighted MinHash fingerprints using consistent weighted sampling (Ioffe, 2010), in pure Spark SQL.

For term weights x and y, each sample of two fingerprints matches with probability
sum(min(x, y)) / sum(max(x, y)), their generalised Jaccard similarity. Each sample is stored as four
hex digits, so different samples collide with probability 1 in 65,536.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from propensity.functions.literals import quoted

NUM_SAMPLES = 64
_DIGITS_PER_SAMPLE = 4


def text_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    num_samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of the full text, weighting lowercased words by term frequency.

    Null, empty and blank texts share one fingerprint. The result has one row per distinct key,
    including null. Duplicate rows are collapsed, and different texts with the same key are combined
    using each word's maximum count. Other columns are ignored. Words are counted within each row,
    so only the samples are shuffled. No shuffle is needed if ``docs`` is partitioned by a key.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    words = regexp_extract_all(lower(F.col(quoted(text_col))), lit(r"\S+"), 0)
    run_ends_sql = (
        "filter(sequence(1, size(terms)), n -> NOT get(terms, n - 1) <=> get(terms, n))"
    )
    term_counts_sql = "transform(ends, (n, i) -> struct(terms[n - 1], double(n - nvl(get(ends, i - 1), 0))))"
    terms = (
        docs.select(
            *map(quoted, keys),
            sort_array(transform(words, lambda word: xxhash64(word))),
        )
        .toDF(*key_aliases, "terms")
        .selectExpr(*key_aliases, "terms", f"{run_ends_sql} AS ends")
        .selectExpr(*key_aliases, f"inline_outer({term_counts_sql}) AS (term, weight)")
        .fillna({"term": 0, "weight": 1})
    )
    return _weighted_minhash(terms, key_aliases, num_samples).toDF(*keys, "fingerprint")


def weighted_fingerprints(
    terms: DataFrame, keys: Sequence[str], num_samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` per key from rows of ``term`` and real-valued ``weight``.

    Null, non-positive and non-finite weights are dropped, as are keys with no valid weight.
    Duplicate terms use their maximum weight. To stay within double precision, the weights
    for each key should sum to between 0.1 and one billion.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    hashed_terms = terms.select(
        *map(quoted, keys), xxhash64("term"), F.col("weight").cast("double")
    )
    valid_terms = hashed_terms.toDF(*key_aliases, "term", "weight").where(
        "weight > 0 AND weight < double('inf')"
    )
    return _weighted_minhash(valid_terms, key_aliases, num_samples).toDF(
        *keys, "fingerprint"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    left_samples, right_samples = (
        regexp_extract_all(col, lit(f".{{{_DIGITS_PER_SAMPLE}}}"), 0)
        for col in (left, right)
    )
    matches = F.filter(
        zip_with(left_samples, right_samples, lambda x, y: x == y),
        lambda is_match: is_match,
    )
    return try_divide(_DIGITS_PER_SAMPLE * array_size(matches), length(left))


def _weighted_minhash(
    terms: DataFrame, keys: Sequence[str], num_samples: int
) -> DataFrame:
    """Hash each sample's maximum priority, which depends only on its term and step and so identifies both."""
    max_priorities = (
        expr(f"max({_priority_sql(i)}) AS best_{i}") for i in range(num_samples)
    )
    hex_exprs = (
        f"lpad(hex(xxhash64(best_{i}) & {16**_DIGITS_PER_SAMPLE - 1}), {_DIGITS_PER_SAMPLE}, '0')"
        for i in range(num_samples)
    )
    return (
        terms.groupBy(*keys)
        .agg(*max_priorities)
        .selectExpr(*keys, f"lower(concat({', '.join(hex_exprs)}))")
    )


def _priority_sql(sample_index: int) -> str:
    """Build SQL for the priority exp(-a). The term with the lowest a = c / exp(r (t + 1 - beta)) is sampled.

    Here r and c are Gamma(2, 1), beta is uniform, and the step is t = floor(ln(weight) / r + beta).
    They are derived from three uniform variates u, v and w, hashed from the term and the sample index.
    A sum of two exponentials is Gamma(2, 1), and each one's fraction of it is uniform and independent of it:

        c = -ln(u v)    s = ln(u) / ln(u v)    r = -ln(s w)    beta = ln(w) / ln(s w)

    Then a = -ln(u) (s w)^t. Most words have weight 1, which gives t = 0 and priority u,
    so no logarithms need to be evaluated.
    """
    first_hash, second_hash = (
        f"xxhash64({2 * sample_index + offset}, term)" for offset in range(2)
    )
    u = f"((shiftrightunsigned({first_hash}, 12) + 0.5D) * {2.0**-52}D)"
    v = f"((shiftrightunsigned({second_hash}, 32) + 0.5D) * {2.0**-32}D)"
    w = f"((({second_hash} & {2**32 - 1}) + 0.5D) * {2.0**-32}D)"
    sw = f"(log({u} * {v}, {u}) * {w})"
    step = f"floor(log({sw}, {w} / weight))"
    return f"IF(weight = 1, {u}, pow({u}, pow({sw}, {step})))"
