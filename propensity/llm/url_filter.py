"""Rule-based URL classification, falling back to a model of rejected and accepted URLs.

Each class has a byte-level variable-order Markov model with Witten-Bell smoothing. The per-symbol
log-likelihood ratio of the two models is calibrated to a probability on
held-out examples.

The models retain every n-gram, however rare. Weights of frequent n-grams are broadcast, and
each block of addresses looks up the remaining weights it needs with a join.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from propensity.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from propensity.llm.batches import cache_per_worker, split_batches, sanitize_text
from propensity.llm.frames import ScratchTables, kept, unique_column_name
from propensity.llm.words import to_utf8_buffers

ALLOW, BLOCK = "allow", "block"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LONGEST_CONTEXT = 5
# Start and end sentinels for each address. These bytes never occur in UTF-8.
_BEGIN, _END = 0xFE, 0xFF
# Escape count added to a context's backoff mass per distinct following symbol. With the standard
# value of 1, the model would overfit the random ids in URLs, which would then outweigh the words.
_ESCAPE_COUNT = 8
_CALIBRATION_FOLDS = 5
# Each input byte expands to one 64-bit integer per n-gram order.
_SLICE_BYTES = 1 << 18
_SIDES = ("accepted", "rejected")
_EMPTY_CONTEXT = -1


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule says {ALLOW} or {BLOCK}, not {self.verdict}")


@dataclass(frozen=True)
class UrlModel:
    """Both Markov models, stored as rows of a ``key`` with its ``accepted`` and ``rejected`` weights.

    A positive key is an n-gram, weighted by its discounted probability. A negative key is a context,
    weighted by its backoff probability. Each row is in either ``frequent`` or ``rare``.

    ``ratios`` and ``probabilities`` are the points of the increasing calibration curve for the
    log-likelihood ratio. Both are empty if either model is empty.
    """

    frequent: pa.Table
    rare: DataFrame
    ratios: Sequence[float] = ()
    probabilities: Sequence[float] = ()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url: str = "url",
    threshold: float = 0.5,
    output: str = "judged",
) -> DataFrame:
    """Add a struct column of ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies, with ties broken by rule order. URLs that match a rule are
    the training data for the models, which block any unmatched URL whose probability exceeds
    ``threshold``. Without examples of both classes, the probability is null and unmatched URLs are allowed.

    A URL that is null or lacks ``://`` is classified with an empty host and path. Duplicate rows
    get the same verdict. An existing ``output`` column is replaced, and all others pass through.
    """
    host, path = parse_host_and_path(url)
    address = concat(host, path)
    matched_rule = _match_rule(host, path, rules)
    model = fit_url_model(
        pages.select(address, matched_rule["verdict"] == BLOCK).toDF(
            "address", "rejected"
        )
    )
    probability_col = unique_column_name(pages.withColumn(output, lit(None)), "chance")
    scored = with_block_probability(pages, model, address, probability_col)
    probability = col(probability_col)
    verdict = coalesce(
        matched_rule["verdict"], when(probability > threshold, BLOCK).otherwise(ALLOW)
    )
    classification = struct(
        host.alias("host"),
        path.alias("path"),
        matched_rule["rule"].alias("rule"),
        verdict.alias("verdict"),
        probability.alias("block_probability"),
    )
    return scored.withColumn(output, classification).drop(probability_col)


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, without query or fragment."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return translate(host, _CAPITALS, _CAPITALS.lower()), path


def fit_url_model(examples: DataFrame, broadcast_share: float = 2.0**-18) -> UrlModel:
    """Fit the models on all distinct (``address``, ``rejected``) rows in which neither value is null.

    A fifth of the addresses, selected by hash, are held out for calibration. N-grams and contexts whose
    count reaches ``broadcast_share`` of all symbols are collected to the driver, at most 1 / share of
    each per order. The rest stay in shared storage, so the share never affects the results.
    """
    with ScratchTables() as scratch:
        labeled = examples.select("address", "rejected").dropna()
        deduplicated = scratch.store(
            labeled.select(
                sanitize_text("address").alias("text"), "rejected"
            ).distinct()
        )
        is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
        schema = "rejected boolean, gram bigint, n bigint"
        partial_counts = deduplicated.where(~is_holdout).mapInArrow(
            _count_ngrams, schema
        )
        class_sums = (
            F.sum(when(col("rejected") == label, col("n"))) for label in (False, True)
        )
        counts = scratch.store(
            partial_counts.groupBy("gram")
            .agg(F.sum("n"), *class_sums)
            .toDF("gram", "n", *_SIDES)
        )
        weights = kept(_witten_bell_weights(counts))
        root = weights.where(col("key") == _EMPTY_CONTEXT).first()
        is_frequent = col("n") >= broadcast_share * (root.n if root else 0)
        frequent = (
            weights.where(is_frequent)
            .drop("n")
            .toArrow()
            .sort_by("key")
            .combine_chunks()
        )
        model = UrlModel(frequent, weights.where(~is_frequent).drop("n"))
        # Only an empty model backs off entirely to the uniform distribution.
        if not root or any(root[label] == 1 for label in _SIDES):
            return model
        ratios = _score_addresses(deduplicated.where(is_holdout), model, np.asarray)
        histogram = (
            ratios.groupBy(F.round("score", 2).alias("ratio"), "rejected")
            .count()
            .toArrow()
        )
    calibration_ratios, probabilities = _fit_isotonic_calibration(histogram)
    return replace(model, ratios=calibration_ratios, probabilities=probabilities)


def with_log_ratio(
    rows: DataFrame, model: UrlModel, address: Column | str, output: str
) -> DataFrame:
    """Add the full address's mean per-symbol log-likelihood ratio of rejected to accepted, in nats."""
    return _with_score(rows, model, address, output, np.asarray)


def with_block_probability(
    rows: DataFrame, model: UrlModel, address: Column | str, output: str
) -> DataFrame:
    """Add the calibrated probability of the rejected class, or null if either model is empty."""
    if not model.ratios:
        return rows.withColumn(output, lit(None).cast("double"))
    calibrate = functools.partial(np.interp, xp=model.ratios, fp=model.probabilities)
    return _with_score(rows, model, address, output, calibrate)


def _with_score(
    rows: DataFrame,
    model: UrlModel,
    address: Column | str,
    output: str,
    to_score: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    text = sanitize_text(address)
    with ScratchTables() as scratch:
        # Materialize the scores so the join uses a plain shuffle, letting Spark split skewed partitions.
        scores = kept(
            _score_addresses(
                scratch.store(rows.select(text.alias("text")).distinct()),
                model,
                to_score,
            )
        )
    key_col, score_col = (
        unique_column_name(rows.withColumn(output, lit(None)), name)
        for name in scores.columns
    )
    joined = rows.join(scores.toDF(key_col, score_col), text == col(key_col), "left")
    return joined.withColumn(output, col(score_col)).drop(key_col, score_col)


def _score_addresses(
    addresses: DataFrame, model: UrlModel, to_score: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add a ``score`` for each ``text``. Key lookups are deduplicated within each block."""
    get_frequent_weights = cache_per_worker(pa.table, model.frequent)

    def find_missing_keys(block: pa.Table) -> pa.Table:
        keys, _, _ = _distinct_keys(block["text"].combine_chunks())
        missing_keys = keys[~_lookup_keys(get_frequent_weights(), keys)[0]]
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(missing_keys)),
                "key": missing_keys,
            }
        )

    def score_block(block: pa.Table, block_weights: pa.Table) -> pa.Table:
        ratios = _log_ratios(
            [get_frequent_weights(), block_weights.sort_by("key")],
            block["text"].combine_chunks(),
        )
        return block.drop_columns("block").append_column(
            "score", pa.array(to_score(ratios))
        )

    n_symbols = addresses.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    block_id = pmod(xxhash64(lit("block"), "text"), lit(n_symbols // _SLICE_BYTES + 1))
    blocks = addresses.withColumn("block", block_id).groupBy("block")
    rare_weights = blocks.applyInArrow(
        find_missing_keys, "block bigint, key bigint"
    ).join(model.rare, "key")
    schema = f"{addresses.schema.toDDL()}, score double"
    return blocks.cogroup(rare_weights.groupBy("block")).applyInArrow(
        score_block, schema
    )


def _match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _encode_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-grams packed as integers (leading 1, context, symbol), one row per order, and text offsets."""
    data, offsets = to_utf8_buffers(texts)
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(_LONGEST_CONTEXT + lengths + 1)
    padded = np.full(padded_offsets[-1], _BEGIN, np.int64)
    padded[concat_ranges(padded_offsets[:-1] + _LONGEST_CONTEXT, lengths)] = data
    padded[padded_offsets[1:] - 1] = _END
    positions = concat_ranges(padded_offsets[:-1] + _LONGEST_CONTEXT, lengths + 1)
    orders = np.arange(_LONGEST_CONTEXT + 1)[:, None]
    packed = np.cumsum(padded[positions - orders] << 8 * orders, axis=0)
    return packed | 256 << 8 * orders, lengths_to_offsets(lengths + 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        for rejected in batch["rejected"].unique():
            texts = batch["text"].filter(pc.equal(batch["rejected"], rejected))
            ngrams, counts = np.unique(_encode_ngrams(texts)[0], return_counts=True)
            yield pa.record_batch(
                {
                    "rejected": pa.repeat(rejected, len(ngrams)),
                    "gram": ngrams,
                    "n": counts,
                }
            )


def _witten_bell_weights(counts: DataFrame) -> DataFrame:
    """Compute the Witten-Bell weights and count ``n`` per key. Each context's window has at most 256 rows."""
    context = -shiftright("gram", 8)
    ngram_weights, backoff_weights = [], []
    for label in _SIDES:
        total_mass = F.sum(col(label) + _ESCAPE_COUNT)
        ngram_weights.append(
            coalesce(
                col(label) / total_mass.over(Window.partitionBy(context)), lit(0.0)
            )
        )
        backoff_weights.append(
            coalesce(_ESCAPE_COUNT * F.count(label) / total_mass, lit(1.0))
        )
    contexts = counts.groupBy(context).agg(F.sum("n"), *backoff_weights)
    return (
        counts.select("gram", "n", *ngram_weights)
        .union(contexts)
        .toDF("key", "n", *_SIDES)
    )


def _distinct_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each symbol's n-gram and context indices per order, and text offsets."""
    ngrams, offsets = _encode_ngrams(texts)
    keys = np.stack([ngrams, -(ngrams >> 8)], axis=1)
    encoded = pa.array(keys.ravel()).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy().reshape(keys.shape),
        offsets,
    )


def _lookup_keys(table: pa.Table, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in a sorted table, and the row indices of those matches."""
    table_keys = table["key"].to_numpy()
    indices = np.searchsorted(table_keys, keys)
    found = indices < len(table_keys)
    found[found] = table_keys[indices[found]] == keys[found]
    return found, indices[found]


def _log_ratios(tables: Sequence[pa.Table], texts: pa.Array) -> np.ndarray:
    """Return each text's mean log-likelihood ratio, interpolating from uniform to the longest known context."""
    keys, codes, offsets = _distinct_keys(texts)
    weights = np.tile((keys < 0).astype(float), (len(_SIDES), 1))
    for table in tables:
        found, indices = _lookup_keys(table, keys)
        weights[:, found] = [table[label].to_numpy()[indices] for label in _SIDES]
    probabilities = 1 / 256
    for ngram_codes, context_codes in codes:
        probabilities = probabilities * weights.take(
            context_codes, axis=1
        ) + weights.take(ngram_codes, axis=1)
    accepted, rejected = probabilities
    return row_sums(np.log(rejected / accepted), offsets) / np.diff(offsets)


def _fit_isotonic_calibration(histogram: pa.Table) -> tuple[list[float], list[float]]:
    """Fit an isotonic regression by pooling adjacent ratios until the rejection rate is increasing.

    One pseudo-observation on each side of zero regularizes small samples toward the sign of the ratio.
    """
    observed = zip(
        *(histogram[name].to_pylist() for name in ("ratio", "rejected", "count"))
    )
    totals: dict[float, np.ndarray] = {}
    for ratio, rejected, count in [(-1.0, False, 1), (1.0, True, 1), *observed]:
        totals[ratio] = totals.get(ratio, 0) + count * np.array([ratio, rejected, 1])

    def get_rejection_rates(pool: np.ndarray) -> np.ndarray:
        """Return the raw rejection rate and the rate smoothed with a pseudocount of 0.5 per class."""
        return np.array([pool[1] / pool[2], (pool[1] + 0.5) / (pool[2] + 1)])

    pools: list[np.ndarray] = []
    for pool in map(totals.get, sorted(totals)):
        while (
            pools
            and (get_rejection_rates(pools[-1]) >= get_rejection_rates(pool)).any()
        ):
            pool = pool + pools.pop()
        pools.append(pool)
    return [pool[0] / pool[2] for pool in pools], [
        get_rejection_rates(pool)[1] for pool in pools
    ]
