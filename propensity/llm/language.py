"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over the byte n-grams of its words. A document is split into
runs of a few words, each drawn from one language. Expectation-maximisation (EM) estimates the mixture
weights, and another language is added only if its log-likelihood gain exceeds the penalty.
A uniform background component accounts for text in unknown languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from propensity.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    read_uint64_le,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from propensity.llm.batches import (
    apply_text_udf,
    cache_per_worker,
    slices_by_size,
    make_struct_array,
    sanitize_text,
)
from propensity.llm.words import WordSpans, tokenize_letter_runs

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Smoothing: the probability mass each language spreads uniformly to cover unseen n-grams.
_UNSEEN_MASS = 0.05
_WORDS_PER_RUN = 4
# Cap on a single run's log-likelihood ratio against a language, in nats.
_MAX_EVIDENCE = 10.0
_EM_STEPS = 8
# Limits memory usage: each byte of a distinct word expands to a 64-bit integer per n-gram order.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Byte n-gram model. ``log_probabilities`` has one 1 MB row per language and one column per bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit a language model from the n-gram counts of labelled rows.

    Rows with a null language or no letters contribute no n-grams. If no other rows exist, the model
    has no languages. Duplicate rows are counted each time. More than ``MAX_LANGUAGES`` languages
    raises ``ValueError``, which bounds the model size regardless of corpus size.
    """
    texts = docs.select(col(lang_col).cast("string"), sanitize_text(text_col)).toDF(
        "lang", "text"
    )
    labelled = texts.where("lang IS NOT NULL")
    docs_per_language = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(docs_per_language) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {lang_col} names more than {MAX_LANGUAGES} languages"
        )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket int, n double"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    language_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[language_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    probabilities = (1 - _UNSEEN_MASS) * counts / counts.sum(
        1, keepdims=True
    ) + _UNSEEN_MASS / _NUM_BUCKETS
    doc_counts = np.array(
        [docs_per_language[language] for language in languages], float
    )
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), np.log(probabilities)
    )


def identify_language(
    model: LanguageModel, text_col: Column | str = "text", penalty: float = 12.0
) -> Column:
    """Return a struct of ``lang``, ``score`` and ``shares``, computed from each row's full text.

    ``shares`` maps the selected languages to their mixture weights; any remainder up to 1 is in no known
    language. ``lang`` is the known language covering the most text, with ties broken by higher prior and
    then by name. ``score`` is its mixture weight, or its posterior probability for monolingual text.
    Each additional language is penalised by ``penalty`` nats plus half the log of the number of runs.
    There is no other limit: a mixture can include every known language and the background.

    Null texts and texts with no letters return ``und``, score 0 and empty shares, as do all texts if
    the model has no languages. Each row is classified independently from its text, without a shuffle.
    """
    get_model = cache_per_worker(
        LanguageModel, model.languages, model.log_priors, model.log_probabilities
    )

    def identify(texts: pa.Array) -> pa.Array:
        return _identify_batch(get_model(), texts, penalty)

    return apply_text_udf(
        identify,
        text_col,
        "lang string, score double, shares map<string, double>",
        _SLICE_BYTES,
    )


def _distinct_word_ngrams(
    words: WordSpans,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's index among the distinct words, their n-gram buckets (one row per order) and offsets."""
    codes = factorize(words.hashes())
    representatives = np.zeros(codes.max(initial=-1) + 1, np.int64)
    representatives[codes] = np.arange(len(codes))
    lengths = words.lengths[representatives] + 2
    offsets = lengths_to_offsets(lengths)
    padded_bytes = words.data.take(
        concat_ranges(words.starts[representatives] - 1, lengths), mode="clip"
    )
    padded_bytes[offsets[:-1]] = padded_bytes[offsets[1:] - 1] = ord(" ")
    positions = np.arange(len(padded_bytes))
    byte_windows = read_uint64_le(
        padded_bytes, positions, np.repeat(offsets[1:], lengths) - positions
    )
    ngrams = np.stack(
        [
            (byte_windows & ((1 << 8 * order) - 1)) << 3 | order
            for order in _NGRAM_ORDERS
        ]
    )
    return (
        codes,
        (ngrams * GOLDEN_RATIO_64 >> (64 - _BUCKET_BITS)).view(np.int64),
        offsets,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(_NUM_BUCKETS)
            for text_slice in slices_by_size(texts, _SLICE_BYTES):
                codes, buckets, offsets = _distinct_word_ngrams(
                    tokenize_letter_runs(texts[text_slice], digits=False)
                )
                occurrences = np.repeat(
                    np.bincount(codes).astype(float), np.diff(offsets)
                )
                counts += np.bincount(
                    buckets.ravel(),
                    np.tile(occurrences, len(_NGRAM_ORDERS)),
                    _NUM_BUCKETS,
                )
            nonzero = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )


def _run_log_likelihoods(
    model: LanguageModel, words: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's log-likelihoods relative to its maximum (background last) and the run count per text."""
    codes, buckets, offsets = _distinct_word_ngrams(words)
    language_scores = [
        row_sums(log_probs.take(buckets).mean(0), offsets)
        for log_probs in model.log_probabilities
    ]
    n_runs = -(-np.diff(words.offsets) // _WORDS_PER_RUN)
    run_starts = np.repeat(words.offsets[:-1], n_runs) + _WORDS_PER_RUN * concat_ranges(
        0, n_runs
    )
    word_scores = [*language_scores, -np.log(_NUM_BUCKETS) * np.diff(offsets)]
    run_scores = np.stack(
        [np.add.reduceat(scores[codes], run_starts) for scores in word_scores]
    )
    return np.maximum(run_scores - run_scores.max(0), -_MAX_EVIDENCE).T, n_runs


def estimate_mixture_weights(
    likelihoods: np.ndarray, n_runs: np.ndarray, component_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of texts and return their mixture weights and log-likelihoods."""
    offsets = lengths_to_offsets(n_runs)
    weights = component_mask / component_mask.sum(1, keepdims=True)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(weights, n_runs, axis=0)
        marginals = joint @ np.ones(joint.shape[1])
        weights = row_sums(joint / marginals[:, None], offsets) / n_runs[:, None]
    return weights, row_sums(np.log(marginals), offsets)


def _log_likelihood_upper_bounds(
    likelihoods: np.ndarray, n_runs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Upper-bound each text's log-likelihood over all mixtures, using Jensen's inequality around ``weights``."""
    offsets = lengths_to_offsets(n_runs)
    marginals = (likelihoods * np.repeat(weights, n_runs, axis=0)).sum(1)
    max_gradient = row_sums(likelihoods / marginals[:, None], offsets).max(1)
    return row_sums(np.log(marginals), offsets) + n_runs * np.log(max_gradient / n_runs)


def _select_best_mixtures(
    likelihoods: np.ndarray, n_runs: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the mixture of the top k languages (k >= 2) with the highest penalised log-likelihood.

    The search stops for a text once no larger mixture could offset its penalty.
    """
    full_weights, _ = estimate_mixture_weights(
        likelihoods, n_runs, np.ones((len(n_runs), likelihoods.shape[1]))
    )
    rank = np.argsort(np.argsort(-full_weights, axis=1, kind="stable"), axis=1)
    upper_bounds = _log_likelihood_upper_bounds(likelihoods, n_runs, full_weights)
    best_weights = full_weights
    best_scores = np.full(len(n_runs), -np.inf)
    for n_components in range(2, full_weights.shape[1] + 1):
        can_improve = upper_bounds - (n_components - 1) * penalties > best_scores
        if not can_improve.any():
            break
        run_likelihoods = likelihoods[np.repeat(can_improve, n_runs)]
        weights, scores = estimate_mixture_weights(
            run_likelihoods, n_runs[can_improve], rank[can_improve] < n_components
        )
        scores -= (n_components - 1) * penalties[can_improve]
        is_better = scores > best_scores[can_improve]
        improved_rows = np.flatnonzero(can_improve)[is_better]
        best_weights[improved_rows], best_scores[improved_rows] = (
            weights[is_better],
            scores[is_better],
        )
    return best_weights, best_scores


def _identify_batch(model: LanguageModel, texts: pa.Array, penalty: float) -> pa.Array:
    run_log_likelihoods, n_runs = _run_log_likelihoods(
        model, tokenize_letter_runs(texts, digits=False)
    )
    monolingual_scores = row_sums(run_log_likelihoods, lengths_to_offsets(n_runs))
    log_posteriors = monolingual_scores + np.append(
        model.log_priors, model.log_priors.min(initial=0)
    )
    scores = np.exp(log_posteriors - log_posteriors.max(1, keepdims=True))
    scores /= scores.sum(1, keepdims=True)
    weights = np.eye(monolingual_scores.shape[1])[log_posteriors.argmax(1)]

    # Relative log-likelihood is at most zero, so a mixture only helps if every language loses more than the penalty.
    penalties = penalty + np.log(np.maximum(n_runs, 1)) / 2
    may_be_mixed = monolingual_scores.max(1) < -penalties
    likelihoods = np.exp(run_log_likelihoods[np.repeat(may_be_mixed, n_runs)])
    mixture_weights, mixture_scores = _select_best_mixtures(
        likelihoods, n_runs[may_be_mixed], penalties[may_be_mixed]
    )
    is_mixed = mixture_scores > monolingual_scores.max(1)[may_be_mixed]
    mixed_rows = np.flatnonzero(may_be_mixed)[is_mixed]
    weights[mixed_rows] = scores[mixed_rows] = mixture_weights[is_mixed]

    labels = pa.array([*model.languages, UNDETERMINED])
    weights[:, -1] = scores[:, -1] = weights[n_runs == 0] = 0
    ranking_scores = scores + np.append(1e-12 * np.exp(model.log_priors), -1)
    best_indices = np.where(n_runs > 0, ranking_scores.argmax(1), len(model.languages))
    rows, columns = np.nonzero(weights)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    return make_struct_array(
        {
            "lang": labels.take(best_indices),
            "score": np.minimum(scores[np.arange(len(texts)), best_indices], 1),
            "shares": pa.MapArray.from_arrays(
                offsets, labels.take(columns), weights[rows, columns]
            ),
        }
    )
