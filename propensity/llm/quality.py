"""Text quality classifier using an additive model over language-agnostic features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from propensity.llm.additive_model import AdditiveModel, CyclicBoosting
from propensity.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    row_sums,
    mix64,
)
from propensity.llm.batches import apply_text_udf
from propensity.llm.frames import ScratchTables, bounded_sample
from propensity.llm.words import (
    between,
    non_ascii_mask,
    is_whitespace,
    is_letter,
    find_runs,
    to_utf8_buffers,
)

# Feature names, in the order the model indexes them.
FEATURES = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "short_word_share",
    "symbol_word_share",
    "sentence_end_share",
    "finished_line_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_SENTENCE_ENDS = np.frombuffer(b".?!", np.uint8)
_HASH_BITS = 44


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 50_000,
    boosting: CyclicBoosting = CyclicBoosting(),
) -> AdditiveModel:
    """Fit a quality model on documents joined to binary (0 or 1) ``labels`` by ``doc_id``.

    At most ``max_training_rows`` labelled documents are sampled by id hash, which bounds both the
    broadcast labels and the collected features. Null ids and null labels are dropped, and multiple
    labels for a document are averaged. With no labelled documents, the model always predicts 0.5.
    Other columns in both tables are ignored.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    with ScratchTables() as scratch:
        sampled_labels = bounded_sample(
            scratch.store(matched_labels), xxhash64("doc_id"), max_training_rows
        )
        broadcast_labels = broadcast(
            docs.sparkSession.createDataFrame(sampled_labels, matched_labels.schema)
        )
        labelled_docs = docs.select("doc_id", "text").join(broadcast_labels, "doc_id")
        examples = scratch.store(
            labelled_docs.select("doc_id", "label", text_features().alias("measures"))
        )
        sample = bounded_sample(
            examples, xxhash64("doc_id", "measures"), max_training_rows
        )
    features = (
        sample["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return boosting.fit(features, sample["label"].to_numpy())


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Predict the probability of label 1 for each full text independently, without a shuffle.

    Null texts are scored as empty texts, whose features are all zero. Equal texts get equal scores.
    """
    return apply_text_udf(
        lambda texts: pa.array(model.probabilities(measure(texts))), text, "double"
    )


def text_features(text: Column | str = "text") -> Column:
    """Return an array column of ``FEATURES`` computed over each full text."""

    def compute_feature_arrays(texts: pa.Array) -> pa.Array:
        offsets = len(FEATURES) * np.arange(len(texts) + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, measure(texts).ravel())

    return apply_text_udf(compute_feature_arrays, text, "array<double>")


def measure(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Lengths and character ratios use byte counts."""
    data, byte_offsets = to_utf8_buffers(texts)
    letter_mask = is_letter(data)
    uppercase_mask = between(data, "A", "Z") | non_ascii_mask(data, np.strings.isupper)
    words = find_runs(data, byte_offsets, ~is_whitespace(data))
    lines = find_runs(data, byte_offsets, ~between(data, "\n", "\r"))
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    n_word_bytes = row_sums(words.lengths, words.offsets)
    n_letters, n_uppercase, n_digits = (
        row_sums(mask, byte_offsets, np.int32)
        for mask in (letter_mask, uppercase_mask, between(data, "0", "9"))
    )

    word_hashes = words.hashes()
    n_trigrams = np.maximum(n_words - 2, 0)
    rolling_hashes = (
        word_hashes[:-2] * GOLDEN_RATIO_64 + word_hashes[1:-1]
    ) * GOLDEN_RATIO_64 + word_hashes[2:]
    trigram_hashes = mix64(
        rolling_hashes[concat_ranges(words.offsets[:-1], n_trigrams)]
    )
    repeated_word_share, top_word_share = _repetition_ratios(word_hashes, words.offsets)
    word_ends, line_ends = (
        data[spans.starts + spans.lengths - 1] for spans in (words, lines)
    )
    features = {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(_safe_ratio(n_word_bytes, n_words)),
        "log_line_words": np.log1p(_safe_ratio(n_words, n_lines)),
        "letter_share": _safe_ratio(n_letters, n_word_bytes),
        "capital_share": _safe_ratio(n_uppercase, n_letters),
        "digit_share": _safe_ratio(n_digits, n_word_bytes),
        "symbol_share": _safe_ratio(n_word_bytes - n_letters - n_digits, n_word_bytes),
        "short_word_share": _true_fraction(words.lengths <= 3, words.offsets),
        "symbol_word_share": _true_fraction(~letter_mask[words.starts], words.offsets),
        "sentence_end_share": _true_fraction(
            np.isin(word_ends, _SENTENCE_ENDS, kind="sort"), words.offsets
        ),
        "finished_line_share": _true_fraction(
            np.isin(line_ends, _SENTENCE_ENDS, kind="sort"), lines.offsets
        ),
        "top_word_share": top_word_share,
        "repeated_word_share": repeated_word_share,
        "repeated_trigram_share": _repetition_ratios(
            trigram_hashes, lengths_to_offsets(n_trigrams)
        )[0],
        "repeated_line_share": _repetition_ratios(lines.hashes(), lines.offsets)[0],
    }
    return np.column_stack([features[name] for name in FEATURES])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _true_fraction(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _safe_ratio(row_sums(mask, offsets, np.int32), np.diff(offsets))


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items and the relative frequency of its most common item."""
    keys = offsets_to_row_ids(offsets).astype(np.uint64) << _HASH_BITS | hashes >> (
        64 - _HASH_BITS
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    row_ids = (unique_keys >> _HASH_BITS).astype(np.int64)
    sizes = np.diff(offsets)
    max_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_counts, row_ids, counts)
    return _safe_ratio(
        sizes - np.bincount(row_ids, minlength=len(sizes)), sizes
    ), _safe_ratio(max_counts, sizes)
