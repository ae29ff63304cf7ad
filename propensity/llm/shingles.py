"""Word shingle sets for batches of texts.

Each set contains a text's distinct n-grams of ``width`` words. A shorter text produces a single
shingle of all its words, and a text with no words produces the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from propensity.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    mix64,
)
from propensity.llm.words import tokenize_on_whitespace


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingles per text, with text ``i`` at ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set, or null for an empty set. Equal sets have equal digests."""
        halves = self.values, mix64(self.values)
        sums = np.column_stack([row_sums(half, self.offsets) for half in halves])
        return pa.array(
            [row.tobytes() for row in sums], pa.binary(), mask=self.sizes == 0
        )


def hashed_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Encode shingles as 64-bit hashes that are stable across batches."""
    words = tokenize_on_whitespace(texts)
    counts = _shingle_counts(words.offsets, width)
    hashes = np.zeros(counts.sum(), np.uint64)
    for word_hashes in _shingle_words(words.hashes(), words.offsets, counts, width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes
    return _deduplicate_shingles(mix64(hashes), counts)


def exact_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Dictionary-encode shingles by exact text. The zero-based codes are valid only within this batch."""
    words = tokenize_on_whitespace(texts)
    counts = _shingle_counts(words.offsets, width)
    codes = np.zeros(counts.sum(), np.int64)
    for word_codes in _shingle_words(
        factorize(words.spellings()) + 1, words.offsets, counts, width
    ):
        codes = factorize(codes << 32 | word_codes)
    return _deduplicate_shingles(codes, counts)


def _shingle_counts(offsets: np.ndarray, width: int) -> np.ndarray:
    n_words = np.diff(offsets)
    return np.maximum(n_words - width + 1, np.minimum(n_words, 1))


def _shingle_words(
    words: np.ndarray, offsets: np.ndarray, counts: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield one array per position with every shingle's word at that position, zero-padding short texts."""
    padded = np.concatenate([words, np.zeros(width, words.dtype)])
    starts = concat_ranges(offsets[:-1], counts)
    shingle_offsets = lengths_to_offsets(counts)[:-1]
    n_words = np.diff(offsets)
    for position in range(width):
        words_at_position = padded[position:][starts]
        words_at_position[shingle_offsets[(n_words > 0) & (n_words <= position)]] = 0
        yield words_at_position


def _deduplicate_shingles(values: np.ndarray, counts: np.ndarray) -> ShingleSets:
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return ShingleSets(values[unique_indices], np.searchsorted(unique_indices, offsets))
