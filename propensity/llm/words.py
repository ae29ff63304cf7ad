"""Vectorized word tokenization and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from propensity.llm.arrays import (
    GOLDEN_RATIO_64,
    read_uint64_le,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    mix64,
)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. The inverse of ``to_utf8_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive range of ASCII characters."""
    return (data >= ord(first)) & (data <= ord(last))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def non_ascii_mask(
    data: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a byte mask of the non-ASCII characters that satisfy a predicate such as ``np.strings.isalpha``."""
    positions = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[positions].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    mask = np.zeros(len(data), bool)
    mask[positions] = np.repeat(
        predicate(code_points.view("<U1")),
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return mask


def is_letter(data: np.ndarray) -> np.ndarray:
    return between(data | 0x20, "a", "z") | non_ascii_mask(data, np.strings.isalpha)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words in ``data``. Text ``i`` has the spans from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        sums = (
            read_uint64_le(self.data, self.starts, self.lengths)
            + self.lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail = read_uint64_le(
            self.data,
            self.starts[word_idx] + byte_offsets,
            self.lengths[word_idx] - byte_offsets,
        )
        sums[long_words] += row_sums(
            mix64(tail + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_tail_blocks),
        )
        return mix64(sums)

    def spellings(self) -> pa.Array:
        return from_utf8_buffers(
            self.data[concat_ranges(self.starts, self.lengths)],
            lengths_to_offsets(self.lengths),
        )


def find_runs(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> WordSpans:
    """Find the maximal runs of bytes selected by ``mask`` that do not cross a text boundary."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    inclusive_ends = np.flatnonzero(mask & ~continues_run[1:])
    return WordSpans(
        data, starts, inclusive_ends - starts + 1, np.searchsorted(starts, offsets)
    )


def tokenize_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    return find_runs(data, offsets, ~is_whitespace(data))


def tokenize_letter_runs(texts: pa.Array, digits: bool) -> WordSpans:
    """Tokenize into lowercased runs of Unicode letters, including ASCII digits if ``digits`` is set."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    letter_mask = is_letter(data)
    return find_runs(
        data, offsets, letter_mask | between(data, "0", "9") if digits else letter_mask
    )
