"""Tokenizer loading, plus chunking and caching to avoid tokenizing repeated words again."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from propensity.llm.words import (
    between,
    non_ascii_mask,
    is_whitespace,
    from_utf8_buffers,
    to_utf8_buffers,
)

# Larger slices contain more repeated words, so they deduplicate better.
CHUNKED_SLICE_BYTES = 2 << 20

_MEMO_ENTRIES = 300_000
_MISSES_PER_RENEWAL = 4_000_000
_LONGEST_REMEMBERED = 32
_LONGEST_REJOINED = 1024


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer for use inside a task: single-threaded, with no truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the library's word cache: it duplicates ``ChunkCache`` and is not freed with the tokenizer.
    if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
        resize_cache(0)
    return tokenizer


def added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens, longest first. Each encodes as one token anywhere in a text."""
    contents = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return sorted(contents, key=len, reverse=True)


def is_byte_level(definition: str) -> bool:
    """Return whether this is plain byte-level BPE with the default split regex, which ``Chunks`` requires."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    settings = (
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
        model.get("type"),
    )
    return settings == ("ByteLevel", True, "BPE") and not any(unsupported_options)


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded, word-sized chunks that byte-level BPE tokenizes the same alone as in context.

    Text ``i`` is the concatenation of ``distinct[code]`` over ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def split_into_chunks(texts: pa.Array, special_tokens: Iterable[str]) -> Chunks:
    """Split where whitespace starts or an ASCII non-letter follows an ASCII letter, except in special tokens."""
    data, offsets = to_utf8_buffers(texts)
    is_space = is_whitespace(data)
    is_alpha = between(data | 0x20, "a", "z")
    is_visible = (data > ord(" ")) & ~non_ascii_mask(data, np.strings.isspace)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_alpha[:-1] & ~is_alpha[1:] & (data[1:] < 0x80)
    )
    raw_bytes = data.tobytes()
    for token in map(str.encode, special_tokens):
        if token in raw_bytes:
            for match in re.finditer(b"(?=%b)" % re.escape(token), raw_bytes):
                is_boundary[match.start() + 1 : match.start() + len(token)] = False
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = from_utf8_buffers(data, chunk_offsets).dictionary_encode()
    distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Chunks(
        distinct, chunks.indices.to_numpy(), np.searchsorted(chunk_offsets, offsets)
    )


def merge_chunks(chunks: Iterable[str]) -> Iterator[str]:
    """Concatenate consecutive chunks into longer strings wherever a space follows a letter."""
    merged = ""
    for chunk in chunks:
        if (
            chunk[0] == " "
            and merged[-1:].isalpha()
            and len(merged) < _LONGEST_REJOINED
        ):
            merged += chunk
        else:
            yield merged
            merged = chunk
    yield merged


class ChunkCache:
    """Caches the per-chunk results of a batch function, using at most about 50 MB.

    Frequent words appear early, so a full cache does not evict entries. It is cleared after many
    misses, in case the word distribution of the corpus has shifted.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        self._compute = compute
        self._known: dict = {}
        self._misses = 0

    def __call__(self, chunks: Sequence[str]) -> list:
        if self._misses >= _MISSES_PER_RENEWAL:
            self._known, self._misses = {}, 0
        results = list(map(self._known.get, chunks))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        uncached = [chunks[i] for i in miss_indices]
        self._misses += len(uncached)
        for i, chunk, result in zip(
            miss_indices, uncached, self._compute(uncached), strict=True
        ):
            results[i] = result
            if len(self._known) < _MEMO_ENTRIES and len(chunk) <= _LONGEST_REMEMBERED:
                self._known[chunk] = result
        return results
