"""BPE token counting with a heap and a linked list, without materializing token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from propensity.llm.arrays import row_sums
from propensity.llm.batches import apply_text_udf, cache_per_worker
from propensity.llm.vocabulary import (
    CHUNKED_SLICE_BYTES,
    ChunkCache,
    added_tokens,
    split_into_chunks,
    is_byte_level,
    load_tokenizer,
    read_definition,
)


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Count the tokens in each text, without truncation, using a byte-level BPE ``tokenizers`` file.

    No BOS or EOS tokens are added, and a special token inside a text counts as one token. Null and
    empty texts have a count of zero. A word of n bytes takes O(n log n) time, even if very long. Rows
    are counted independently, without a shuffle, so duplicate rows and other columns have no effect.
    """
    definition = read_definition(tokenizer_path)
    if not is_byte_level(definition):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    get_counter = cache_per_worker(text_counter, definition)
    return apply_text_udf(
        lambda texts: get_counter()(texts), text, "bigint", CHUNKED_SLICE_BYTES
    )


def merged_length(piece: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the token count of ``piece`` after BPE, always merging the lowest-ranked, leftmost pair."""
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(piece)))
        if rank is not None
    ]
    heapify(heap)
    # None marks a symbol removed by a merge. The trailing None is a sentinel for both ends of the list.
    symbols = [*piece, None]
    prev_index = list(range(-1, len(piece)))
    next_index = list(range(1, len(piece) + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        n_merges += 1
        if (rank := ranks.get((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return len(piece) - n_merges


def text_counter(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Build a batch token counter. The library is used only for pre-tokenization and byte-level mapping."""
    tokenizer = load_tokenizer(definition)
    merges = json.loads(definition)["model"]["merges"]
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    special_tokens = added_tokens(tokenizer)
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    ).split
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def count_chunk_tokens(chunk: str) -> int:
        parts = split_on_special_tokens(chunk)
        piece_counts = [
            merged_length(piece, ranks)
            for part in parts
            for piece, _ in pre_tokenize(part)
        ]
        return sum(piece_counts) + len(parts) - 1

    get_chunk_counts = ChunkCache(lambda chunks: map(count_chunk_tokens, chunks))

    def count_text_tokens(texts: pa.Array) -> pa.Array:
        chunks = split_into_chunks(texts, special_tokens)
        counts = np.array(get_chunk_counts(chunks.distinct), np.int64)
        return pa.array(row_sums(counts[chunks.codes], chunks.offsets))

    return count_text_tokens
