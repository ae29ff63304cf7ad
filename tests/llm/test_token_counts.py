from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.llm import jobs, vocabulary
from propensity.llm.token_counts import merged_length, text_counter, token_count
from propensity.llm.token_files import text_encoder
from tests.llm.support import EDGE_CASE_ROWS, sort_records
from tests.support import physical_plan, read_pandas, collect_sorted

# Edge cases for the pre-tokenization regex and for chunk boundaries.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85 　'.,<|>0aZé漢😀́",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
)


@pytest.fixture(scope="module")
def counter_and_encoder(tokenizer_path):
    definition = vocabulary.read_definition(tokenizer_path)
    return text_counter(definition), text_encoder(definition, end_id=7)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert merged_length("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 3
    assert (
        merged_length(
            "abcd", {("b", "c"): 3, ("a", "b"): 1, ("c", "d"): 2, ("ab", "cd"): 4}
        )
        == 1
    )
    assert merged_length("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert merged_length("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert merged_length("", {}) == 0


@settings(deadline=None, max_examples=400)
@given(texts=TRICKY_TEXTS)
def test_chunked_tokenization_matches_reference_tokenizer(
    counter_and_encoder, library_ids, texts
):
    count, encode = counter_and_encoder
    expected = list(map(library_ids, texts))
    assert count(pa.array(texts)).to_pylist() == list(map(len, expected))
    encoded = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encode(pa.array(texts)).to_pylist()
    ]
    assert encoded == [[*ids, 7] for ids in expected]


def test_full_cache_retains_earliest_entries_until_reset(monkeypatch):
    monkeypatch.setattr(vocabulary, "_MEMO_ENTRIES", 2)
    monkeypatch.setattr(vocabulary, "_MISSES_PER_RENEWAL", 4)
    misses = []
    cache = vocabulary.ChunkCache(
        lambda chunks: misses.extend(chunks) or map(len, chunks)
    )
    assert [cache(["a", "bb", "ccc"]), cache(["bb", "ccc"]), cache(["a"])] == [
        [1, 2, 3],
        [2, 3],
        [1],
    ]
    assert misses == ["a", "bb", "ccc", "ccc", "a"]


def test_counts_tokens_per_edge_case_row_without_shuffle(
    odd_docs, no_docs, tokenizer_path, library_ids
):
    counts_df = odd_docs.withColumn("n_tokens", token_count("text", tokenizer_path))
    expected = sort_records(
        (doc_id, len(library_ids(text))) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == expected
    assert "Exchange" not in physical_plan(counts_df)
    assert no_docs.select(token_count("text", tokenizer_path)).collect() == []


def test_invalid_utf8_is_counted_as_replacement_character(
    spark, tokenizer_path, library_ids
):
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert invalid_df.select(token_count("text", tokenizer_path)).first()[0] == len(
        library_ids("a�b")
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_count("text", vocabulary.resolve_tokenizer_path("word_bpe_49k.json"))


def test_job_matches_reference_tokenizer(spark, tiny_dir, library_ids):
    docs = read_pandas(tiny_dir, "documents").sort_values("doc_id")
    counts = [len(library_ids(text)) for text in docs.text]
    byte_lengths = [len(text.encode()) for text in docs.text]
    expected = list(
        zip(docs.doc_id, byte_lengths, counts, (count > 1024 for count in counts))
    )
    assert collect_sorted(jobs.token_counts(spark, tiny_dir)) == expected
