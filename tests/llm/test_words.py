from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.llm.batches import slices_by_size
from propensity.llm.shingles import exact_sets, hashed_sets
from propensity.llm.words import tokenize_letter_runs, tokenize_on_whitespace
from tests.llm.support import shingle_set

TEXTS = st.lists(st.text("aAb \t\n\x0b\x00é 😀", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_respect_text_boundaries_and_hash_without_collisions(texts):
    tokens = tokenize_on_whitespace(pa.array(["left out", *texts])[1:])
    expected = [text.encode().lower().split() for text in texts]
    token_bytes = [token.encode() for token in tokens.spellings().to_pylist()]
    assert [
        token_bytes[start:stop]
        for start, stop in zip(tokens.offsets, tokens.offsets[1:])
    ] == expected
    hashes = tokens.hashes().tolist()
    assert (
        len(set(hashes)) == len(set(token_bytes)) == len(set(zip(hashes, token_bytes)))
    )


def test_tokenize_letter_runs_lowercases_and_strips_unicode_punctuation():
    texts = pa.array(["“Été”—2024: ÜBER_all 漢字。"])
    assert tokenize_letter_runs(texts, digits=True).spellings().to_pylist() == [
        "été",
        "2024",
        "über",
        "all",
        "漢字",
    ]
    assert tokenize_letter_runs(texts, digits=False).spellings().to_pylist() == [
        "été",
        "über",
        "all",
        "漢字",
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5), st.sampled_from([hashed_sets, exact_sets]))
def test_shingle_set_sizes_and_intersections_match_reference(texts, width, shingler):
    actual = shingler(pa.array(texts), width)
    sets = [
        set(actual.values[start:stop].tolist())
        for start, stop in zip(actual.offsets, actual.offsets[1:])
    ]
    expected = [shingle_set(text, width) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a in sets for b in sets] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slices_by_size_covers_each_text_once_without_splitting():
    texts = pa.array(["a" * 5000, "", "b" * 300, "c" * 300, *[""] * 100])
    batches = slices_by_size(texts, 1000)
    assert [
        text for batch in batches for text in texts[batch].to_pylist()
    ] == texts.to_pylist()
    assert (
        batches[0] == slice(0, 1)
        and max(batch.stop - batch.start for batch in batches) <= 16
    )
