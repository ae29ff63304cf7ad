"""All names, addresses, numbers and keys in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from propensity.llm import jobs
from propensity.llm.personal_data import (
    estimate_reliabilities,
    fit_span_model,
    detect_personal_spans,
    redact,
)
from propensity.llm.span_candidates import (
    BASE,
    BASE_KINDS,
    candidate_spans,
    find_candidates,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support import collect_column, read_pandas

CARD = "4111111111111111"
TEXT_FRAGMENTS = [
    *"@.-+ ()a_%é😀",
    "0",
    "7",
    "255",
    "256",
    "0001",
    "1.2.",
    "x.org",
    "5551234",
    CARD,
    "4111 1111 ",
]

PII_EXAMPLES = [
    ("Dear ", "Maria Lopez", "name"),
    ("signed by Mr. ", "Zorb Quill", "name"),
    ("call ", "(212) 555-01##", "phone"),
    ("tel: ", "030 5550##", "phone"),
    ("write to ", "jo## [at] mail [dot] com", "email"),
    ("SSN ", "219-09-99##", "national_id"),
    ("born on ", "19##-03-04", "birth_date"),
    ("lives at ", "1## Maple Street", "address"),
    ("IBAN ", "DE89 3704 0044 0532 0130 00", "iban"),
    ("amex ", "3782 822463 10005", "card"),
    ("from ", "2001:db8::8a2e:73##", "ip"),
    ('token = "', "f9##17526fc608ad71587f8ea5418b66ff2e6d38", "secret"),
]
NON_PII_EXAMPLES = [
    "in New Harbour",
    "the Blue Mountains",
    "released 20##-03-04",
    "order 212-555-01##",
    "commit: f9##17526fc608ad71587f8ea5418b66ff2e6d38",
    "card 4111111111111112",
]


def reference_base_spans(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value):
        doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        return (
            sum(
                doubled[d] if i % 2 else d
                for i, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda v: max(map(int, v.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    matches = (
        (kind, m, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def make_labeled_sentences(seed: int, repeats: int) -> list[tuple[str, list[tuple]]]:
    """Return (text, expected spans) pairs, with one PII or non-PII phrase inserted in each text."""
    rng, examples = random.Random(seed), []
    for context, value, kind in repeats * [
        *PII_EXAMPLES,
        *(("", phrase, None) for phrase in NON_PII_EXAMPLES),
    ]:
        prefix = f"{random_text(4, rng.random())} {context}"
        value = value.replace("##", str(rng.randrange(10, 99)))
        spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        examples.append((f"{prefix}{value} {random_text(4, rng.random())}", spans))
    return examples


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [text for text, _ in make_labeled_sentences(seed=1, repeats=30)]
    )
    return fit_span_model(docs.select(candidate_spans().alias("candidates")))


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        candidate[:3] for candidate in find_candidates(text) if candidate[3] == BASE
    ] == reference_base_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "1.", "a@", "+1 ", "Ab ", "ab:", "a."])
def test_candidate_search_is_not_quadratic_on_repetitive_input(unit):
    start_time = time.process_time()
    find_candidates(unit * 100_000 + " x@y.org [at] +1 2-3 = 0")
    assert time.process_time() - start_time < 10


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    patterns_and_counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_reliabilities(*patterns_and_counts) == approx(accuracies, abs=0.02)


def test_detects_held_out_spans_without_false_positives(spark, model):
    texts, expected = zip(*make_labeled_sentences(seed=2, repeats=3))
    df = documents(spark, texts).withColumn(
        "spans", detect_personal_spans(model, candidate_spans())
    )
    actual = [
        [span[:3] for span in spans] for spans in collect_column(df, "spans", "doc_id")
    ]
    assert list(zip(texts, actual)) == list(zip(texts, expected))


def test_base_spans_are_redacted_regardless_of_labeler_votes(spark, model):
    docs = documents(
        spark, ["😀 version 10.0.0.1, +1234567890@x.org. Dear Maria Lopez!", None, ""]
    )
    redacted_df = docs.withColumn(
        "text", redact("text", detect_personal_spans(model, candidate_spans()))
    )
    assert collect_column(redacted_df, "text", "doc_id") == [
        "😀 version [IP], [EMAIL]. Dear [NAME]!",
        None,
        "",
    ]


def test_edge_case_rows_and_empty_input_have_no_spans(odd_docs, no_docs):
    for docs, row_count in ((odd_docs, len(EDGE_CASE_ROWS)), (no_docs, 0)):
        candidates_df = docs.withColumn("candidates", candidate_spans())
        assert (
            candidates_df.select(
                detect_personal_spans(fit_span_model(candidates_df))
            ).collect()
            == [([],)] * row_count
        )


def test_job_hashes_base_spans_and_does_not_flag_plain_prose(spark, data_dir):
    result = (
        jobs.personal_data_spans(spark, data_dir)
        .toPandas()
        .merge(read_pandas(data_dir, "documents"))
    )
    assert len(result) == len(read_pandas(data_dir, "documents"))
    for row in result.itertuples():
        base_spans = [
            ":".join(map(str, span)) for span in reference_base_spans(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [getattr(row, f"n_{kind}") for kind in BASE_KINDS] == [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        ]
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans
        assert re.search("[0-9@]", row.text) or not row.spans
    assert result.spans.str.contains("secret").any()


def test_classifies_very_long_candidates(spark):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + "@x.org",
        "token = " + "a1" * 100_000,
        "+1" + " 1" * 100_000,
    ]
    candidates_df = documents(spark, texts).withColumn("candidates", candidate_spans())
    result = candidates_df.withColumn(
        "kinds", detect_personal_spans(fit_span_model(candidates_df))["kind"]
    )
    assert collect_column(result, "kinds", "doc_id") == [[], ["email"], ["secret"], []]
