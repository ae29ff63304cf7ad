from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pytest import approx

from propensity.llm import url_filter
from propensity.llm.jobs import URL_RULES
from propensity.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    with_block_probability,
    with_log_ratio,
)
from propensity.runtime import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import collect_column, collect_sorted

EXAMPLES_SCHEMA = "address string, rejected boolean"
# All URLs in these tests are synthetic.
WORDS = {
    True: "casino win pills cheap bets xxx bonus".split(),
    False: "library news wiki docs museum".split(),
}
RARE_WORDS = {"bad.test": "JACKPOT", "good.test": "MUSINGS"}


def make_pages_df(spark, urls):
    return with_clashing_columns(
        create_local_df(spark, enumerate(urls), "id long, url string")
    )


def random_url_path(rng: random.Random, is_spam: bool) -> str:
    return "/" + "-".join(rng.choices(WORDS[is_spam], k=3)) + f"/{rng.randrange(10**6)}"


def reference_witten_bell(addresses: list[str]):
    """Fit a reference Witten-Bell n-gram model and return a scorer for mean log-probability per symbol."""

    def extract_ngrams(address):
        padded = b"\xfe" * 5 + address.encode() + b"\xff"
        return [
            ([padded[i - order : i] for order in range(6)], padded[i])
            for i in range(5, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for contexts, symbol in (
        ngram for address in addresses for ngram in extract_ngrams(address)
    ):
        for context in contexts:
            counts_by_context[context][symbol] += 1

    def estimate_prob(contexts, symbol):
        prob = 1 / 256
        for counts in filter(None, map(counts_by_context.get, contexts)):
            prob = (counts[symbol] + 8 * len(counts) * prob) / (
                counts.total() + 8 * len(counts)
            )
        return prob

    return lambda address: sum(
        math.log(estimate_prob(*ngram)) for ngram in extract_ngrams(address)
    ) / len(extract_ngrams(address))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
        "http://example.net?x=/en/": ("example.net", "", None),
        "http://planet/": ("planet", "/", None),
        "ftp://ÄB.org/fr/\nz://c": ("Äb.org", "/fr/\nz://c", "org/fr/"),
        "://example.com/de/"
        + "x" * 100_000: ("example.com", "/de/" + "x" * 100_000, "example.com/de/"),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = make_pages_df(spark, [*cases, *cases])
    result = classify_urls(pages, URL_RULES)
    classifications = collect_column(result, "judged")
    assert result.columns == [*pages.columns, "judged"]
    assert [row[:3] for row in classifications] == 2 * list(
        cases.values()
    ) and classifications[:10] == classifications[10:]
    verdicts = {rule.host + rule.path: {rule.verdict} for rule in URL_RULES}
    assert all(
        row.verdict in verdicts.get(row.rule, {ALLOW, BLOCK}) for row in classifications
    )


@pytest.mark.parametrize("broadcast_share", [0, 0.004, 2])
def test_log_ratio_matches_reference_model(spark, monkeypatch, broadcast_share):
    monkeypatch.setattr(url_filter, "_SLICE_BYTES", 16)
    rng = random.Random(0)
    rows = [(random_url_path(rng, is_spam), is_spam) for is_spam in [True, False] * 40]
    examples = create_local_df(spark, rows, EXAMPLES_SCHEMA)
    train_rows = collect_sorted(examples.where("pmod(xxhash64(address), 5) != 0"))
    score_accepted, score_rejected = (
        reference_witten_bell(
            [address for address, is_spam in train_rows if is_spam == label]
        )
        for label in (False, True)
    )
    addresses = ["", "/casino-news/1", "/ünseen", random_url_path(rng, True)]
    model = fit_url_model(examples.union(examples), broadcast_share)
    actual = collect_column(
        with_log_ratio(make_pages_df(spark, addresses), model, "url", "ratio"), "ratio"
    )
    assert actual == approx(
        [score_rejected(address) - score_accepted(address) for address in addresses]
    )


@pytest.mark.usefixtures("large_data_routes")
def test_word_seen_once_in_large_training_set_affects_prediction(spark):
    candidates = [
        (f"{host}/{word}/{n}", word)
        for host, word in RARE_WORDS.items()
        for n in range(9)
    ]
    train_df = create_local_df(spark, candidates, "address string, word string").where(
        "pmod(xxhash64(address), 5) != 0"
    )
    rare = dict(collect_sorted(train_df, "word", "address")).values()
    common = [f"{host}/{'page/' * 200}{i}" for host in RARE_WORDS for i in range(700)]
    unmatched = [f"new.test/{word}" for word in RARE_WORDS.values()]
    pages = make_pages_df(
        spark, [f"http://{address}" for address in (*unmatched, *rare, *common)]
    )
    result = classify_urls(
        pages, [Rule(BLOCK, "bad.test"), Rule(ALLOW, "good.test")]
    ).where("id < 2")
    rejected, accepted = collect_column(result, "judged")
    assert rejected.block_probability > 0.9 and accepted.block_probability < 0.1


def test_urls_without_matching_rule_fall_back_to_model(spark):
    rng = random.Random(1)
    hosts = [
        ("bad.test", True),
        ("good.test", False),
        ("new.test", True),
        ("new.test", False),
    ] * 150
    urls = [f"http://{host}{random_url_path(rng, is_spam)}" for host, is_spam in hosts]
    result = classify_urls(
        make_pages_df(spark, urls), [Rule(BLOCK, "bad.test"), Rule(ALLOW, "good.test")]
    )
    assert [row.verdict == BLOCK for row in collect_column(result, "judged")] == [
        is_spam for _, is_spam in hosts
    ]


def test_probabilities_are_calibrated_under_noisy_labels(spark):
    rng = random.Random(2)
    rates = {True: 0.8, False: 0.1}
    rows = [
        (random_url_path(rng, is_spam), rng.random() < rates[is_spam])
        for is_spam in [True, False] * 4000
    ]
    model = fit_url_model(create_local_df(spark, rows[:7000], EXAMPLES_SCHEMA))
    held_out = with_block_probability(
        create_local_df(spark, rows[7000:], EXAMPLES_SCHEMA), model, "address", "p"
    )
    bins = (
        held_out.toPandas().assign(blocked=lambda pdf: pdf.p > 0.5).groupby("blocked")
    )
    assert bins.p.mean().tolist() == approx(bins.rejected.mean().tolist(), abs=0.05)
    assert bins.rejected.mean().tolist() == approx([rates[False], rates[True]], abs=0.1)


def test_only_rules_block_when_training_data_lacks_a_class(spark):
    pages = make_pages_df(
        spark, [*(f"http://a.net/{i}" for i in range(9)), "http://a.com/1"]
    )
    classifications = collect_column(classify_urls(pages, URL_RULES), "judged")
    assert [row[3:] for row in classifications] == [(BLOCK, None)] * 9 + [(ALLOW, None)]
    assert classify_urls(pages.where("false"), []).collect() == []
