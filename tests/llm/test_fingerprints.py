from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from propensity import cli
from propensity.llm import jobs
from propensity.llm.fingerprints import (
    NUM_SAMPLES,
    fingerprint_similarity,
    text_fingerprints,
    weighted_fingerprints,
)
from propensity.runtime import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support import physical_plan, read_pandas, collect_sorted

WEIGHT_PAIRS = [
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([1], [2]),
    ([10, 1, 3], [1, 10, 3]),
    ([0.2, 0.05, 1.5], [0.1, 0.5, 0.7]),
    ([1000, 1], [900, 50]),
    ([4, 0], [0, 4]),
]


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    num_trials = 300
    terms = [
        (pair_id, trial, side, f"{trial}-{term}", float(weight))
        for pair_id, pair in enumerate(WEIGHT_PAIRS)
        for side, weights in enumerate(pair)
        for term, weight in enumerate(weights)
        for trial in range(num_trials)
    ]
    terms_df = create_local_df(
        spark, terms, "pair int, trial int, side int, term string, weight double"
    )
    grouped = weighted_fingerprints(terms_df, ["pair", "trial", "side"]).groupBy(
        "pair", "trial"
    )
    rates_df = grouped.agg(
        fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint")).alias("rate")
    )
    expected = [
        np.minimum(*pair).sum() / np.maximum(*pair).sum() for pair in WEIGHT_PAIRS
    ]
    rates = [rate for _, rate in collect_sorted(rates_df.groupBy("pair").avg("rate"))]
    assert rates == approx(expected, abs=4 * 0.5 / np.sqrt(num_trials * NUM_SAMPLES))


def test_text_fingerprints_are_weighted_by_term_frequency(spark):
    texts = ["b a B\ta\nb", "one", random_text(3000, 1)]
    counts = [
        (i, *item)
        for i, text in enumerate(texts)
        for item in Counter(text.lower().split()).items()
    ]
    expected = weighted_fingerprints(
        create_local_df(spark, counts, "id long, term string, weight int"), ["id"]
    )
    assert collect_sorted(text_fingerprints(documents(spark, texts))) == collect_sorted(
        expected
    )


def test_edge_case_rows_get_one_fingerprint_per_id_without_python_udfs(
    odd_docs, no_docs
):
    result = text_fingerprints(odd_docs)
    fingerprints = dict(result.collect())
    assert set(fingerprints) == {row[0] for row in EDGE_CASE_ROWS}
    assert all(
        re.fullmatch("[0-9a-f]{256}", fingerprint)
        for fingerprint in fingerprints.values()
    )
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3]
        and fingerprints[6] == fingerprints[7]
    )
    assert len(set(fingerprints.values())) == len(fingerprints) - 3
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    assert text_fingerprints(no_docs).collect() == []


def test_similarity_counts_only_fully_matching_samples(spark):
    pairs = [
        (0, "aaaabbbb", "aaaabbbc"),
        (1, "aaaabbbb", "bbbbaaaa"),
        (2, "aaaa", None),
    ]
    df = create_local_df(spark, pairs, "id int, a string, b string")
    assert collect_sorted(df.select("id", fingerprint_similarity("a", "b"))) == [
        (0, 0.5),
        (1, 0),
        (2, None),
    ]


def test_cli_writes_fingerprints_for_input_directory(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        ["document_fingerprints", tiny_dir, "--output-dir", str(tmp_path)],
        cli.find_jobs([jobs]),
    )
    docs = read_pandas(tiny_dir, "documents")
    result = (
        spark.read.parquet(capsys.readouterr().out.split()[-1]).toPandas().merge(docs)
    )
    assert len(result) == len(docs) and set(
        result.groupby("text").fingerprint.nunique()
    ) == {1}
