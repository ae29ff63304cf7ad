from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import xxhash64
from pytest import approx

from propensity.llm import jobs
from propensity.llm.additive_model import CyclicBoosting
from propensity.llm.frames import bounded_sample
from propensity.llm.quality import FEATURES, fit_quality, measure, quality_score
from propensity.runtime import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, with_clashing_columns
from tests.support import read_pandas


def test_features_match_hand_computed_values():
    empty_features, example_features = measure(
        pa.array(["", "Ab cd ef.\nAb cd ef.\n#42 cd"])
    )
    assert not empty_features.any()
    assert dict(zip(FEATURES, example_features)) == approx(
        {
            "log_words": np.log(9),
            "log_word_length": np.log(1 + 19 / 8),
            "log_line_words": np.log(1 + 8 / 3),
            "letter_share": 14 / 19,
            "capital_share": 2 / 14,
            "digit_share": 2 / 19,
            "symbol_share": 3 / 19,
            "short_word_share": 1,
            "symbol_word_share": 1 / 8,
            "sentence_end_share": 2 / 8,
            "finished_line_share": 2 / 3,
            "top_word_share": 3 / 8,
            "repeated_word_share": 4 / 8,
            "repeated_trigram_share": 1 / 6,
            "repeated_line_share": 1 / 3,
        }
    )


def test_additive_model_learns_non_monotonic_effect():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (20_000, 2))
    true_probs = np.where(np.abs(features[:, 0]) < 0.4, 0.9, 0.2)
    model = CyclicBoosting(pairs=0).fit(
        features, (rng.random(len(true_probs)) < true_probs).astype(float)
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.03


def test_interaction_requires_pairwise_term_and_correct_pair_is_selected():
    training, held_out = np.random.default_rng(1).uniform(-1, 1, (2, 4000, 5))

    def make_labels(features):
        return features[:, 1] * features[:, 3] > 0

    additive, pairwise = (
        CyclicBoosting(pairs=n).fit(training, make_labels(training).astype(float))
        for n in (0, 1)
    )
    assert [term for term in pairwise.tables if len(term) == 2] == [(1, 3)]
    assert (
        (additive.probabilities(held_out) > 0.5) == make_labels(held_out)
    ).mean() < 0.6
    assert (
        (pairwise.probabilities(held_out) > 0.5) == make_labels(held_out)
    ).mean() > 0.97


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, partitions), xxhash64("id"), 100)
        for partitions in (1, 7)
    ]
    assert len(samples[0]) == 100 and samples[0].equals(samples[1])
    assert len(bounded_sample(spark.range(30), xxhash64("id"), 100)) == 30


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd_docs):
    label_rows = [
        (1, 0),
        (3, 0),
        (4, 0),
        (6, 1),
        (6, 1),
        (7, 1),
        (8, 1),
        (8, 0),
        (9, None),
        (None, 1),
        (77, 0),
    ]
    labels = with_clashing_columns(
        create_local_df(spark, label_rows, "doc_id long, quality int")
    )
    rows = odd_docs.withColumn(
        "score", quality_score(fit_quality(odd_docs, labels))
    ).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 < row.score == scores[row.text] < 1 for row in rows
    )
    assert scores[None] == scores[""] < 0.5 < scores[EDGE_CASE_ROWS[5][1]]


def test_score_defaults_to_one_half_without_labeled_documents(spark, odd_docs, no_docs):
    score_col = quality_score(
        fit_quality(no_docs, create_local_df(spark, [], "doc_id long, quality int"))
    )
    assert {row[0] for row in odd_docs.select(score_col).collect()} == {0.5}
    assert no_docs.select(score_col).collect() == []


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_dir, tmp_path
):
    result = jobs.quality_scores(spark, data_dir).orderBy("doc_id").toPandas()
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    labeled = read_pandas(data_dir, "labels").merge(result)
    held_out = labeled[labeled.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9

    labeled.loc[labeled.held_out, "quality"] ^= 1
    labeled[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    read_pandas(data_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    assert (
        jobs.quality_scores(spark, str(tmp_path))
        .orderBy("doc_id")
        .toPandas()
        .equals(result)
    )
