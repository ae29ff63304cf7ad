from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from propensity.llm import jobs
from propensity.llm.language import (
    MAX_LANGUAGES,
    estimate_mixture_weights,
    fit_languages,
    identify_language,
)
from propensity.runtime import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support import collect_column, read_pandas

# Synthetic languages.
SYLLABLES = {
    "xa": "ba de ki lo mu na",
    "xb": "sch ung ach ter ein ö",
    "xc": "жа бо ми ну ре сы",
}


def make_language_text(language: str, n_words: int, seed: int = 0) -> str:
    return random_text(n_words, (language, seed), SYLLABLES[language]) + " "


@pytest.fixture(scope="module")
def identify(spark):
    examples = [
        (language, make_language_text(language, 300, seed))
        for language in SYLLABLES
        for seed in (1, 2)
    ]
    model = fit_languages(create_local_df(spark, examples, "lang string, text string"))

    def predict(*texts, **kwargs):
        df = documents(spark, texts).withColumn(
            "found", identify_language(model, **kwargs)
        )
        return collect_column(df, "found", "doc_id")

    return predict


def test_em_converges_to_maximum_likelihood_mixture_weights():
    likelihoods = np.array([[1, 0.05]] * 7 + [[0.1, 1]] * 3)
    weights, loglik = estimate_mixture_weights(
        likelihoods, np.array([10]), np.ones((1, 2))
    )
    grid = np.linspace(0, 1, 1001)
    grid_loglik = np.log(likelihoods @ np.stack([grid, 1 - grid])).sum(0)
    assert weights[0, 0] == approx(grid[grid_loglik.argmax()], abs=2e-3) and loglik[
        0
    ] == approx(grid_loglik.max(), abs=1e-4)


def test_identifies_languages_and_their_proportions(identify):
    monolingual, bilingual, trilingual, long_doc = identify(
        make_language_text("xb", 100).upper(),
        make_language_text("xa", 140) + make_language_text("xc", 60),
        make_language_text("xa", 40)
        + make_language_text("xb", 100)
        + make_language_text("xc", 60),
        make_language_text("xa", 20_000) + make_language_text("xb", 30_000),
    )
    assert (monolingual.lang, monolingual.shares, monolingual.score) == (
        "xb",
        {"xb": 1},
        approx(1),
    )
    assert (bilingual.lang, bilingual.shares) == (
        "xa",
        approx({"xa": 0.7, "xc": 0.3}, abs=0.02),
    )
    assert (trilingual.lang, trilingual.shares) == (
        "xb",
        approx({"xa": 0.2, "xb": 0.5, "xc": 0.3}, abs=0.02),
    )
    assert (long_doc.lang, long_doc.score) == ("xb", approx(0.6, abs=0.01))


def test_identifies_mixture_of_all_languages_with_and_without_unknown_text(spark):
    syllables = SYLLABLES | {"xd": "λα μπο ρε θι ξυ ψω"}
    examples = [
        (language, random_text(600, 1, vocab)) for language, vocab in syllables.items()
    ]
    model = fit_languages(create_local_df(spark, examples, "lang string, text string"))
    word_counts = {"xa": 160, "xb": 120, "xc": 80, "xd": 40}
    known_text = " ".join(
        random_text(count, 2, syllables[language])
        for language, count in word_counts.items()
    )
    docs = documents(
        spark, [known_text, f"{known_text} {random_text(100, 0, '漢 字 文 書 語 言')}"]
    )
    predictions = collect_column(
        docs.withColumn("found", identify_language(model)), "found", "doc_id"
    )
    for row, n_words in zip(predictions, (400, 500), strict=True):
        assert row.shares == approx(
            {language: count / n_words for language, count in word_counts.items()},
            abs=0.01,
        )
        assert (row.lang, row.score) == ("xa", approx(160 / n_words, abs=0.01))


def test_penalty_suppresses_languages_with_little_evidence(identify):
    text = make_language_text("xa", 200) + make_language_text("xc", 3)
    assert set(identify(text)[0].shares) == {"xa"}
    assert set(identify(text, penalty=0)[0].shares) == {"xa", "xc"}


def test_unknown_script_gets_known_language_with_low_score(identify):
    (prediction,) = identify(random_text(50, 0, "漢 字 文 書 語 言"))
    assert (
        prediction.lang in SYLLABLES
        and prediction.score < 0.01
        and prediction.shares == {}
    )


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(odd_docs):
    rows = odd_docs.withColumn(
        "found", identify_language(fit_languages(odd_docs))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.found.lang == "en" and 0 <= row.found.score <= 1
        else:
            assert tuple(row.found) == ("und", 0, {})


def test_model_fit_on_empty_input_predicts_undetermined(odd_docs, no_docs):
    prediction_col = identify_language(fit_languages(no_docs))
    assert set(
        map(
            tuple,
            odd_docs.select(prediction_col["lang"], prediction_col["score"]).collect(),
        )
    ) == {("und", 0)}
    assert no_docs.select(prediction_col).collect() == []


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_languages(
            spark.range(MAX_LANGUAGES + 1).selectExpr("id AS lang", "'word' AS text")
        )


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = read_pandas(data_dir, "documents").set_index("doc_id")
    result = (
        jobs.language_mixtures(spark, data_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[docs.index]
    )
    assert 0.2 < result.held_out.mean() < 0.3
    assert (result.lang_pred == docs.lang)[result.held_out].mean() > 0.97

    docs.loc[result.held_out, "lang"] = "xx"
    docs.reset_index().to_parquet(tmp_path / "documents.parquet")
    rerun = (
        jobs.language_mixtures(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .loc[docs.index]
    )
    assert rerun.lang_pred.equals(result.lang_pred) and rerun.score.tolist() == approx(
        result.score.tolist()
    )
