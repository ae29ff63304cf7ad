"""Tests that top-N prefiltering prunes low-ranked scores early without changing the results."""

from __future__ import annotations

import re

import pytest

from propensity.operators import scores
from propensity.plans import evaluation, evaluation_sql
from tests.support import assert_matches_sql, physical_plan, collect_sorted, settings


@pytest.fixture
def odd_scores(spark):
    """Return top-N edge cases: every row duplicated, nulls in every column and models with tied scores."""
    df = spark.range(70_000).selectExpr(
        "nullif(id % 7, 6) AS model",
        "IF(id % 101 = 0, NULL, id DIV 7) AS row",
        """CASE WHEN id % 13 = 0 OR id % 7 = 1 THEN NULL
                WHEN id % 7 = 2 THEN id % 3
                WHEN id % 7 = 3 AND id > 10000 THEN -1
                ELSE pmod(hash(id), 4000) END AS person""",
        """CASE WHEN id % 11 = 0 THEN NULL
                WHEN id % 7 = 4 THEN 0.5D
                WHEN id % 7 = 5 THEN double(id % 4)
                ELSE id / 70000 - 0.5D END AS score""",
    )
    return df.union(df)


@pytest.mark.parametrize("count", [0, 1, 20, 1500])
def test_prefilter_preserves_top_n_results(odd_scores, count):
    candidates_df = scores.prefilter_top_entities(
        odd_scores, ["model"], "person", count, "row"
    )
    expected = scores.get_top_entities(odd_scores, ["model"], "person", count)
    assert collect_sorted(
        scores.get_top_entities(candidates_df, ["model"], "person", count)
    ) == collect_sorted(expected)


def test_prefilter_handles_empty_input(odd_scores):
    candidates_df = scores.prefilter_top_entities(
        odd_scores.where("false"), ["model"], "person", 3, "row"
    )
    assert candidates_df.columns == odd_scores.columns and candidates_df.isEmpty()


@pytest.mark.parametrize(
    "score", ["double(hash(id))", "0.5D"], ids=["distinct", "tied"]
)
def test_prefilter_output_stays_bounded_as_input_grows(spark, score):
    for num_rows in (20_000, 400_000):
        df = spark.range(num_rows).selectExpr(
            "id", "-id AS person", f"{score} AS score"
        )
        assert (
            10
            <= scores.prefilter_top_entities(df, [], "person", 10, "id").count()
            < 2000
        )


@pytest.mark.usefixtures("large_data_routes")
def test_cutoffs_exceeding_size_limit_are_not_broadcast(odd_scores):
    assert "Broadcast" not in physical_plan(
        scores.prefilter_top_entities(odd_scores, ["model"], "person", 3, "row")
    )


def test_scores_are_prefiltered_before_campaign_join(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        prospects_df = evaluation.top_prospects(spark, input_dir)
        assert re.search(
            r"Exchange hashpartitioning\(campaign.*\n.*LeftAnti",
            physical_plan(prospects_df),
        )
        assert_matches_sql(prospects_df, evaluation_sql.TOP_PROSPECTS, input_dir)
