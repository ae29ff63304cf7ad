"""Test the score-to-label join: a minimal shuffle and correct handling of nulls, duplicates and empty input."""

from __future__ import annotations

import re

import pytest

from propensity.operators.scores import join_labels
from propensity.plans import evaluation
from propensity.runtime import create_local_df
from tests.support import physical_plan, collect_sorted

JOIN_KEYS = ["campaign", "row"]
SCORES_SCHEMA = "score double, campaign string, `model.id` int, row bigint"
LABELS_SCHEMA = "row bigint, label int, campaign string"


@pytest.mark.usefixtures("large_data_routes")
def test_row_id_is_first_sort_key_and_adjacent_to_score_in_shuffle(spark, tiny_dir):
    plan = re.sub(
        r"#\d+L?", "", physical_plan(evaluation.scores_with_labels(spark, tiny_dir))
    )
    assert "SortMergeJoin [row_id, campaign]" in plan
    assert re.search(
        r"Exchange .*\n.*Project \[model_id, .* AS score, row_id, campaign\]", plan
    )
    assert plan.count("Exchange") == 2 and plan.count("FileScan") == 3


@pytest.mark.usefixtures("either_route")
def test_null_keys_never_match_and_duplicates_are_preserved(spark):
    duplicate_rows = [(0.5, "A", 7, 1)] * 2
    null_key_rows = [(0.1, None, 7, 1), (0.2, "A", 7, None)]
    other_rows = [
        (None, "B", None, 1),
        (0.3, "a", 7, 1),
        (0.4, "A", 7, 2),
        (0.6, "B", 7, 2),
    ]
    label_rows = [
        (1, 1, "A"),
        (1, 0, "B"),
        (1, 1, None),
        (None, 1, "A"),
        (2, 0, "B"),
        (2, None, "B"),
    ]
    scores_df = create_local_df(
        spark, duplicate_rows + null_key_rows + other_rows, SCORES_SCHEMA
    )
    joined_df = join_labels(
        scores_df, create_local_df(spark, label_rows, LABELS_SCHEMA), JOIN_KEYS
    )
    assert joined_df.columns == [
        "campaign",
        "row",
        "score",
        "model.id",
        "label",
        "status",
    ]
    assert collect_sorted(joined_df) == [
        (None, 1, 0.1, 7, None, "no_label"),
        ("A", None, 0.2, 7, None, "no_label"),
        ("A", 1, 0.5, 7, 1, "ok"),
        ("A", 1, 0.5, 7, 1, "ok"),
        ("A", 2, 0.4, 7, None, "no_label"),
        ("B", 1, None, None, 0, "no_score"),
        ("B", 2, 0.6, 7, None, "no_label"),
        ("B", 2, 0.6, 7, 0, "ok"),
        ("a", 1, 0.3, 7, None, "no_label"),
    ]


def test_handles_empty_scores_or_labels(spark):
    scores_df = create_local_df(spark, [(0.5, "A", 7, 1)], SCORES_SCHEMA)
    labels_df = create_local_df(spark, [(1, 1, "A")], LABELS_SCHEMA)
    assert join_labels(scores_df.limit(0), labels_df, JOIN_KEYS).isEmpty()
    assert collect_sorted(join_labels(scores_df, labels_df.limit(0), JOIN_KEYS)) == [
        ("A", 1, 0.5, 7, None, "no_label")
    ]
