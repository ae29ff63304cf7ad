from __future__ import annotations

import collections
import hashlib
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.functions.draws import key_fold
from propensity.operators import sampling
from propensity.operators.sampling import SAMPLE
from propensity.runtime import create_local_df
from tests.support import collect_column, physical_plan, collect_sorted


def sizes(split_df):
    return dict(split_df.groupBy(SAMPLE).count().collect())


@pytest.mark.usefixtures("either_route")
def test_split_sizes_are_exact(spark):
    df = spark.range(101)
    assert sizes(sampling.holdout_split(df, ["id"])) == {"dev": 80, "val": 21}
    expected = {"dev": 40, "profile": 20, "val1": 20, "val2": 21}
    assert sizes(sampling.four_way_split(df, ["id"])) == expected


@pytest.mark.parametrize(
    ("total", "expected"),
    [(0, {}), (1, {"val2": 1}), (3, {"profile": 1, "val1": 1, "val2": 1})],
)
def test_tiny_tables_produce_empty_samples(spark, total, expected):
    assert sizes(sampling.four_way_split(spark.range(total), ["id"])) == expected


@settings(database=None)
@given(st.integers(0, 10**13))
def test_four_way_sizes_are_non_negative_and_sum_to_total(total):
    counts = sampling.four_way_sizes(total, (0.4, 0.2, 0.2, 0.2)).values()
    assert sum(counts) == total and min(counts) >= 0


def test_hash_ties_at_split_boundary_are_broken_by_key(spark):
    key_by_hash = {}
    for key in range(1_000_000):
        colliding_key = key_by_hash.setdefault(
            hashlib.md5(f"10:{key}".encode()).hexdigest()[:8], key
        )
        if colliding_key != key:
            break
    split_df = sampling.holdout_split(
        create_local_df(spark, [(key,), (colliding_key,)], "id long"), ["id"], 0.5
    )
    assert collect_column(split_df, SAMPLE) == ["dev", "val"]


def test_split_assignment_depends_only_on_seed_and_keys(spark):
    df = spark.range(-500, 500)
    shuffled_df = (
        df.selectExpr("id % 7 AS other", "id")
        .repartition(5)
        .sortWithinPartitions("other")
    )
    assignments = collect_column(sampling.holdout_split(df, ["id"]), SAMPLE)
    assert (
        collect_column(sampling.holdout_split(shuffled_df, ["id"]), SAMPLE)
        == assignments
    )
    assert (
        collect_column(sampling.holdout_split(df, ["id"], seed=11), SAMPLE)
        != assignments
    )
    assert abs(assignments[:400].count("dev") - 320) < 3 * math.sqrt(400)


def test_split_does_not_shuffle(spark):
    assert "Exchange" not in physical_plan(
        sampling.four_way_split(spark.range(100), ["id"])
    )


def test_folds_are_balanced_and_independent_of_held_out_fold(spark):
    first_df, second_df = (
        sampling.kfold_split(spark.range(5000), ["id"], fold) for fold in (0, 3)
    )
    assert collect_column(first_df, "fold") == collect_column(second_df, "fold")
    counts = collections.Counter(collect_sorted(second_df, "fold", SAMPLE))
    assert sorted(counts) == [
        (0, "dev"),
        (1, "dev"),
        (2, "dev"),
        (3, "val"),
        (4, "dev"),
    ]
    assert all(abs(count - 1000) < 100 for count in counts.values())


def test_negative_keys_map_to_valid_folds(spark):
    folds_df = spark.range(-6, 1).selectExpr("id", f"{key_fold('id', 5)} AS fold")
    assert collect_column(folds_df, "fold") == [4, 0, 1, 2, 3, 4, 0]


@pytest.mark.parametrize(
    "split",
    [
        lambda df: sampling.holdout_split(df, ["id"], 1.5),
        lambda df: sampling.four_way_split(df, ["id"], (0.5, 0.2, 0.2, 0.2)),
        lambda df: sampling.kfold_split(df, ["id"], held_out=5),
    ],
)
def test_rejects_invalid_split_parameters(spark, split):
    with pytest.raises(ValueError):
        split(spark.range(1))
