from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from propensity.operators import distributions, profiling, response
from propensity.operators.duplicates import duplicate_columns
from propensity.runtime import create_local_df
from tests.support import collect_sorted


def make_single_column_df(spark, values, data_type):
    return create_local_df(spark, [(value,) for value in values], f"x {data_type}")


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["", None], ("Nulls", None, None)),
        ([], ("Nulls", None, None)),
        (["1", "x"], ("String", None, None)),
        (["1", " "], ("String", None, None)),
        (["0.5", "1"], ("Integers", 2, False)),
        (["0.1"] * 10, ("Binary", 1, False)),
        (["-0.25", "0.25", "1e300"], ("Categorical", 3, False)),
        (["0.0000004", "1"], ("Binary", 2, False)),
        (["3", "03", "1"], ("Binary", 2, True)),
        (["0", "1", None], ("Categorical", 3, True)),
        (list(map(str, range(5))), ("Numeric", 5, True)),
        (list(map(str, range(70))), ("Numeric", 70, True)),
        (list(map(str, range(71))), ("Integers", 71, True)),
    ],
)
def test_column_type_inference(spark, values, expected):
    types_df = profiling.infer_kinds(
        make_single_column_df(spark, values, "string"), ["x"]
    )
    assert collect_sorted(types_df) == [("x", *expected)]


def test_duplicate_columns_require_same_type_and_row_values(spark):
    df = create_local_df(
        spark,
        [(1, 1.0, 1.0, 2.0, 1), (2, 2.0, 2.0, 1.0, 2), (3, math.nan, None, None, None)],
        "id long, a double, b double, c double, d int",
    )
    assert duplicate_columns(df, ["a", "b", "c", "d"], ["id"]) == {"a": "b"}


def test_duplicate_columns_handles_fingerprint_collisions(spark):
    # The duplicate rows cancel out in the fingerprint, so all four columns initially collide.
    df = create_local_df(
        spark, [(1, 5, 6, 5, 6)] * 2, "id long, a int, b int, c int, d int"
    )
    assert duplicate_columns(df, ["a", "b", "c", "d"], ["id"]) == {"a": "c", "b": "d"}


@pytest.mark.usefixtures("either_route")
def test_numeric_summary_matches_known_values(spark):
    summary_df = distributions.numeric_summary(
        make_single_column_df(spark, [1, 2, 3, 10, None], "int"), ["x"]
    )
    expected = (4, 16, 10, 1, 4, 2.5, 4.082483, 1.75, 2.5, 4.75, 1.763633, 3.228)
    assert summary_df.first()[1:] == approx(expected)


def test_statistics_are_null_with_insufficient_data(spark):
    df = create_local_df(
        spark,
        [
            (None, 5.0, 1.0, 1.0, 0.1),
            (None, None, 2.0, 2.0, 0.1),
            (None, None, None, 4.0, 0.1),
        ]
        + [(None, None, None, None, 0.1)] * 3,
        "none double, one double, two double, three double, constant double",
    )
    summary = {
        row.feature: row
        for row in distributions.numeric_summary(df, df.columns).collect()
    }
    assert summary["none"][1:] == (0, *[None] * 11)
    assert (summary["one"].median, summary["one"].sd) == (5.0, None)
    assert summary["two"].sd is not None and summary["two"].skew is None
    assert summary["three"].skew is not None and summary["three"].kurtosis is None
    constant = summary["constant"]
    assert (constant.mean, constant.sd, constant.skew, constant.kurtosis) == (
        0.1,
        0.0,
        None,
        None,
    )


def test_moments_are_numerically_stable_with_large_offset(spark):
    values = pd.Series(np.random.default_rng(0).poisson(2, 500).astype(float))
    row = distributions.numeric_summary(
        make_single_column_df(spark, values + 1e15, "double"), ["x"]
    ).first()
    assert (row.sd, row.skew, row.kurtosis) == approx(
        (values.std(), values.skew(), values.kurt())
    )


def test_moments_do_not_overflow_with_extreme_outlier(spark):
    row = distributions.numeric_summary(
        make_single_column_df(spark, ["1", "2", "3", "1e200"], "string"), ["x"]
    ).first()
    assert (row.sd, row.skew, row.kurtosis) == approx((5e199, 2, 4))


def test_mode_breaks_ties_by_missing_first_then_lexicographically(spark):
    data = [("b", "b"), ("b", "b"), ("a", ""), ("a", None), (None, "a")]
    summary_df = profiling.categorical_summary(
        create_local_df(spark, data, "p string, q string"), ["p", "q"]
    )
    assert collect_sorted(summary_df) == [("p", 5, 3, "a", 2), ("q", 5, 3, None, 2)]


def test_step_response_has_high_monotonicity(spark):
    df = spark.range(20).selectExpr("id AS x", "7 AS constant", "int(id >= 10) AS y")
    rates_df = response.binned_response(df, ["x"], "y")
    assert collect_sorted(rates_df, "bin_no", "rate") == [
        (bin_no, float(bin_no > 5)) for bin_no in range(1, 11)
    ]
    actual = collect_sorted(response.monotonicity(df, ["x", "constant"], "y"))
    assert actual == [("constant", 1, None), ("x", 10, approx(0.870388))]


def test_pair_ks_is_empty_with_fewer_than_two_features(spark):
    df = spark.range(4).selectExpr("id AS x", "int(id % 2) AS y")
    assert response.pair_ks(df, df, ["x"], "y").isEmpty()


def test_approximate_quartiles_are_within_rank_error_bound(spark):
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "exp(id / 1000) AS long_tail",
        "IF(id % 3 = 0, 999, hash(id)) AS spiked",
        "'' AS empty",
    )
    pdf = df.toPandas()
    actual = {
        row.feature: row
        for row in distributions.estimate_quartiles(df, df.columns).collect()
    }
    assert actual.pop("empty")[1:] == (0, *[None] * 5)
    for name, row in actual.items():
        assert row[1:4] == (200_000, pdf[name].min(), pdf[name].max())
        for column, probability in distributions.QUARTILES.items():
            assert (pdf[name] < row[column]).mean() <= probability + 0.001
            assert (pdf[name] <= row[column]).mean() >= probability - 0.001


def test_approximate_distinct_counts_are_within_tolerance(spark):
    df = spark.range(300_000).selectExpr(
        "id",
        "string(id % 3000) AS text",
        "IF(id % 2 = 0, '', ' ') AS blank",
        "double('NaN') AS nan",
    )
    assert collect_sorted(profiling.estimate_level_counts(df, df.columns)) == [
        ("blank", 150_000, 2),
        ("id", 0, approx(300_000, rel=0.02)),
        ("nan", 300_000, 1),
        ("text", 0, approx(3000, rel=0.02)),
    ]
