from __future__ import annotations

import datetime
import decimal
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.functions.literals import double
from propensity.operators.columns import (
    MissingColumnsError,
    blanks_to_nulls,
    select_common_columns,
    melt_categorical,
    melt_numeric,
    parse_numeric_columns,
    separate_label,
    union_with_source,
)
from propensity.runtime import create_local_df
from tests.support import collect_column, collect_sorted


def parse_values(spark, values, data_type="string"):
    df = create_local_df(spark, enumerate(values), f"id long, x {data_type}")
    return collect_column(parse_numeric_columns(df, ["x"]), "x")


def test_parses_padded_signed_and_scientific_numbers(spark):
    assert (
        parse_values(spark, [" 42 ", "042", "+42", "4.2e1", "42.", ".42E+2"])
        == [42.0] * 6
    )


def test_invalid_numeric_strings_parse_to_null(spark):
    texts = [
        "",
        " ",
        "n/a",
        "NaN",
        "inf",
        "65+",
        "$5",
        "1,000",
        "1d",
        "0x1p3",
        "1e999",
        "4\n",
        "\t4",
    ]
    assert parse_values(spark, [*texts, "٤", "1 2", ".", None]) == [None] * (
        len(texts) + 4
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-.eE d\n", max_size=6), min_size=200, max_size=200))
def test_parsing_matches_python_reference(spark, texts):
    def reference_parse(text):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(" ")):
            return None
        return float(text) if math.isfinite(float(text)) else None

    assert parse_values(spark, texts) == [reference_parse(text) for text in texts]


def test_non_string_types_parse_to_finite_doubles_or_null(spark):
    extremes = [1.7e308, 5e-324, math.nan, math.inf, -math.inf]
    assert parse_values(spark, extremes, "double") == [
        1.7e308,
        5e-324,
        None,
        None,
        None,
    ]
    assert parse_values(spark, [decimal.Decimal("1.25")], "decimal(5,2)") == [1.25]
    assert parse_values(spark, [True, False], "boolean") == [1.0, 0.0]
    assert parse_values(spark, [datetime.date(2024, 3, 1)], "date") == [None]


def test_melt_normalizes_negative_zero(spark):
    df = create_local_df(spark, [(0.0,), (-0.0,)], "x double")
    assert {
        str(value) for (value,) in collect_sorted(melt_numeric(df, ["x"]), "value")
    } == {"0.0"}
    assert set(collect_sorted(melt_categorical(df, ["x"]), "value")) == {("0.0",)}


def test_blanks_to_nulls_replaces_only_empty_strings_and_nan(spark):
    df = create_local_df(
        spark, [("", math.nan), (" ", math.inf), ("nan", -9999.0)], "t string, x double"
    )
    assert collect_sorted(blanks_to_nulls(df)) == [
        (None, None),
        (" ", math.inf),
        ("nan", -9999.0),
    ]


def test_double_literals_preserve_full_precision(spark):
    values = [0.1 + 0.2, -1e-300, 5e-324, 1.7976931348623157e308, -math.inf, 3, None]
    assert list(spark.range(1).selectExpr(*map(double, values)).first()) == values


def test_melt_supports_column_names_with_dots_and_backticks(spark):
    df = create_local_df(spark, [("1", 2)], "a string, b int").toDF("a.b", "c` d")
    assert collect_sorted(melt_numeric(df, df.columns)) == [("a.b", 1.0), ("c` d", 2.0)]


def test_melt_without_features_returns_empty_dataframe(spark):
    melted_df = melt_categorical(spark.range(3), [], label="id")
    assert melted_df.columns == ["_label", "feature", "value"] and melted_df.isEmpty()


def test_missing_columns_error_names_unknown_features(spark):
    with pytest.raises(MissingColumnsError, match="ID, age"):
        parse_numeric_columns(spark.range(1), ["age", "ID"])


def test_selects_common_columns_in_dev_order(spark):
    dev_df = create_local_df(spark, [(1, 2, 3)], "c int, a int, dev_only int")
    val_df = create_local_df(spark, [(4, 5, 6)], "a int, val_only int, c int")
    assert [collect_sorted(df) for df in select_common_columns(dev_df, val_df)] == [
        [(1, 2)],
        [(6, 4)],
    ]


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark):
    first_df = create_local_df(spark, [(1, "x"), (1, "x")], "n int, t string")
    second_df = create_local_df(spark, [("y",)], "t string")
    expected = [("A", 1, "x"), ("A", 1, "x"), ("B", None, "y")]
    assert (
        collect_sorted(union_with_source({"A": first_df, "B": second_df}, "origin"))
        == expected
    )


def test_separates_label_from_features(spark):
    features_df, labels_df = separate_label(
        create_local_df(spark, [], "id long, x int, y int"), ["id"], "y"
    )
    assert (features_df.columns, labels_df.columns) == (["id", "x"], ["id", "y"])
