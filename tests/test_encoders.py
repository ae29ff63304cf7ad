from __future__ import annotations

import dataclasses
import hashlib

import pyarrow.parquet as pq
import pytest
from pytest import approx

from propensity.features import one_hot
from propensity.features.categorical import CategoricalEncoder
from propensity.features.one_hot import VECTOR, OneHotEncoder
from propensity.features.risk import (
    BY_POSITIVES,
    CombinedRiskEncoder,
    RiskEncoder,
    encode_out_of_fold,
)
from propensity.models.logistic import L1Logistic
from propensity.models.samples import Sample
from propensity.operators.columns import select_common_columns
from propensity.plans.tables import Tables
from propensity.runtime import create_local_df
from tests.support import collect_column, physical_plan, collect_sorted, settings


def indicator_name(feature: str, level: str) -> str:
    return f"{feature}_{level}_{hashlib.sha256(f'{feature}={level}'.encode()).hexdigest()[:16]}"


def make_levels_df(spark, values):
    return create_local_df(spark, enumerate(values), "id long, c string")


@pytest.fixture
def train(spark):
    data = [
        ("a", 1),
        ("a", 1),
        ("a", 0),
        ("b", 0),
        ("b", 0),
        ("b", 0),
        (None, 1),
        ("", 0),
    ]
    return create_local_df(spark, data, "c string, y int")


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [2 / 3, 0, 0.5, None]),
        ({"fill_unseen": True}, [2 / 3, 0, 0.5, 0.375]),
        ({"smoothing": BY_POSITIVES}, [3.125 / 6, 0.1875, 0.425, 0.375]),
        ({"smoothing": 8}, [5 / 11, 3 / 11, 0.4, 0.375]),
    ],
)
def test_risk_encoding(spark, train, options, expected):
    model = RiskEncoder(["c"], "y", **options).fit(train)
    assert collect_column(
        model.transform(make_levels_df(spark, ["a", "b", None, "A"])), "c"
    ) == approx(expected)


def test_levels_containing_sql_syntax_are_treated_as_literals(spark):
    levels = ["it's", "\\", "${spark.app.name}", "a') OR ('", "\0", "`", "--"]
    df = make_levels_df(spark, levels).selectExpr("*", "int(id % 2) AS y")
    assert collect_column(
        RiskEncoder(["c"], "y").fit(df).transform(df), "c"
    ) == collect_column(df, "y")


def test_only_high_cardinality_features_require_join(spark):
    low_cardinality_cols = [f"few_{cardinality}" for cardinality in range(2, 30)]
    columns = [
        f"id % {cardinality} AS {name}"
        for cardinality, name in enumerate(low_cardinality_cols, 2)
    ]
    df = spark.range(500).selectExpr("id", *columns, "int(id % 2) AS y")
    encoded_df = RiskEncoder(["id", *low_cardinality_cols], "y").fit(df).transform(df)
    assert physical_plan(encoded_df).count("HashJoin") == 1
    assert set(collect_sorted(encoded_df, "id", "few_2", "few_28", "y")) == {
        (0, 0, 0, 0),
        (1, 1, 1, 1),
    }


@pytest.mark.parametrize("smoothing", [-1, "plenty", float("nan")])
def test_rejects_invalid_smoothing(train, smoothing):
    with pytest.raises(ValueError, match="smoothing"):
        RiskEncoder(["c"], "y", smoothing).fit(train)


def test_composite_keys_do_not_collide(spark):
    data = [(0, "1", "11", 1), (1, "11", "1", 0), (2, "a", None, 1), (3, None, "a", 0)]
    df = create_local_df(spark, data, "id long, p string, q string, y int")
    encoded_df = CombinedRiskEncoder(["p", "q"], "y", "risk").fit(df).transform(df)
    assert encoded_df.columns == ["id", "y", "risk"]
    assert collect_column(encoded_df, "risk") == [1, 0, 1, 0]


def test_smoothed_combined_encoder_can_keep_input_columns(spark, train):
    model = CombinedRiskEncoder(
        ["c"], "y", "risk", BY_POSITIVES, drop_inputs=False
    ).fit(train)
    assert collect_sorted(model.transform(make_levels_df(spark, ["b", "z"]))) == [
        (0, "b", 0.1875),
        (1, "z", 0.375),
    ]


def test_out_of_fold_encoding_excludes_own_fold(spark):
    data = [(0, 0, "a", 1), (1, 0, "a", 1), (2, 1, "a", 0), (3, 1, "lonely", 1)]
    df = create_local_df(spark, data, "id long, fold int, c string, y int")
    assert collect_column(encode_out_of_fold(df, ["c"], "y", "fold"), "c") == [
        0,
        0,
        1,
        None,
    ]


@pytest.mark.usefixtures("either_route")
def test_similar_levels_get_distinct_indicator_columns(spark):
    byte_sorted_levels = ["Own", "missing", "o.wn", "own", "own ", "￿", "😀"]
    model = OneHotEncoder(["c"]).fit(make_levels_df(spark, byte_sorted_levels[::-1]))
    encoded_df = model.transform(
        make_levels_df(spark, [*byte_sorted_levels, "", "unseen"])
    )
    assert len({name.lower() for name in encoded_df.columns}) == 9
    assert encoded_df.columns[-1] == "c_missing" and not any(
        "." in name for name in encoded_df.columns
    )
    assert collect_sorted(encoded_df) == [
        (i, *(int(i == slot) for slot in range(8))) for i in range(9)
    ]


def test_vector_output_has_expected_indicators(spark):
    model = OneHotEncoder(["c"], VECTOR).fit(make_levels_df(spark, ["a", "b"]))
    vectors = collect_column(
        model.transform(make_levels_df(spark, ["b", None, "unseen"])), "c"
    )
    assert [list(vector.toArray()) for vector in vectors] == [
        [0, 1, 0],
        [0, 0, 1],
        [0, 0, 0],
    ]


@pytest.mark.parametrize("count", [10, 5000])
def test_output_format_is_independent_of_cardinality_and_usable_for_training(
    spark, count
):
    df = spark.range(10_000).selectExpr(
        "id", f"IF(id < 5000, id % {count}, 7) AS c", "int(c = 7) AS y"
    )
    column_model = OneHotEncoder(["c"]).fit(df)
    assert [dtype for _, dtype in column_model.transform(df).dtypes[2:]] == ["int"] * (
        count + 1
    )
    encoded_df = dataclasses.replace(column_model, form=VECTOR).transform(df)
    assert encoded_df.dtypes[1] == ("c", "vector")
    scored_df = (
        L1Logistic(0.1).fit(Sample.of(encoded_df, "y", ["id"])).transform(encoded_df)
    )
    assert scored_df.where("int(score > 0.5) != y").isEmpty()


def test_rejects_more_indicator_columns_than_pivot_max_values(spark):
    df = make_levels_df(spark, ["a", "b", "c"])
    with settings(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        ValueError, match=VECTOR
    ):
        OneHotEncoder(["c"]).fit(df).transform(df)


def test_separately_encoded_samples_align_by_column_name(spark, data_dir):
    features = ["channel", "list_code"]
    samples = [
        df.select(*features) for df in Tables(spark, data_dir).campaigns.values()
    ]
    encoder = OneHotEncoder(features)
    aligned_df, _ = select_common_columns(
        *(encoder.fit(df).transform(df) for df in samples)
    )
    assert (
        aligned_df.columns == encoder.fit_shared(*samples).transform(samples[0]).columns
    )
    campaign_a, campaign_b = (df.toPandas().fillna("") for df in samples)
    assert len(aligned_df.columns) == sum(
        len({*campaign_a[name], ""} & {*campaign_b[name], ""}) for name in features
    )


def test_legend_maps_column_names_to_original_levels(spark):
    similar_levels = ["x" * 40 + "1", "x" * 40 + "2", "é", "ü"]
    legend_df = OneHotEncoder(["c"]).fit(make_levels_df(spark, similar_levels)).legend()
    assert set(
        dict(collect_sorted(legend_df, "column_name", "level_value")).values()
    ) == {*similar_levels, None}


def test_fit_shared_keeps_only_common_levels(spark):
    dev_df = make_levels_df(spark, ["a", "b"])
    val_df = make_levels_df(spark, ["b", "c"])
    encoded_df = OneHotEncoder(["c"]).fit_shared(dev_df, val_df).transform(dev_df)
    assert encoded_df.columns == ["id", indicator_name("c", "b"), "c_missing"]
    assert collect_sorted(encoded_df) == [(0, 0, 0), (1, 1, 0)]


def test_categorical_encoder_selects_encoding_by_cardinality(spark):
    df = spark.range(6).selectExpr(
        "id", "id % 2 AS few", "id % 3 AS many", "int(id = 0) AS y"
    )
    encoded_df = (
        CategoricalEncoder(["few", "many"], "y", min_risk_levels=3)
        .fit(df)
        .transform(df)
    )
    assert encoded_df.columns == [
        "id",
        "many",
        "y",
        indicator_name("few", "0"),
        indicator_name("few", "1"),
        "few_missing",
    ]
    assert collect_sorted(encoded_df)[0] == (0, 0.5, 1, 1, 0, 0)


@pytest.mark.parametrize("size", [0, 90])
def test_write_encoded_matches_transform(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(one_hot, "_ROW_GROUP_BYTES", 1)
    df = spark.range(0, 90, 1, 2).selectExpr(
        "id",
        "nullif(string(id % 7), '0') AS level",
        "timestamp_seconds(id) AS sent",
        "timestamp_ntz '2024-03-01 10:00:00' AS loaded",
        "double(nullif(id, 3)) AS amount",
    )
    model = OneHotEncoder(["level"]).fit(df.where("id < 5"))
    output_dir = tmp_path / "wide table"
    df = df.where(f"id < {size}")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        model.write_encoded(df, str(output_dir))
    written_df = spark.read.parquet(str(output_dir))
    expected_df = model.transform(df)
    assert written_df.dtypes == expected_df.dtypes and collect_sorted(
        written_df
    ) == collect_sorted(expected_df)
    assert [path.name for path in tmp_path.iterdir()] == [output_dir.name]
    assert (
        sum(pq.read_metadata(part).num_row_groups for part in output_dir.glob("part-*"))
        == size // 15
    )
    with pytest.raises(FileExistsError):
        model.write_encoded(df, str(output_dir))
