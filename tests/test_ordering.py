from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql.functions import asc, desc

from propensity.operators.ordering import ValueCounts, with_row_number, bucketize
from propensity.runtime import WINDOW_ROWS, create_local_df
from tests.support import collect_column, collect_sorted, settings


def make_skewed_group_rows() -> list[tuple[str | None, float, int]]:
    """Generate a large narrow-range group, a heavily tied group, a null-key group and many single-row groups."""
    rng = random.Random(1)
    values = [("narrow", 0.5 + rng.random() * 1e-9) for _ in range(900)]
    values += [("tied", float(rng.randrange(3))) for _ in range(600)]
    values += [
        (None, value)
        for value in (-1.7976931348623157e308, 0.0, 1.7976931348623157e308)
    ]
    values += [(f"single {i}", rng.gauss(0, 1)) for i in range(50)]
    return [(group, value, int(rng.random() < 0.3)) for group, value in values]


@pytest.mark.parametrize(
    "window_rows", ["0", "100", "10000"], ids=["all", "one", "no group sliced"]
)
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_python_reference(spark, descending, window_rows):
    data = make_skewed_group_rows()
    expected = []
    for group in {group for group, _, _ in data}:
        group_rows = [(value, label) for name, value, label in data if name == group]
        values = sorted({value for value, _ in group_rows}, reverse=descending)
        for value, next_value in zip(values, [*values[1:], None]):
            window_labels = [
                label
                for v, label in group_rows
                if (v >= value if descending else v <= value)
            ]
            expected.append(
                (
                    group,
                    value,
                    len(window_labels),
                    sum(window_labels),
                    len(group_rows),
                    next_value,
                )
            )

    df = create_local_df(spark, data, "g string, value double, y int")
    with settings(spark, {WINDOW_ROWS.setting: window_rows}):
        running_df = ValueCounts.of(df, ["g"], positives="y").running(descending)
    actual = collect_sorted(
        running_df,
        "g",
        "value",
        "cum_rows",
        "cum_positives",
        "total_rows",
        "next_value",
    )
    assert collections.Counter(actual) == collections.Counter(expected)


@pytest.mark.usefixtures("large_data_routes")
def test_skewed_group_with_narrow_range_is_split_into_small_buckets(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 100) AS g",
        "IF(id % 3 = 0, 0.5D + id * 1e-15, double(id)) AS value",
    )
    buckets_df = ValueCounts.of(df, ["g"]).running(detail="false")
    total_rows, max_bucket_rows = buckets_df.selectExpr(
        "sum(row_count)", "max(row_count)"
    ).first()
    assert total_rows == 60_000 and max_bucket_rows < 600


@pytest.mark.usefixtures("either_route")
def test_row_numbers_are_consecutive_with_duplicate_rows(spark):
    data = make_skewed_group_rows()
    df = create_local_df(spark, data, "g string, value double, y int")
    actual = collections.defaultdict(list)
    for group, rank, value in collect_sorted(
        with_row_number(df, ["g"], [desc("value")], "r"), "g", "r", "value"
    ):
        actual[group].append((rank, value))
    assert actual.keys() == {group for group, _, _ in data}
    for group, ranked_values in actual.items():
        values = sorted(
            (value for name, value, _ in data if name == group), reverse=True
        )
        assert ranked_values == list(enumerate(values, 1))


@pytest.mark.usefixtures("either_route")
def test_ungrouped_and_empty_tables(spark):
    df = create_local_df(spark, [(2.0,), (1.0,), (2.0,)], "value double")
    assert collect_sorted(ValueCounts.of(df, []).running(), "value", "cum_rows") == [
        (1.0, 1),
        (2.0, 3),
    ]
    assert collect_sorted(with_row_number(df, [], [asc("value")], "r")) == [
        (1.0, 1),
        (2.0, 2),
        (2.0, 3),
    ]
    assert ValueCounts.of(df.where("value > 5"), []).running().isEmpty()


def test_bucketize_uses_right_closed_intervals(spark):
    df = create_local_df(
        spark, enumerate([-1.0, 0.0, 0.5, 1.0, 1.5, None]), "id long, x double"
    )
    assert collect_column(bucketize(df, {"x": [0.0, 1.0, 1.0]}), "x") == [
        0,
        0,
        1,
        1,
        2,
        None,
    ]
