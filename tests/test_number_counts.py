from __future__ import annotations

from propensity.operators import distributions
from propensity.operators.distributions import partial_value_counts
from tests.support import collect_sorted


def test_partial_value_counts_preaggregates_equal_values(spark, monkeypatch):
    monkeypatch.setattr(distributions, "_CELLS_PER_COUNT", 60_000)
    special_values_expr = (
        "array(0D, -0D, double('nan'), double('inf'), NULL)[int(id % 5)] AS odd"
    )
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id % 2 AS `a.b`", special_values_expr, "'n/a' AS text"
    )
    counts_df = partial_value_counts(df, df.columns)
    totals_df = counts_df.groupBy("feature", "value").sum("copies")
    assert collect_sorted(totals_df) == [
        ("a.b", 0, 15_000),
        ("a.b", 1, 15_000),
        ("odd", 0, 12_000),
    ]
    assert counts_df.count() == 6
