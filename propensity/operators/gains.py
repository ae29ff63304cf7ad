"""Score deciles and the gains tables built on them.

A group's nine edges are its ascending scores at zero-based positions ``floor(k * (n - 1) / 10)``,
and a score's decile is the number of edges strictly below it. Decile 9 is the highest, equal scores
share a decile, and heavy ties can leave deciles uneven or empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, try_divide

from propensity.functions.literals import double, quoted
from propensity.functions.values import as_number, count_edges_below
from propensity.operators.columns import with_sql_columns, aggregate_by
from propensity.operators.lookups import Lookup, join_lookups
from propensity.operators.ordering import ValueCounts
from propensity.operators.separation import count_score_values, filter_valid_scores
from propensity.runtime import materialize_and_release

TOP_DECILE = 9

_EDGE_POSITIONS = {
    f"edge_{k}": f"({k} * (total_rows - 1) DIV 10)" for k in range(1, 10)
}
_CONTAINS_EDGE = " OR ".join(
    f"cum_rows - row_count <= {position} AND {position} < cum_rows"
    for position in _EDGE_POSITIONS.values()
)


def _finite_scores(df: DataFrame, groups: Sequence[str], score: str) -> DataFrame:
    values = df.selectExpr(
        *map(quoted, groups), f"{as_number(df.schema[score])} AS value"
    )
    return values.where("value IS NOT NULL")


def decile_edges(
    df: DataFrame, groups: Sequence[str] = (), score: str = "score"
) -> Lookup:
    """Compute the exact ``edge_1`` to ``edge_9`` of each group's finite scores."""
    values = _finite_scores(df, groups, score)
    edge_exprs = {
        name: f"min(IF(cum_rows > {pos}, value, NULL))"
        for name, pos in _EDGE_POSITIONS.items()
    }

    def compute_edges() -> DataFrame:
        return aggregate_by(
            ValueCounts.of(values, groups).running(detail=_CONTAINS_EDGE),
            groups,
            **edge_exprs,
        )

    return Lookup.measured(
        materialize_and_release(df.sparkSession, compute_edges), groups
    )


def estimate_decile_edges(
    df: DataFrame,
    groups: Sequence[str] = (),
    score: str = "score",
    rank_error: float = 0.002,
) -> Lookup:
    """Estimate decile edges within ``rank_error`` of their true ranks, using one sketch per group."""
    quantiles = ", ".join(double(k / 10) for k in range(1, 10))
    percentile_expr = (
        f"percentile_approx(value, array({quantiles}), {round(2 / rank_error)})"
    )
    percentiles = aggregate_by(
        _finite_scores(df, groups, score), groups, edges=percentile_expr
    )
    edges = with_sql_columns(
        percentiles, {name: f"edges[{i}]" for i, name in enumerate(_EDGE_POSITIONS)}
    )
    return Lookup.of(edges.drop("edges"), groups)


def with_deciles(df: DataFrame, edges: Lookup, score: str = "score") -> DataFrame:
    """Add each row's ``decile``: null if its score is not finite or its group has no edges."""
    joined = with_sql_columns(
        join_lookups(df, edges), {"decile": as_number(df.schema[score])}
    )
    decile_expr = (
        f"IF(edge_1 IS NULL, NULL, {count_edges_below('decile', _EDGE_POSITIONS)})"
    )
    return with_sql_columns(joined, {"decile": decile_expr}).drop(*_EDGE_POSITIONS)


def gains_table(
    scored: DataFrame,
    groups: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Return the score range, ``total`` rows and ``goods`` (positives) per group and non-empty decile."""
    return materialize_and_release(
        scored.sparkSession,
        lambda: _gains_from_counts(count_score_values(scored, groups, score, label)),
    )


def _gains_from_counts(value_counts: ValueCounts) -> DataFrame:
    running_totals = value_counts.running(detail=_CONTAINS_EDGE)
    groups = value_counts.groups
    # A score exceeds the edge at position p if and only if more than p rows have a lower score.
    decile_expr = count_edges_below("(cum_rows - row_count)", _EDGE_POSITIONS.values())
    partial_gains = running_totals.selectExpr(
        *map(quoted, groups),
        f"{decile_expr} AS decile",
        "first_value AS min_score",
        "value AS max_score",
        "row_count AS total",
        "positives AS goods",
    )
    return combine_gains(partial_gains, groups)


def gains_at_edges(
    scored: DataFrame, edges: Lookup, score: str = "score", label: str = "label"
) -> DataFrame:
    """Build a gains table with exact counts between the given edges, dropping groups without edges."""
    groups = list(edges.on)
    binned = with_deciles(
        filter_valid_scores(scored, groups, score, label), edges, "value"
    )
    row_exprs = {
        "min_score": "value",
        "max_score": "value",
        "total": "1",
        "goods": "int(is_positive)",
    }
    return combine_gains(with_sql_columns(binned, row_exprs), groups).where(
        "decile IS NOT NULL"
    )


def combine_gains(partial_gains: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Merge partial gains tables computed from disjoint rows with the same decile edges."""
    return aggregate_by(
        partial_gains,
        [*groups, "decile"],
        min_score="min(min_score)",
        max_score="max(max_score)",
        total="sum(total)",
        goods="sum(goods)",
    )


def cumulative_gains(gains: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the cumulative gains from mailing each decile and all deciles above it.

    ``lift`` is the response rate of those rows divided by the rate of the whole group.
    """
    group_window = Window.partitionBy(*map(quoted, groups))
    cumulative_window = group_window.orderBy(desc("decile"))
    mailed = F.sum("total").over(cumulative_window)
    responders = F.sum("goods").over(cumulative_window)
    mailed_share = mailed / F.sum("total").over(group_window)
    responder_share = try_divide(responders, F.sum("goods").over(group_window))
    return gains.select(
        *map(quoted, groups),
        "decile",
        mailed.alias("mailed"),
        responders.alias("responders"),
        mailed_share.alias("mailed_share"),
        responder_share.alias("responder_share"),
        (responder_share / mailed_share).alias("lift"),
    )


_TOP_DECILE_COUNTS = {
    "top_rows": f"sum(IF(decile = {TOP_DECILE}, total, 0))",
    "top_positives": f"sum(IF(decile = {TOP_DECILE}, goods, 0))",
    "all_rows": "sum(total)",
    "all_positives": "sum(goods)",
}


def _top_decile_ks_expr(denominator: str) -> str:
    negative_share = f"try_divide(top_rows - top_positives, {denominator})"
    return f"IF(top_rows > 0, 100 * (try_divide(top_positives, all_positives) - {negative_share}), NULL)"


def top_decile_ks(gains: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the top-decile KS for each group of a gains table.

    ``top_decile_ks`` is the conventional metric, which divides the decile's negatives by all rows.
    ``top_decile_ks_corrected`` divides them by all negatives, so it is a point on the KS curve.
    """
    ks_exprs = {
        "top_decile_ks": _top_decile_ks_expr("all_rows"),
        "top_decile_ks_corrected": _top_decile_ks_expr("all_rows - all_positives"),
    }
    counts = aggregate_by(gains, groups, **_TOP_DECILE_COUNTS)
    return with_sql_columns(counts, ks_exprs).drop("all_rows", "all_positives")


def with_top_decile_ks(gains: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Add the group's ``top_decile_ks`` to every row of a gains table (at most ten per group)."""
    group_window = Window.partitionBy(*map(quoted, groups))
    count_cols = {
        name: expr(sql).over(group_window) for name, sql in _TOP_DECILE_COUNTS.items()
    }
    ks_exprs = {"top_decile_ks": _top_decile_ks_expr("all_rows")}
    return with_sql_columns(gains.withColumns(count_cols), ks_exprs).drop(*count_cols)
