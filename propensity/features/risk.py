"""Risk (target) encoding: replace each category level with its response rate in the training data.

A level with ``n`` rows and ``s`` positives gets the m-estimate ``(s + m * prior) / (n + m)``, where
``prior`` is the overall rate and ``m`` the smoothing (Micci-Barreca, 2001). Missing values form their
own level. Risk tables can have as many rows as the input, so they are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from propensity.features.levels import replace_levels
from propensity.features.stage import Stage
from propensity.functions.literals import double, quoted
from propensity.functions.values import as_level
from propensity.operators.columns import (
    MELTED_LABEL,
    with_sql_columns,
    build_column_exprs,
    melt,
    response_counts,
    aggregate_by,
)
from propensity.operators.lookups import Lookup, join_lookups, row_size_expr
from propensity.operators.response import level_counts
from propensity.operators.wide_rows import transform_columns
from propensity.runtime import BROADCAST_BYTES, materialize

# Use the number of positives in the training data as the smoothing pseudo-count.
BY_POSITIVES = "positives"


@dataclass(eq=False)
class RiskModel(Model, Stage):
    """Replaces each feature with its level's response rate from ``table``.

    Without smoothing, unseen levels are encoded as null, or as the prior if ``fill_unseen`` is set.
    """

    table: DataFrame
    table_bytes: dict[str, int]
    prior: float
    smoothing: float
    fill_unseen: bool

    @property
    def features(self) -> list[str]:
        return list(self.table_bytes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rates = with_sql_columns(
            self.table, {"encoded": _rate(self.prior, self.smoothing)}
        )
        default_rate = self.prior if self.smoothing or self.fill_unseen else None
        encoded = replace_levels(dataset, rates, self.table_bytes)
        return with_sql_columns(
            encoded,
            {n: f"nvl({quoted(n)}, {double(default_rate)})" for n in self.features},
        )


@dataclass(eq=False)
class RiskEncoder(Estimator, Stage):
    """Fits the risk tables for all ``features`` in a single pass.

    ``smoothing`` is the pseudo-count given to the prior, or ``BY_POSITIVES``.
    """

    features: Sequence[str]
    label: str
    smoothing: float | str = 0.0
    fill_unseen: bool = False

    def _fit(self, dataset: DataFrame) -> RiskModel:
        _check_smoothing(self.smoothing)
        table = materialize(level_counts(dataset, self.features, self.label))
        totals = _aggregate_totals(table, ["feature"]).collect()
        table_bytes = dict.fromkeys(self.features, 0) | {
            row.feature: row.size for row in totals
        }
        prior, positives = (
            (totals[0].prior, totals[0].positives) if totals else (0.0, 0)
        )
        smoothing = positives if self.smoothing == BY_POSITIVES else self.smoothing
        return RiskModel(table, table_bytes, prior, smoothing, self.fill_unseen)


@dataclass(eq=False)
class CombinedRiskModel(Model, Stage):
    """Adds an ``output`` column with the response rate for each row's combination of levels."""

    table: DataFrame
    table_bytes: int
    features: list[str]
    output: str
    prior: float
    smoothing: float
    drop_inputs: bool

    def transform_scan(self, scan: DataFrame) -> DataFrame:
        """Apply ``transform`` to a wide DataFrame read directly from files, shuffling only ``features``."""
        if self.table_bytes <= BROADCAST_BYTES.get(scan.sparkSession):
            return self.transform(scan)
        return transform_columns(scan, self.features, self.transform)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        join_keys = _level_exprs(dataset, self.features)
        rates = self.table.selectExpr(
            *join_keys, f"{_rate(self.prior, self.smoothing)} AS _rate"
        )
        encoded = join_lookups(dataset, Lookup(rates, join_keys, self.table_bytes))
        if self.drop_inputs:
            encoded = encoded.drop(*self.features)
        default_rate = double(self.prior if self.smoothing else None)
        return with_sql_columns(
            encoded, {self.output: f"nvl(_rate, {default_rate})"}
        ).drop("_rate")


@dataclass(eq=False)
class CombinedRiskEncoder(Estimator, Stage):
    """Fits one rate per combination of levels, using a composite key rather than a concatenated string."""

    features: Sequence[str]
    label: str
    output: str
    smoothing: float | str = 0.0
    drop_inputs: bool = True

    def _fit(self, dataset: DataFrame) -> CombinedRiskModel:
        _check_smoothing(self.smoothing)
        levels = _level_exprs(dataset, self.features)
        table = materialize(
            response_counts(with_sql_columns(dataset, levels), levels, self.label)
        )
        total = _aggregate_totals(table, []).fillna(0).first()
        smoothing = (
            total.positives if self.smoothing == BY_POSITIVES else self.smoothing
        )
        return CombinedRiskModel(
            table=table,
            table_bytes=total.size,
            features=list(self.features),
            output=self.output,
            prior=total.prior,
            smoothing=smoothing,
            drop_inputs=self.drop_inputs,
        )


def encode_out_of_fold(
    df: DataFrame, features: Sequence[str], label: str, fold: str
) -> DataFrame:
    """Replace each feature with its level's out-of-fold rate, or null if no other fold has that level.

    Use this on the training data to avoid target leakage: a row's label never affects its own encoding.
    """
    passthrough_exprs = [
        f"{quoted(fold)} AS _fold",
        f"{quoted(label)} AS {MELTED_LABEL}",
    ]
    melted = melt(
        df, build_column_exprs(df, features, as_level), "string", passthrough_exprs
    )
    counts = response_counts(melted, ["feature", "value", "_fold"], MELTED_LABEL)
    level_window = "OVER (PARTITION BY feature, value)"
    rates = materialize(
        counts.selectExpr(
            "feature",
            "value AS level_value",
            f"_fold AS {quoted(fold)}",
            f"""try_divide(sum(positives) {level_window} - positives,
                           sum(row_count) {level_window} - row_count) AS encoded""",
        )
    )
    table_bytes = dict(
        aggregate_by(rates, ["feature"], size=f"sum({row_size_expr(rates)})").collect()
    )
    return replace_levels(
        df, rates, dict.fromkeys(features, 0) | table_bytes, also_on=[fold]
    )


def _level_exprs(df: DataFrame, features: Sequence[str]) -> dict[str, str]:
    return {
        f"_level_{i}": sql
        for i, sql in enumerate(build_column_exprs(df, features, as_level).values())
    }


def _aggregate_totals(table: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return aggregate_by(
        table,
        group_cols,
        size=f"sum({row_size_expr(table)})",
        prior="sum(positives) / sum(row_count)",
        positives="sum(positives)",
    )


def _rate(prior: float, smoothing: float) -> str:
    return (
        f"(positives + {double(smoothing * prior)}) / (row_count + {double(smoothing)})"
    )


def _check_smoothing(smoothing: float | str) -> None:
    if smoothing != BY_POSITIVES and (isinstance(smoothing, str) or not smoothing >= 0):
        raise ValueError(
            f"smoothing must be at least 0, or '{BY_POSITIVES}', not {smoothing!r}"
        )
