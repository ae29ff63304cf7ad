"""Imputation and scaling of continuous features. Strings are parsed; non-numeric values count as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from propensity.features.stage import Stage
from propensity.functions.literals import double
from propensity.functions.values import as_number
from propensity.operators.columns import (
    with_sql_columns,
    build_column_exprs,
    melt_numeric,
    aggregate_by,
)
from propensity.operators.distributions import (
    compute_moments,
    compute_quantiles,
    count_feature_values,
)
from propensity.operators.ordering import ValueCounts
from propensity.runtime import run_concurrently


@dataclass(eq=False)
class FillModel(Model, Stage):
    """Imputes each feature's missing values with its fitted fill value, if it has one."""

    fills: dict[str, float | None]

    @classmethod
    def of_medians(
        cls, value_counts: ValueCounts, features: Sequence[str]
    ) -> FillModel:
        medians = dict(compute_quantiles(value_counts, {"median": 0.5}).collect())
        return cls({name: medians.get(name) for name in features})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_exprs = build_column_exprs(dataset, self.fills, as_number)
        imputed = {
            name: f"nvl({sql}, {double(self.fills[name])})"
            for name, sql in numeric_exprs.items()
        }
        return with_sql_columns(dataset, imputed)


@dataclass(eq=False)
class ScaleModel(Model, Stage):
    """Scales each feature to ``(x - centre) / unit``; features with no entry in ``units`` become null.

    A missing ``x`` is first imputed with the feature's entry in ``fills``, if it has one.
    """

    features: list[str]
    centres: dict[str, float]
    units: dict[str, float]
    fills: dict[str, float | None]

    @classmethod
    def of(cls, features: Sequence[str], scales: DataFrame) -> ScaleModel:
        """Build a model from a DataFrame with at most one (feature, centre, unit) row per feature."""
        records = scales.collect()
        centres = {name: centre for name, centre, _ in records}
        return cls(
            list(features),
            centres,
            {name: unit for name, _, unit in records if unit},
            {},
        )

    @classmethod
    def of_medians_and_moments(
        cls, value_counts: ValueCounts, features: Sequence[str]
    ) -> ScaleModel:
        """Build a model that imputes medians, then standardises using the pre-imputation moments."""
        scale_model, fill_model = run_concurrently(
            value_counts.table.sparkSession,
            [
                lambda: cls.of(
                    features,
                    compute_moments(value_counts).select("feature", "mean", "sd"),
                ),
                lambda: FillModel.of_medians(value_counts, features),
            ],
        )
        return cls(
            scale_model.features,
            scale_model.centres,
            scale_model.units,
            fill_model.fills,
        )

    def columns(self, numeric_exprs: Mapping[str, str]) -> dict[str, str]:
        """Return SQL expressions for the scaled features, given expressions for their finite values."""
        scaled = {}
        for name in self.features:
            fill, centre, unit = (
                double(stats.get(name))
                for stats in (self.fills, self.centres, self.units)
            )
            scaled[name] = f"(nvl({numeric_exprs[name]}, {fill}) - {centre}) / {unit}"
        return scaled

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_sql_columns(
            dataset, self.columns(build_column_exprs(dataset, self.features, as_number))
        )


@dataclass(eq=False)
class MedianImputer(Estimator, Stage):
    """Computes exact medians, averaging the two middle values when the count is even."""

    features: Sequence[str]

    def _fit(self, dataset: DataFrame) -> FillModel:
        return FillModel.of_medians(
            count_feature_values(dataset, self.features), self.features
        )


@dataclass(eq=False)
class Standardizer(Estimator, Stage):
    """Computes means and sample standard deviations, plus medians if ``fill_missing`` is set."""

    features: Sequence[str]
    fill_missing: bool = False

    def _fit(self, dataset: DataFrame) -> ScaleModel:
        if self.fill_missing:
            value_counts = count_feature_values(dataset, self.features)
            return ScaleModel.of_medians_and_moments(value_counts, self.features)
        scales = aggregate_by(
            melt_numeric(dataset, self.features),
            ["feature"],
            centre="avg(value)",
            unit="IF(min(value) < max(value), stddev_samp(value), NULL)",
        )
        return ScaleModel.of(self.features, scales)


@dataclass(eq=False)
class RangeScaler(Estimator, Stage):
    """Fits min-max scaling of each feature to [0, 1].

    ``truncate_bounds`` truncates both bounds to integers, so results may fall outside that range.
    """

    features: Sequence[str]
    truncate_bounds: bool = False

    def _fit(self, dataset: DataFrame) -> ScaleModel:
        bound_expr = "value - value % 1" if self.truncate_bounds else "value"
        scales = aggregate_by(
            melt_numeric(dataset, self.features),
            ["feature"],
            centre=f"min({bound_expr})",
            unit=f"max({bound_expr}) - min({bound_expr})",
        )
        return ScaleModel.of(self.features, scales)
