"""Standard preprocessing that converts raw campaign data to numeric model input with no missing values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from propensity.features.flags import MissingFlagModel, SpecialValueFlagModel
from propensity.features.risk import RiskEncoder, RiskModel
from propensity.features.scaling import ScaleModel
from propensity.features.stage import Stage
from propensity.functions.literals import quoted
from propensity.operators.columns import with_sql_columns, parse_numeric_columns
from propensity.operators.distributions import count_feature_values
from propensity.operators.ordering import ValueCounts
from propensity.runtime import run_concurrently


class DerivedFeature(NamedTuple):
    """The source feature and transformation that produce a model input column."""

    feature: str
    derivation: str


@dataclass(eq=False)
class PreparationModel(Model, Stage):
    """Adds flags, imputes and scales continuous features, and risk-encodes categorical ones.

    Continuous features that were constant or empty in training become null and are not in ``outputs``.
    """

    missing: MissingFlagModel
    special: SpecialValueFlagModel
    scale: ScaleModel
    risk: RiskModel

    @property
    def outputs(self) -> dict[str, DerivedFeature]:
        """Mapping from model input column to its lineage. These columns are never null."""
        scaled_features = [
            name for name in self.scale.features if name in self.scale.units
        ]
        return {
            **{
                flag: DerivedFeature(name, "missing")
                for flag, name in self.missing.flags.items()
            },
            **{
                flag: DerivedFeature(name, "special")
                for flag, (name, _) in self.special.flags.items()
            },
            **{name: DerivedFeature(name, "scaled") for name in scaled_features},
            **{name: DerivedFeature(name, "risk") for name in self.risk.features},
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        continuous = self.scale.features
        numeric_exprs = {name: quoted(name) for name in continuous}
        output_exprs = {
            **self.missing.columns(
                {name: f"{sql} IS NULL" for name, sql in numeric_exprs.items()}
            ),
            **self.special.columns(numeric_exprs),
            **self.scale.columns(numeric_exprs),
        }
        return with_sql_columns(
            parse_numeric_columns(self.risk.transform(dataset), continuous),
            output_exprs,
        )


@dataclass(eq=False)
class Preparation(Estimator, Stage):
    """Fits a ``PreparationModel``, scanning each feature of the training data only once.

    A feature in both lists is treated as continuous. Unseen levels get the overall response rate.
    """

    continuous: Sequence[str]
    categorical: Sequence[str]
    label: str
    flag_missing: bool = True
    flag_special_values: bool = False

    def _fit(self, dataset: DataFrame) -> PreparationModel:
        spark = dataset.sparkSession
        categorical = [name for name in self.categorical if name not in self.continuous]
        value_counts, risk_model, row_count = run_concurrently(
            spark,
            [
                lambda: count_feature_values(dataset, self.continuous),
                lambda: RiskEncoder(categorical, self.label, fill_unseen=True).fit(
                    dataset
                ),
                dataset.count,
            ],
        )
        missing_model, special_model, scale_model = run_concurrently(
            spark,
            [
                lambda: self._missing_flags(value_counts, row_count),
                lambda: self._special_flags(value_counts),
                lambda: ScaleModel.of_medians_and_moments(
                    value_counts, self.continuous
                ),
            ],
        )
        return PreparationModel(missing_model, special_model, scale_model, risk_model)

    def _missing_flags(
        self, value_counts: ValueCounts, row_count: int
    ) -> MissingFlagModel:
        if not self.flag_missing:
            return MissingFlagModel([])
        non_missing_counts = dict(
            value_counts.table.groupBy("feature").sum("row_count").collect()
        )
        return MissingFlagModel(
            [n for n in self.continuous if non_missing_counts.get(n, 0) < row_count]
        )

    def _special_flags(self, value_counts: ValueCounts) -> SpecialValueFlagModel:
        if not self.flag_special_values:
            return SpecialValueFlagModel({})
        return SpecialValueFlagModel.of_tally(value_counts)
