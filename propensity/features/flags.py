"""Binary indicators for missing and sentinel values, which imputation and scaling would otherwise hide."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from propensity.features.stage import Stage
from propensity.functions.literals import double
from propensity.functions.values import as_number, is_missing
from propensity.operators.columns import with_sql_columns, build_column_exprs
from propensity.operators.distributions import find_special_values, count_feature_values
from propensity.operators.ordering import ValueCounts
from propensity.operators.profiling import missing_counts


@dataclass(eq=False)
class MissingFlagModel(Model, Stage):
    """Adds a ``<feature>#Missing`` flag for each of ``features``, leaving the features unchanged."""

    features: list[str]

    @property
    def flags(self) -> dict[str, str]:
        """Mapping from flag column name to source feature."""
        return {f"{feature}#Missing": feature for feature in self.features}

    def columns(self, missing_exprs: Mapping[str, str]) -> dict[str, str]:
        """Build SQL expressions for the flags from each feature's missing-value predicate."""
        return {
            flag: f"int({missing_exprs[feature]})"
            for flag, feature in self.flags.items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_sql_columns(
            dataset,
            self.columns(build_column_exprs(dataset, self.features, is_missing)),
        )


@dataclass(eq=False)
class MissingFlagger(Estimator, Stage):
    """Learns which features have missing values; complete ones get no flag."""

    features: Sequence[str]

    def _fit(self, dataset: DataFrame) -> MissingFlagModel:
        incomplete_features = {
            row.feature for row in missing_counts(dataset, self.features).collect()
        }
        return MissingFlagModel(
            [name for name in self.features if name in incomplete_features]
        )


@dataclass(eq=False)
class SpecialValueFlagModel(Model, Stage):
    """Adds a ``<feature>_imp_<value>`` flag for each special value, leaving the features unchanged."""

    values: dict[str, list[float]]

    @classmethod
    def of_tally(
        cls, value_counts: ValueCounts, strict: bool = False
    ) -> SpecialValueFlagModel:
        values: dict[str, list[float]] = {}
        for row in sorted(find_special_values(value_counts).collect()):
            if row.five_times_expected or not strict:
                values.setdefault(row.feature, []).append(row.special_value)
        return cls(values)

    @property
    def flags(self) -> dict[str, tuple[str, float]]:
        """Mapping from flag column name to source feature and special value.

        Decimal points are replaced with 'p' because parts of ``pyspark.ml`` reject names with dots.
        """
        return {
            f"{feature}_imp_{repr(value).removesuffix('.0').replace('.', 'p')}": (
                feature,
                value,
            )
            for feature, values in self.values.items()
            for value in values
        }

    def columns(self, numeric_exprs: Mapping[str, str]) -> dict[str, str]:
        """Build SQL expressions for the flags, given SQL that parses each feature as a finite number."""
        return {
            flag: f"int({numeric_exprs[feature]} <=> {double(value)})"
            for flag, (feature, value) in self.flags.items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_sql_columns(
            dataset, self.columns(build_column_exprs(dataset, self.values, as_number))
        )


@dataclass(eq=False)
class SpecialValueFlagger(Estimator, Stage):
    """Detects numeric values that account for over 10% of a feature, such as the sentinel 999.

    With ``strict``, a value must also be five times as frequent as the average distinct value.
    """

    features: Sequence[str]
    strict: bool = False

    def _fit(self, dataset: DataFrame) -> SpecialValueFlagModel:
        return SpecialValueFlagModel.of_tally(
            count_feature_values(dataset, self.features), self.strict
        )
