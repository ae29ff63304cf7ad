"""Categorical encoding that selects risk or one-hot encoding based on each feature's cardinality."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from propensity.features.one_hot import OneHotModel
from propensity.features.risk import RiskEncoder, RiskModel
from propensity.features.stage import Stage


@dataclass(eq=False)
class CategoricalModel(Model, Stage):
    """Replaces high-cardinality features with response rates and one-hot encodes the rest."""

    risk: RiskModel
    one_hot: OneHotModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.one_hot.transform(self.risk.transform(dataset))


@dataclass(eq=False)
class CategoricalEncoder(Estimator, Stage):
    """Risk-encodes features with at least ``min_risk_levels`` levels, counting missing as a level.

    The rest are one-hot encoded. A single pass over the data finds cardinalities and fits both encodings.
    """

    features: Sequence[str]
    label: str
    min_risk_levels: int = 10

    def _fit(self, dataset: DataFrame) -> CategoricalModel:
        risk_model = RiskEncoder(self.features, self.label).fit(dataset)
        cardinalities = dict(risk_model.table.groupBy("feature").count().collect())
        one_hot_features = [
            name
            for name in self.features
            if cardinalities.get(name, 0) < self.min_risk_levels
        ]
        risk_table_bytes = {
            name: size
            for name, size in risk_model.table_bytes.items()
            if name not in one_hot_features
        }
        one_hot_model = OneHotModel.of_levels(
            risk_model.table.where(col("feature").isin(one_hot_features)),
            one_hot_features,
        )
        return CategoricalModel(
            dataclasses.replace(risk_model, table_bytes=risk_table_bytes), one_hot_model
        )
