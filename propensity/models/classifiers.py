"""Adapter for using any probabilistic ``pyspark.ml`` classifier in grid search and cross-validation."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from propensity.functions.literals import quoted
from propensity.models.learners import Learner, Scorer
from propensity.models.samples import HeldSample
from propensity.models.vectors import with_feature_vector
from propensity.runtime import run_concurrently


class ClassifierScorer(Scorer):
    """Scorer that wraps a fitted ``pyspark.ml`` classifier, exposed as ``model``."""

    def __init__(
        self, model: ProbabilisticClassificationModel, features: Sequence[str]
    ):
        super().__init__()
        self.model = model
        self.features = features

    @classmethod
    def with_scores(
        cls, df: DataFrame, models: Mapping[str, ClassifierScorer]
    ) -> DataFrame:
        for output_col, scorer in models.items():
            df = scorer.model.transform(
                with_feature_vector(df, scorer.features, "_features")
            )
            df = df.withColumn(output_col, vector_to_array(col("_probability"))[1])
            df = df.drop("_features", "_probability", "_raw", "_class")
        return df


@dataclass(frozen=True)
class SparkClassifier(Learner):
    """Learner that fits copies of ``estimator`` on the sample, overriding its column params."""

    FAMILY = "classifier"

    estimator: ProbabilisticClassifier

    @classmethod
    def fit_all(
        cls, learners: Sequence[SparkClassifier], sample: HeldSample
    ) -> list[Scorer]:
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        train_df = with_feature_vector(
            sample.rows, sample.features, "_features"
        ).select(
            "_features",
            col(quoted(sample.label))
            .cast("double")
            .alias("_label", metadata=label_metadata),
        )

        def fit(estimator: ProbabilisticClassifier) -> Scorer:
            column_params = {
                estimator.featuresCol: "_features",
                estimator.labelCol: "_label",
                estimator.probabilityCol: "_probability",
                estimator.rawPredictionCol: "_raw",
                estimator.predictionCol: "_class",
            }
            with sample.room_for_copy:
                return ClassifierScorer(
                    estimator.fit(train_df, column_params), sample.features
                )

        jobs = [functools.partial(fit, learner.estimator) for learner in learners]
        return run_concurrently(train_df.sparkSession, jobs)
