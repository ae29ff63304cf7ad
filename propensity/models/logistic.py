"""Class-balanced logistic regression with an L1 penalty, fitted by ``pyspark.ml``."""

from __future__ import annotations

import functools
import itertools
import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unwrap_udt

from propensity.features.stage import Stage
from propensity.functions.literals import double, quoted
from propensity.models.learners import Learner, Scorer
from propensity.models.samples import HeldSample
from propensity.models.vectors import slot_names, vector_widths, with_feature_vector
from propensity.operators.columns import with_sql_columns
from propensity.runtime import run_concurrently

_CELLS_PER_TASK = 2_500_000

_log = logging.getLogger(__name__)


@dataclass(eq=False)
class LinearScorer(Scorer, Stage):
    """Scorer that uses a native column expression and reads only the selected features.

    A vector feature has a list of coefficients, which are looked up only for a row's stored entries.
    """

    coefficients: dict[str, float | list[float]]
    intercept: float
    converged: bool = True

    @property
    def flat_coefficients(self) -> dict[str, float]:
        """Coefficients by name, with vector features flattened into slots such as ``channel[0]``."""
        flat = {}
        for name, coef in self.coefficients.items():
            flat.update(
                zip(slot_names(name, len(coef)), coef)
                if isinstance(coef, list)
                else {name: coef}
            )
        return flat

    @classmethod
    def with_scores(
        cls, df: DataFrame, models: Mapping[str, LinearScorer]
    ) -> DataFrame:
        coef_items = (
            item for model in models.values() for item in model.coefficients.items()
        )
        struct_cols = {
            name: f"_parts_of_{name}"
            for name, coef in coef_items
            if isinstance(coef, list)
        }
        unwrapped_df = df.withColumns(
            {col: unwrap_udt(quoted(name)) for name, col in struct_cols.items()}
        )
        score_exprs = {
            output_col: model._probability(struct_cols)
            for output_col, model in models.items()
        }
        return with_sql_columns(unwrapped_df, score_exprs).drop(*struct_cols.values())

    def _probability(self, struct_cols: Mapping[str, str]) -> str:
        terms = [
            (
                _dot(quoted(struct_cols[name]), coef)
                if name in struct_cols
                else f"{double(coef)} * {quoted(name)}"
            )
            for name, coef in self.coefficients.items()
            if coef
        ]
        return f"1 / (1 + exp(-{_balanced_sum([double(self.intercept), *terms])}))"


def _dot(vector: str, coefficients: list[float]) -> str:
    """Build SQL for the dot product with an unwrapped vector. Only sparse vectors have indices."""
    coef_sql = f"from_json('{json.dumps(coefficients)}', 'array<double>')[nvl({vector}.indices[i], i)]"
    return f"aggregate(transform({vector}.values, (x, i) -> x * {coef_sql}), 0D, (a, b) -> a + b)"


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, because chaining thousands of terms overflows Spark's stack."""
    if len(terms) == 1:
        return f"({terms[0]})"
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"


@dataclass(frozen=True)
class L1Logistic(Learner):
    """Minimises ``sum(|coefficient|) + c_value * sum(weight * logloss)`` on unscaled features.

    The intercept is not penalised. A smaller ``c_value`` gives a sparser model. Each iteration is one
    pass over the sample, and a larger ``tolerance`` stops the fit sooner. A fit that reaches
    ``max_iterations`` logs a warning and returns a model with ``converged=False``.
    """

    FAMILY = "l1"
    REPORTED = {"c_value": "double"}

    c_value: float
    tolerance: float = 1e-5
    max_iterations: int = 1000

    def __post_init__(self) -> None:
        self._require(
            c_value=self.c_value > 0,
            tolerance=self.tolerance > 0,
            max_iterations=self.max_iterations >= 1,
        )

    @classmethod
    def fit_all(
        cls, learners: Sequence[L1Logistic], sample: HeldSample
    ) -> list[Scorer]:
        counts = sample.counts
        widths = vector_widths(sample.rows, sample.features)

        def group_by_feature(values: Iterator[float]) -> dict[str, float | list[float]]:
            return {
                name: (
                    list(itertools.islice(values, widths[name]))
                    if name in widths
                    else next(values)
                )
                for name in sample.features
            }

        if not (counts.has_both_classes and sample.features):
            return [
                LinearScorer(group_by_feature(itertools.repeat(0.0)), 0.0)
                for _ in learners
            ]
        weights = counts.balanced_weights
        total_weight = 2 * counts.positives * weights.positive
        df = sample.in_tasks_of(_CELLS_PER_TASK).rows
        train_df = with_feature_vector(df, sample.features, "_features").select(
            F.col("_features").alias("features"),
            F.col(quoted(sample.label)).alias("label"),
            expr(weights.sql(sample.label)).alias("weight"),
        )

        def fit(learner: L1Logistic) -> LinearScorer:
            # Spark minimises the weighted mean loss, so divide the penalty by the total weight.
            estimator = LogisticRegression(
                family="binomial",
                weightCol="weight",
                regParam=1 / (learner.c_value * total_weight),
                elasticNetParam=1.0,
                standardization=False,
                tol=learner.tolerance,
                maxIter=learner.max_iterations,
            )
            with sample.room_for_copy:
                model = estimator.fit(train_df)
            coefficients = model.coefficients.toArray().tolist()
            # With balanced classes and all-zero coefficients, a nonzero intercept is rounding error.
            intercept = model.intercept if any(coefficients) else 0.0
            converged = model.summary.totalIterations < learner.max_iterations
            if not converged:
                _log.warning(
                    "%s has not converged; scale the features or allow more iterations",
                    learner,
                )
            return LinearScorer(
                group_by_feature(iter(coefficients)), intercept, converged
            )

        jobs = [functools.partial(fit, learner) for learner in learners]
        return run_concurrently(train_df.sparkSession, jobs)
