"""Common interfaces that let grid search and cross-validation work with any model family."""

from __future__ import annotations

import dataclasses
import functools
import itertools
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral
from typing import Any, ClassVar, Self

from pyspark.ml import Model
from pyspark.sql import DataFrame

from propensity.functions.literals import quoted
from propensity.models.samples import HeldSample, Sample
from propensity.runtime import run_concurrently


class Scorer(Model):
    """A fitted model. ``transform`` adds ``score``, the probability of label 1."""

    @classmethod
    @abstractmethod
    def with_scores(cls, df: DataFrame, models: Mapping[str, Self]) -> DataFrame:
        """Add one score column per model of this type, named by its key in ``models``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_scores(dataset, {"score": self})


class Learner(ABC):
    """A model family with one set of hyperparameters, validated on construction."""

    FAMILY: ClassVar[str]
    # Hyperparameters included in result tables, mapped to their column types.
    REPORTED: ClassVar[Mapping[str, str]] = {}

    @classmethod
    @abstractmethod
    def fit_all(cls, learners: Sequence[Self], sample: HeldSample) -> list[Scorer]:
        """Fit several learners of this family, sharing computation where possible."""

    def fit(self, sample: Sample) -> Scorer:
        with sample.held() as cached_sample:
            return self.fit_all([self], cached_sample)[0]

    def _require(self, **conditions: bool) -> None:
        int_fields = {
            field.name for field in dataclasses.fields(self) if field.type == "int"
        }
        for name, is_valid in conditions.items():
            value = getattr(self, name)
            if not is_valid or (name in int_fields and not isinstance(value, Integral)):
                raise ValueError(
                    f"{type(self).__name__} cannot honour {name}={value!r}"
                )


def build_grid(family: type[Learner], **param_grid: Iterable[Any]) -> list[Learner]:
    """Build a learner for every combination in ``param_grid``, with later parameters varying fastest."""
    if unknown := sorted(
        set(param_grid) - {field.name for field in dataclasses.fields(family)}
    ):
        raise ValueError(f"{family.__name__} has no setting {', '.join(unknown)}")
    return [
        family(**dict(zip(param_grid, values)))
        for values in itertools.product(*param_grid.values())
    ]


def fit_models(learners: Sequence[Learner], sample: HeldSample) -> list[Scorer]:
    """Fit the learners, running model families concurrently, and return the models in input order."""
    by_family: dict[type[Learner], list[Learner]] = {}
    for learner in learners:
        by_family.setdefault(type(learner), []).append(learner)
    jobs = [
        functools.partial(family.fit_all, group, sample)
        for family, group in by_family.items()
    ]
    fitted = dict(
        zip(by_family, map(iter, run_concurrently(sample.rows.sparkSession, jobs)))
    )
    return [next(fitted[type(learner)]) for learner in learners]


def score_all(
    df: DataFrame, models: Mapping[int, Scorer], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols``, ``fit_no`` and ``score`` for each row and model, in a single scan."""
    for scorer_cls in dict.fromkeys(map(type, models.values())):
        models_by_col = {
            f"_score_{no}": model
            for no, model in models.items()
            if type(model) is scorer_cls
        }
        df = scorer_cls.with_scores(df, models_by_col)
    stack_args = ", ".join(f"{fit_no}, _score_{fit_no}" for fit_no in models)
    stack_sql = f"stack({len(models)}, {stack_args}) AS (fit_no, score)"
    return df.selectExpr(*map(quoted, passthrough_cols), stack_sql)
