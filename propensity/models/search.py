"""Grid search: fit models on a dev sample, evaluate them on dev and val, and select the best."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from propensity.functions.literals import quoted
from propensity.models.learners import Learner, Scorer, fit_models, score_all
from propensity.models.samples import Sample
from propensity.operators.columns import select_columns, union_with_source, aggregate_by
from propensity.operators.selection import OVERFIT_RATIO
from propensity.operators.separation import ks_by_group
from propensity.runtime import create_local_df
from propensity.stores.versioned import TableStore

FITS_PER_SAVE = 25

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """The fitted model and metrics for one grid point. A KS is None if its sample lacks a class."""

    fit_no: int
    learner: Learner
    model: Scorer
    dev_ks: float | None
    val_ks: float | None

    @property
    def passes_guard(self) -> bool:
        """Whether the val KS is nonzero and the dev-to-val KS ratio is below ``OVERFIT_RATIO``."""
        if self.dev_ks is None or not self.val_ks:
            return False
        return self.dev_ks / self.val_ks < OVERFIT_RATIO


def fit_and_evaluate(
    learners: Sequence[Learner], dev: Sample, val: DataFrame
) -> list[FitResult]:
    """Fit each learner on ``dev`` and evaluate it on both samples. ``val`` is never used for training."""
    with dev.held() as cached_dev:
        models = dict(enumerate(fit_models(learners, cached_dev)))
        return _evaluate_models(
            learners, models, cached_dev, predictions(models, dev.with_rows(val))
        )


def predictions(models: Mapping[int, Scorer], sample: Sample) -> DataFrame:
    """Score every row with every model, returning the keys, label, ``fit_no`` and ``score``."""
    return score_all(sample.rows, models, [*sample.keys, sample.label])


def _evaluate_models(
    learners: Sequence[Learner],
    models: Mapping[int, Scorer],
    dev: Sample,
    val_scores: DataFrame,
) -> list[FitResult]:
    scored_df = union_with_source(
        {"dev": predictions(models, dev), "val": val_scores}, "_sample"
    )
    ks = ks_by_group(scored_df, ["fit_no", "_sample"], dev.label)
    return [
        FitResult(
            fit_no,
            learners[fit_no],
            model,
            ks.get((fit_no, "dev")),
            ks.get((fit_no, "val")),
        )
        for fit_no, model in models.items()
    ]


def select_best_fit(
    fits: Iterable[FitResult], guarded: bool = False
) -> FitResult | None:
    """Return the first fit with the highest val KS; if ``guarded``, skip those failing the overfit check."""
    eligible = [
        fit for fit in fits if (fit.passes_guard if guarded else fit.val_ks is not None)
    ]
    if not eligible:
        requirement = (
            f"a dev KS below {OVERFIT_RATIO} times its val KS"
            if guarded
            else "a val KS"
        )
        _log.warning("No model is chosen, because no fit has %s", requirement)
    return max(eligible, key=lambda fit: fit.val_ks, default=None)


def results_table(spark: SparkSession, fits: Sequence[FitResult]) -> DataFrame:
    """Return each fit's ``fit_no``, hyperparameters and KS values; other families' parameters are null."""
    param_types = {
        name: dtype for fit in fits for name, dtype in fit.learner.REPORTED.items()
    }
    converters = {"string": str, "double": float, "int": int}

    def get_param_values(learner: Learner) -> list[object]:
        params = {
            name: converters[dtype](getattr(learner, name))
            for name, dtype in learner.REPORTED.items()
        }
        return [params.get(name) for name in param_types]

    column_types = {
        "fit_no": "int",
        **param_types,
        "dev_ks": "double",
        "val_ks": "double",
    }
    records = [
        (fit.fit_no, *get_param_values(fit.learner), fit.dev_ks, fit.val_ks)
        for fit in fits
    ]
    return create_local_df(
        spark, records, ", ".join(map(" ".join, column_types.items()))
    )


def _fingerprint(dev: Sample, val: DataFrame) -> str:
    """Fingerprint the samples by column roles, row counts and row hash sums, independent of row order."""
    column_roles = [list(dev.keys), list(dev.features), dev.label]
    columns = [*dev.keys, *dev.features, dev.label]
    combined_df = union_with_source(
        {"dev": select_columns(dev.rows, columns), "val": select_columns(val, columns)},
        "_sample",
    )
    checksum_expr = (
        f"sum(CAST(xxhash64({', '.join(map(quoted, columns))}) AS DECIMAL(28)))"
    )
    totals = aggregate_by(
        combined_df, ["_sample"], size="count(*)", content=f"string({checksum_expr})"
    ).collect()
    return repr([column_roles, sorted(map(tuple, totals))])


class GridSearch:
    """A resumable grid search that saves its results and val predictions in batches.

    Each batch is committed atomically, so every fit is saved exactly once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fits_per_save: int = FITS_PER_SAVE
    ):
        self._store = TableStore(spark, folder)
        self._fits_per_save = fits_per_save

    def run(
        self,
        learners: Sequence[Learner],
        dev: Sample,
        val: DataFrame,
        max_saves: int | None = None,
    ) -> list[FitResult]:
        """Fit the learners that have no saved result yet and return the new results.

        ``max_saves`` limits the batches per run, so a long search can be split across several runs.
        Raises ``ValueError`` if the saved progress is for a different grid, data or column roles.
        """
        if len({type(learner) for learner in learners}) != 1:
            raise ValueError("A saved search needs learners of exactly one family")
        saved_results = (
            self._store.read("results").collect()
            if self._store.has_table("results")
            else []
        )
        if any(
            repr(dict(enumerate(learners)).get(row.fit_no)) != row.learner
            for row in saved_results
        ):
            raise ValueError(
                f"{self._store.folder} holds the progress of a different grid"
            )
        fingerprint = _fingerprint(dev, val)
        if any(row.samples != fingerprint for row in saved_results):
            raise ValueError(
                f"{self._store.folder} holds the progress of a search on different samples"
            )
        run_no = max((row.run_no for row in saved_results), default=0) + 1
        run_metadata = {"run_no": lit(run_no), "samples": lit(fingerprint)}
        batches = list(
            itertools.batched(
                range(len(saved_results), len(learners)), self._fits_per_save
            )
        )
        if not batches:
            return []
        with dev.held() as cached_dev:
            return [
                fit
                for fit_nos in batches[:max_saves]
                for fit in self._fit_and_save(
                    learners, fit_nos, cached_dev, val, run_metadata
                )
            ]

    def _fit_and_save(
        self,
        learners: Sequence[Learner],
        fit_nos: Sequence[int],
        dev: Sample,
        val: DataFrame,
        run_metadata: Mapping[str, Column],
    ) -> list[FitResult]:
        models = dict(
            zip(fit_nos, fit_models([learners[fit_no] for fit_no in fit_nos], dev))
        )
        learner_reprs = lit([repr(learners[fit_no]) for fit_no in fit_nos])
        metadata = {
            **run_metadata,
            "learner": learner_reprs[col("fit_no") - fit_nos[0]],
        }
        with self._store.batch(f"fits-from-{fit_nos[0]}") as batch:
            val_scores = batch.append(
                "val_predictions", predictions(models, dev.with_rows(val))
            )
            fits = _evaluate_models(learners, models, dev, val_scores)
            batch.append(
                "results",
                results_table(self._store.spark, fits)
                .withColumns(metadata)
                .coalesce(1),
            )
        return fits

    def results(self) -> DataFrame:
        """Return the hyperparameters, KS values and ``run_no`` of each saved fit."""
        return self._store.read("results").drop("learner", "samples")

    def val_predictions(self) -> DataFrame:
        return self._store.read("val_predictions")
