"""Out-of-fold scoring for k-fold cross-validation."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from propensity.functions.draws import key_fold
from propensity.models.learners import Learner, fit_models
from propensity.models.samples import HeldSample, Sample
from propensity.models.search import predictions
from propensity.operators.columns import with_sql_columns, union_all
from propensity.operators.separation import ks_by_group
from propensity.runtime import run_concurrently, materialize


def out_of_fold_scores(
    learners: Sequence[Learner], sample: Sample, fold_key: str, n_folds: int = 5
) -> DataFrame:
    """Return the keys, label, ``fit_no``, out-of-fold ``score`` and ``fold`` for each row and learner.

    A row's fold is ``fold_key``, one of the sample's keys, modulo ``n_folds``. The model that scores it,
    including class weights and thresholds, is fitted only on the other folds.
    """
    if n_folds < 2:
        raise ValueError(f"Out-of-fold scoring needs at least 2 folds, not {n_folds}")
    fold_sql = key_fold(fold_key, n_folds)

    def score_fold(cached_sample: HeldSample, fold: int) -> DataFrame:
        train_sample = cached_sample.where(f"{fold_sql} != {fold}")
        holdout_sample = cached_sample.with_rows(
            cached_sample.rows.where(f"{fold_sql} = {fold}")
        )
        models = dict(enumerate(fit_models(learners, train_sample)))
        return with_sql_columns(
            predictions(models, holdout_sample), {"fold": str(fold)}
        )

    with sample.held() as cached_sample:
        jobs = [
            functools.partial(score_fold, cached_sample, fold)
            for fold in range(n_folds)
        ]
        return materialize(union_all(run_concurrently(sample.rows.sparkSession, jobs)))


def pooled_ks(scores_df: DataFrame, label: str) -> dict[int, float | None]:
    """Return the KS statistic for each ``fit_no``, with scores pooled across all folds."""
    return {
        fit_no: ks
        for (fit_no,), ks in ks_by_group(scores_df, ["fit_no"], label).items()
    }
