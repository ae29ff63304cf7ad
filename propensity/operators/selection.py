"""Model selection based on each candidate's KS on the dev and validation samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, row_number

from propensity.functions.literals import double, quoted
from propensity.operators.columns import aggregate_by

# A model is considered overfit once its dev KS reaches this multiple of its validation KS.
OVERFIT_RATIO = 1.2

# KS values equal to this many decimals differ only by rounding error and are treated as ties.
_KS_DECIMALS = 9

_PASSES_OVERFIT_CHECK = (
    f"val_ks > 0 AND try_divide(dev_ks, val_ks) < {double(OVERFIT_RATIO)}"
)


def select_best_candidates(
    candidates: DataFrame, family: str, complexity_cols: Sequence[str]
) -> DataFrame:
    """Return the candidate with the highest ``val_ks`` in each model family.

    Ties are broken by ``complexity_cols`` in order, ascending with nulls last.
    """
    window = Window.partitionBy(quoted(family)).orderBy(
        F.round("val_ks", _KS_DECIMALS).desc(),
        *(asc_nulls_last(quoted(name)) for name in complexity_cols),
    )
    ranked = candidates.where("val_ks IS NOT NULL").withColumn(
        "_place", row_number().over(window)
    )
    return ranked.where("_place = 1").drop("_place")


def select_best_non_overfit_candidates(
    candidates: DataFrame, family: str, complexity_cols: Sequence[str]
) -> DataFrame:
    """Return each family's best non-overfit model and the count of such models, ``passing_models``.

    A family in which every model overfits keeps its row, with nulls in the candidate columns.
    """
    passing_counts = aggregate_by(
        candidates, [family], passing_models=f"count_if({_PASSES_OVERFIT_CHECK})"
    )
    best_candidates = select_best_candidates(
        candidates.where(_PASSES_OVERFIT_CHECK), family, complexity_cols
    )
    return passing_counts.join(best_candidates, family, "left")
