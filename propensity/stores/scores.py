"""The latest prediction per model and row, built from batches with late, duplicate or invalid records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from propensity.functions.values import as_number
from propensity.operators.columns import with_sql_columns
from propensity.operators.scores import get_latest_scores
from propensity.runtime import run_concurrently
from propensity.stores.versioned import TableStore

_KEYS = ("model_id", "campaign", "row_id")


class ScoreStore:
    """Stores the latest ``score`` per ``model_id``, ``campaign`` and ``row_id``.

    Ties are broken by the highest prediction, so the result does not depend on batch boundaries or
    order, and a late-arriving older score never replaces a newer one. Each upsert appends only its
    own rows. Scores are deduplicated on read and during periodic compaction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = TableStore(spark, folder)

    def upsert(self, batch_id: str | Sequence[str], batch_df: DataFrame) -> bool:
        """Upsert a batch of keys, ``prediction`` and ``scored_at``. Return False if it is a replay.

        Rows without a finite prediction are quarantined. Both tables are updated in one atomic commit.
        """
        if self.store.skips(batch_id):
            return False
        parsed_df = with_sql_columns(
            batch_df, {"score": as_number(batch_df.schema["prediction"])}
        )
        invalid_df = parsed_df.where("score IS NULL").drop("score")
        valid_df = _deduplicate_scores(parsed_df.where("score IS NOT NULL"))
        with self.store.batch(batch_id) as batch:
            writes = [
                lambda: batch.append("scores", valid_df, _deduplicate_scores),
                lambda: batch.append("quarantine", invalid_df),
            ]
            run_concurrently(self.store.spark, writes)
        return True

    def scores(self) -> DataFrame:
        return _deduplicate_scores(self.store.read("scores"))

    def quarantine(self) -> DataFrame:
        return self.store.read("quarantine")


def _deduplicate_scores(scores: DataFrame) -> DataFrame:
    return get_latest_scores(scores, _KEYS)
