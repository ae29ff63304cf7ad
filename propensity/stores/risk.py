"""A risk table updated incrementally per campaign, without rereading earlier campaigns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from propensity.operators.columns import with_sql_columns, aggregate_by
from propensity.operators.response import with_rate
from propensity.stores.versioned import TableStore

_TABLE = "risk_table"
_MERGE_AGGREGATES = {
    "row_count": "sum(row_count)",
    "positives": "sum(positives)",
    "first_merge": "min(first_merge)",
    "last_merge": "max(last_merge)",
}


class RiskTableStore:
    """Stores ``row_count`` and ``positives`` per level; all other columns form the level's grouping key.

    Each merge appends only its own counts. They are aggregated on read and during periodic compaction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = TableStore(spark, folder)

    def merge(self, batch_id: str | Sequence[str], counts: DataFrame) -> bool:
        """Merge a batch's counts. Return False without writing if the batch was already merged."""
        if self.store.skips(batch_id):
            return False
        version = str(self.store.version + 1)
        with self.store.batch(batch_id) as batch:
            batch.append(
                _TABLE,
                with_sql_columns(
                    counts, {"first_merge": version, "last_merge": version}
                ),
                _aggregate_counts,
            )
        return True

    def read(self) -> DataFrame:
        """Return the current counts and response ``rate`` for each level.

        ``merge_action`` shows how the latest merge affected the level: 'inserted', 'updated' or 'kept'.
        """
        action_expr = f"""CASE {self.store.version} WHEN first_merge THEN 'inserted'
                     WHEN last_merge THEN 'updated' ELSE 'kept' END"""
        merged_df = with_sql_columns(
            _aggregate_counts(self.store.read(_TABLE)), {"merge_action": action_expr}
        )
        return with_rate(merged_df.drop("first_merge", "last_merge"))


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return aggregate_by(
        counts,
        [name for name in counts.columns if name not in _MERGE_AGGREGATES],
        **_MERGE_AGGREGATES,
    )
