"""Streaming risk and gains tables that keep their state in the stored table itself."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from propensity.operators.columns import with_sql_columns, select_columns, aggregate_by
from propensity.operators.gains import combine_gains, with_deciles
from propensity.operators.lookups import Lookup
from propensity.operators.response import level_counts
from propensity.stores.risk import RiskTableStore
from propensity.stores.versioned import Batch, TableStore
from propensity.streaming.queries import start, start_store_query


@dataclass(frozen=True)
class LiveRiskTables:
    """Maintains running counts and response rates per feature and level over all labelled rows."""

    spark: SparkSession
    folder: str

    def start(
        self,
        stream_df: DataFrame,
        features: Sequence[str],
        label: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = RiskTableStore(batch_df.sparkSession, self.folder)
            store.merge(str(batch_id), level_counts(batch_df, features, label))

        # Spark cannot prune columns through foreachBatch, so select the required columns first.
        writer = select_columns(stream_df, [*features, label]).writeStream.foreachBatch(
            merge_batch
        )
        return start(writer, f"{self.folder}/checkpoint", interval)

    def read(self) -> DataFrame:
        return RiskTableStore(self.spark, self.folder).read().drop("merge_action")


@dataclass(frozen=True)
class GainsMonitor:
    """Tracks gains of incoming scores using fixed decile edges, so drift shows up as uneven totals."""

    spark: SparkSession
    folder: str

    def start(
        self,
        stream_df: DataFrame,
        labels_df: DataFrame,
        join_keys: Sequence[str],
        edges: Lookup,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the gains query, joining ``score`` from ``stream_df`` to ``label`` from ``labels_df``.

        Pass a ``bucketed_copy`` of the labels to avoid shuffling them in every micro-batch. Scores are
        pre-aggregated by ``join_keys`` and decile, so hot keys add little to the cost of the join.
        """
        group_cols = list(edges.on)
        agg_exprs = {
            "min_score": "min(score)",
            "max_score": "max(score)",
            "total": "count(*)",
        }

        def merge_batch(batch_df: DataFrame, store: TableStore, batch: Batch) -> None:
            binned_df = aggregate_by(
                with_deciles(batch_df, edges),
                [*join_keys, *group_cols, "decile"],
                **agg_exprs,
            )
            labelled_df = binned_df.join(labels_df, list(join_keys)).dropna(
                subset=["decile", "label"]
            )
            gains_df = combine_gains(
                with_sql_columns(labelled_df, {"goods": "IF(label = 1, total, 0)"}),
                group_cols,
            )
            if store.has_table("gains"):
                gains_df = combine_gains(
                    gains_df.unionByName(store.read("gains")), group_cols
                )
            batch.replace("gains", gains_df)

        return start_store_query(
            stream_df.writeStream, self.folder, interval, merge_batch
        )

    def read(self) -> DataFrame:
        return TableStore(self.spark, self.folder).read("gains")
