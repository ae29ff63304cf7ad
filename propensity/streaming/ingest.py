"""Streaming ingestion of a campaign while it is being mailed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from propensity.functions.literals import quoted
from propensity.functions.values import is_missing
from propensity.operators.columns import (
    blanks_to_nulls,
    build_column_exprs,
    select_columns,
    aggregate_by,
)
from propensity.stores.versioned import TableStore
from propensity.streaming.queries import start, start_store_query, state_partitions

# The state holds one row per day, regardless of cluster or campaign size.
_DAILY_STATE_PARTITIONS = 4


@dataclass(frozen=True)
class CampaignIngest:
    """Appends cleaned rows to a table and maintains counts per mailing day to monitor the feed."""

    spark: SparkSession
    folder: str

    def start(
        self,
        stream_df: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        mailed_at: str,
        interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Start the row ingestion query and the daily counts query."""
        cleaned_df = blanks_to_nulls(select_columns(stream_df, [key, *features]))
        missing_flags_sql = ", ".join(
            build_column_exprs(stream_df, features, is_missing).values()
        )
        row_metrics_df = stream_df.selectExpr(
            f"to_date({quoted(mailed_at)}) AS mailed_on",
            f"{quoted(label)} = 1 AS is_positive",
            f"size(array_remove(array({missing_flags_sql}), false)) AS gaps",
        )
        daily_counts_df = aggregate_by(
            row_metrics_df,
            ["mailed_on"],
            row_count="count(*)",
            positives="count_if(is_positive)",
            missing_cells="sum(gaps)",
        )
        rows_writer = cleaned_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows/table"
        )
        rows_query = start(rows_writer, f"{self.folder}/rows/checkpoint", interval)
        with state_partitions(self.spark, _DAILY_STATE_PARTITIONS):
            counts_query = start_store_query(
                daily_counts_df.writeStream.outputMode("complete"),
                f"{self.folder}/daily",
                interval,
                lambda batch_df, _, batch: batch.replace("counts", batch_df),
            )
        return [rows_query, counts_query]

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/rows/table")

    def daily_counts(self) -> DataFrame:
        """Return ``row_count``, ``positives`` and ``missing_cells`` for each ``mailed_on`` date."""
        return TableStore(self.spark, f"{self.folder}/daily").read("counts")
