"""Streaming inference with fitted transformers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from propensity.operators.columns import select_columns
from propensity.stores.versioned import Batch, TableStore
from propensity.streaming.queries import start_store_query


@dataclass(frozen=True)
class TransformSink:
    """Appends the output of a preprocessor, a scorer or a pipeline of both to a table."""

    spark: SparkSession
    folder: str

    def start(
        self,
        stream_df: DataFrame,
        model: Transformer,
        columns: Sequence[str],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that applies ``model`` and appends the selected ``columns``.

        Each micro-batch is transformed as a static DataFrame, so that joins to large risk tables get
        the same skew handling as in a batch job.
        """

        def append_batch(batch_df: DataFrame, _: TableStore, batch: Batch) -> None:
            batch.append("rows", select_columns(model.transform(batch_df), columns))

        return start_store_query(
            stream_df.writeStream, self.folder, interval, append_batch
        )

    def read(self) -> DataFrame:
        return TableStore(self.spark, self.folder).read("rows")
