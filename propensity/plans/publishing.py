"""Jobs that publish and update tables for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from propensity.functions.literals import quoted
from propensity.operators.columns import melt, response_counts
from propensity.operators.lookups import broadcast_join
from propensity.operators.scores import pivot_scores
from propensity.plans.tables import KEY, LABEL, Tables
from propensity.runtime import create_local_df, resolve_output_folder
from propensity.sources.campaigns import CAMPAIGN
from propensity.sources.csv_files import read_csv, replacing, write_csv
from propensity.stores.risk import RiskTableStore
from propensity.stores.scores import ScoreStore


def prediction_matrix_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the later campaign's latest scores as CSV, with one row per key and one column per model.

    Each run overwrites the ``matrix`` folder. Returns the scores read back from CSV, in long format.
    """
    scores_df = Tables(spark, data_dir).scores.where(f"{CAMPAIGN} = 'B'")
    matrix_df = pivot_scores(scores_df, KEY, "model_id")
    folder = (
        f"{resolve_output_folder(spark, 'prediction_matrix_export', output_dir)}/matrix"
    )
    with replacing(spark, folder) as staging_dir:
        write_csv(matrix_df, staging_dir)

    model_columns = matrix_df.columns[1:]
    written_df = read_csv(spark, folder, matrix_df.schema)
    long_df = melt(
        written_df, {name: quoted(name) for name in model_columns}, "double", [KEY]
    )
    metadata_df = create_local_df(
        spark,
        [(name, int(name), column_no) for column_no, name in enumerate(model_columns)],
        "feature string, model_id long, column_no int",
    )
    joined_df = broadcast_join(long_df, metadata_df)
    return joined_df.selectExpr(KEY, "model_id", "column_no", "value AS score")


def risk_table_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaigns: Sequence[str] = ("campaign_a", "campaign_b"),
    batch_id: str | None = None,
) -> DataFrame:
    """Merge the given campaigns sequentially into the stored route risk table, and return it.

    Only unprocessed files are read, so retries are idempotent and new data is always included.
    Pass a ``batch_id`` to deduplicate by batch if the same rows may be redelivered in other files.
    """
    tables = Tables(spark, data_dir)
    risk_store = RiskTableStore(
        spark, resolve_output_folder(spark, "risk_table_merge", output_dir)
    )
    for name in campaigns:
        if batch := risk_store.store.new_delivery(
            tables.path(name), batch_id and f"{batch_id}/{name}"
        ):
            risk_store.merge(
                batch.ids, response_counts(batch.rows, ["route_id"], LABEL)
            )
    return risk_store.read().select(
        "route_id", "row_count", "positives", "rate", "merge_action"
    )


def score_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Upsert incoming scores into the table of current predictions, and return that table.

    Each file is applied once. With a ``batch_id``, the whole batch is applied once under that ID.
    """
    score_store = ScoreStore(
        spark, resolve_output_folder(spark, "score_store_upsert", output_dir)
    )
    if batch := score_store.store.new_delivery(
        Tables(spark, data_dir).path("candidate_scores"), batch_id
    ):
        score_store.upsert(batch.ids, batch.rows)
    return score_store.scores()
