"""Streaming jobs that incrementally process files added since their last run.

Each job reads the ``inbox`` folder, defaulting to the source table's files. When rerun with the
same ``output_dir``, it reuses its fitted state and resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.features.flags import MissingFlagModel, SpecialValueFlagModel
from propensity.features.preparation import PreparationModel
from propensity.features.risk import RiskEncoder
from propensity.features.scaling import Standardizer
from propensity.features.stage import is_saved
from propensity.models.logistic import LinearScorer
from propensity.operators.gains import decile_edges
from propensity.operators.lookups import Lookup
from propensity.plans.fits import STANDARD_L1
from propensity.plans.tables import KEY, LABEL, Tables
from propensity.runtime import run_concurrently, resolve_output_folder
from propensity.sources.campaigns import CAMPAIGN
from propensity.sources.parquet_files import bucketed_copy
from propensity.stores.versioned import TableStore
from propensity.streaming.ingest import CampaignIngest
from propensity.streaming.monitors import GainsMonitor, LiveRiskTables
from propensity.streaming.scoring import TransformSink

LIVE_RISK_FEATURES = ["route_id", "list_code", "occupation", "channel"]
ENCODED_FEATURES = ["route_id", "list_code", "channel"]
SCALED_FEATURES = ["age", "income", "balance", "utilization"]


def stream_campaign_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Append incoming campaign B rows to a cleaned table and return counts per mailing day."""
    tables = Tables(spark, data_dir)
    stream_df = tables.arrivals("campaign_b", inbox)
    ingest = CampaignIngest(
        spark, resolve_output_folder(spark, "stream_campaign_ingest", output_dir)
    )
    for query in ingest.start(
        stream_df, KEY, tables.catalog.listed(stream_df.columns), LABEL, "mailed_at"
    ):
        query.awaitTermination()
    return ingest.daily_counts()


def stream_risk_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally update four risk tables from incoming labelled campaign A rows."""
    stream_df = Tables(spark, data_dir).arrivals("campaign_a", inbox)
    risk_tables = LiveRiskTables(
        spark, resolve_output_folder(spark, "stream_risk_table", output_dir)
    )
    risk_tables.start(stream_df, LIVE_RISK_FEATURES, LABEL).awaitTermination()
    return risk_tables.read()


def stream_prepare_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Encode, impute and scale incoming campaign B rows with a model fitted on campaign A."""
    tables = Tables(spark, data_dir)
    sink = TransformSink(
        spark, resolve_output_folder(spark, "stream_prepare_rows", output_dir)
    )
    model_path = f"{sink.folder}/preparation"
    if not is_saved(spark, model_path):
        _fit_preparation(tables.earlier).save(model_path)
    rename_map = {
        **{name: f"{name}_risk" for name in ENCODED_FEATURES},
        **{name: f"{name}_scaled" for name in SCALED_FEATURES},
        "income#Missing": "income_missing",
    }
    stream_df = tables.arrivals("campaign_b", inbox).select(
        KEY, *ENCODED_FEATURES, *SCALED_FEATURES
    )
    sink.start(
        stream_df, PreparationModel.load(model_path), [KEY, *rename_map]
    ).awaitTermination()
    return sink.read().withColumnsRenamed(rename_map)


def _fit_preparation(df: DataFrame) -> PreparationModel:
    scaler, risk_encoder = run_concurrently(
        df.sparkSession,
        [
            lambda: Standardizer(SCALED_FEATURES, fill_missing=True).fit(df),
            lambda: RiskEncoder(ENCODED_FEATURES, LABEL).fit(df),
        ],
    )
    return PreparationModel(
        MissingFlagModel(["income"]), SpecialValueFlagModel({}), scaler, risk_encoder
    )


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Score incoming feature rows with an L1 model that is fitted and saved on the first run."""
    tables = Tables(spark, data_dir)
    sink = TransformSink(
        spark, resolve_output_folder(spark, "stream_model_scoring", output_dir)
    )
    model_path = f"{sink.folder}/model"
    if not is_saved(spark, model_path):
        STANDARD_L1.fit(tables.dev).save(model_path)
    stream_df = tables.arrivals("model_val", inbox)
    sink.start(
        stream_df, LinearScorer.load(model_path), [KEY, "score"]
    ).awaitTermination()
    return sink.read()


def stream_gains_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track each model's gains on campaign B, using fixed decile edges computed on campaign A."""
    tables = Tables(spark, data_dir)
    monitor = GainsMonitor(
        spark, resolve_output_folder(spark, "stream_gains_monitor", output_dir)
    )
    decile_store = TableStore(spark, f"{monitor.folder}/deciles")
    if not decile_store.has_table("edges"):
        with decile_store.batch() as batch:
            batch.replace(
                "edges",
                decile_edges(
                    tables.scores.where(f"{CAMPAIGN} = 'A'"), ["model_id"]
                ).table,
            )
    edges = Lookup.measured(decile_store.read("edges"), ["model_id"])

    stream_df = tables.arrivals("candidate_scores", inbox).where(f"{CAMPAIGN} = 'B'")
    scores_df = stream_df.selectExpr("model_id", KEY, "prediction AS score")
    labels_df = tables.later.selectExpr(KEY, f"{LABEL} AS label")
    bucketed_labels_df = bucketed_copy(labels_df, KEY, f"{monitor.folder}/labels")
    monitor.start(scores_df, bucketed_labels_df, [KEY], edges).awaitTermination()
    return monitor.read().select(
        "model_id", "decile", "total", "goods", "min_score", "max_score"
    )
