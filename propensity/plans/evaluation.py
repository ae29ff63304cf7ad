"""Jobs that evaluate, rank and select models using externally generated scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.operators import gains, scores, selection, separation
from propensity.operators.columns import aggregate_by
from propensity.plans.tables import CAMPAIGN_KEYS, KEY, Tables
from propensity.sources.campaigns import CAMPAIGN

MODEL_GROUP_KEYS = ["model_id", CAMPAIGN]

# Sorting by these columns breaks ties in favour of the simpler model.
TIE_BREAK_COLUMNS = ["c_value", "depth", "trees", "model_id"]


def scores_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labels to the delivered scores and flag rows that cannot be evaluated."""
    tables = Tables(spark, data_dir)
    labelled_df = scores.join_labels(tables.deliveries, tables.labels(), CAMPAIGN_KEYS)
    return labelled_df.select(*MODEL_GROUP_KEYS, KEY, "score", "label", "status")


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact KS per model and campaign."""
    return separation.ks_statistic(
        Tables(spark, data_dir).labelled_scores(), MODEL_GROUP_KEYS
    )


def approx_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate KS per model and campaign to within half a point, without sorting the scores."""
    return separation.estimate_ks(
        Tables(spark, data_dir).labelled_scores(), MODEL_GROUP_KEYS
    )


def ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KS curve per model and campaign, and flag the optimal score cutoff."""
    return separation.ks_curve(
        Tables(spark, data_dir).labelled_scores(), MODEL_GROUP_KEYS
    )


def ks_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion model's exact KS per route."""
    tables = Tables(spark, data_dir)
    champion_df = tables.of_standing(tables.scores, "champion")
    labelled_df = champion_df.join(tables.labels("route_id"), CAMPAIGN_KEYS)
    return separation.ks_statistic(labelled_df, ["model_id", "route_id"])


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each score its exact decile within its model and campaign."""
    scores_df = Tables(spark, data_dir).scores.drop("scored_at")
    return gains.with_deciles(
        scores_df, gains.decile_edges(scores_df, MODEL_GROUP_KEYS)
    )


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact decile gains table per model and campaign."""
    return gains.gains_table(
        Tables(spark, data_dir).labelled_scores(), MODEL_GROUP_KEYS
    )


def approx_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gains tables from approximate decile edges, with exact counts between the edges."""
    labelled_df = Tables(spark, data_dir).labelled_scores()
    return gains.gains_at_edges(
        labelled_df, gains.estimate_decile_edges(labelled_df, MODEL_GROUP_KEYS)
    )


def top_decile_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KS at the top-decile cutoff per model and campaign."""
    return gains.top_decile_ks(gains_table(spark, data_dir), MODEL_GROUP_KEYS)


def mailing_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: the responders each model captures by mailing its top N deciles."""
    return gains.cumulative_gains(gains_table(spark, data_dir), MODEL_GROUP_KEYS)


def rank_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rows by descending score within each model and campaign."""
    scores_df = Tables(spark, data_dir).scores.drop("scored_at")
    return scores.rank_by_score(scores_df, MODEL_GROUP_KEYS, KEY).select(
        *MODEL_GROUP_KEYS, "score_rank", KEY, "score"
    )


def top_prospects(spark: SparkSession, data_dir: str, top_n: int = 100) -> DataFrame:
    """Return each model's ``top_n`` highest-scoring prospects, deduplicated across both campaigns."""
    prospects_df = Tables(spark, data_dir).labelled_scores("prospect_id")
    candidates_df = scores.prefilter_top_entities(
        prospects_df, ["model_id"], "prospect_id", top_n, KEY
    )
    top_df = scores.get_top_entities(candidates_df, ["model_id"], "prospect_id", top_n)
    return top_df.select("model_id", "score_rank", "prospect_id", "score")


def _load_candidates(tables: Tables) -> DataFrame:
    """Load candidate models with ``dev_ks`` from the earlier campaign and ``val_ks`` from the later."""
    ks_df = aggregate_by(
        separation.ks_statistic(tables.labelled_scores(), MODEL_GROUP_KEYS),
        ["model_id"],
        dev_ks=f"max(IF({CAMPAIGN} = 'A', ks, NULL))",
        val_ks=f"max(IF({CAMPAIGN} = 'B', ks, NULL))",
    )
    joined_df = tables.models.join(ks_df, "model_id", "left")
    return joined_df.select(
        "family", "model_id", "c_value", "depth", "trees", "dev_ks", "val_ks"
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the highest validation KS per family, preferring the simplest on ties."""
    return selection.select_best_candidates(
        _load_candidates(Tables(spark, data_dir)), "family", TIE_BREAK_COLUMNS
    )


def best_model_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model per family, excluding models that overfit."""
    candidates_df = _load_candidates(Tables(spark, data_dir))
    return selection.select_best_non_overfit_candidates(
        candidates_df, "family", TIE_BREAK_COLUMNS
    )
