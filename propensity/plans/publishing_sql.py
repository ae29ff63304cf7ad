"""DuckDB SQL reference queries for the publishing jobs."""

from propensity.plans.tables_sql import OFFERS

PREDICTION_MATRIX_EXPORT = """
WITH latest AS (
    SELECT row_id, model_id, first(prediction ORDER BY scored_at DESC, prediction DESC) AS score
    FROM candidate_scores WHERE campaign = 'B' AND isfinite(prediction) GROUP BY ALL),
matrix AS (
    SELECT row_id, unnest((SELECT list(DISTINCT model_id) FROM latest)) AS model_id
    FROM (SELECT DISTINCT row_id FROM latest))
SELECT row_id, model_id, (dense_rank() OVER (ORDER BY model_id) - 1)::INT AS column_no, score
FROM matrix LEFT JOIN latest USING (row_id, model_id)
"""

RISK_TABLE_MERGE = f"""
WITH {OFFERS}
SELECT route_id, count(*) AS row_count, sum(label)::BIGINT AS positives, avg(label) AS rate,
       CASE WHEN max(campaign) = 'A' THEN 'kept' WHEN min(campaign) = 'B' THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM offers GROUP BY route_id
"""

SCORE_STORE_UPSERT = """
SELECT model_id, campaign, row_id, prediction AS score, scored_at
FROM candidate_scores
WHERE isfinite(prediction)
QUALIFY row_number() OVER (
    PARTITION BY model_id, campaign, row_id ORDER BY scored_at DESC, prediction DESC) = 1
"""
