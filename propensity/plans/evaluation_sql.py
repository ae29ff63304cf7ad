"""DuckDB reference queries for the evaluation jobs."""

from propensity.plans.tables_sql import (
    DECILE,
    OFFERS,
    decile_edges_subquery,
    ks_subquery,
)

_MODEL_GROUP_KEYS = "model_id, campaign"

SCORED = f"""{OFFERS},
finite AS (
    SELECT model_id, campaign, row_id, prediction AS score
    FROM candidate_scores WHERE isfinite(prediction)),
scored AS (SELECT * FROM finite JOIN offers USING (campaign, row_id))"""

SCORES_WITH_LABELS = f"""
WITH {OFFERS}
SELECT model_id, campaign, row_id, CASE WHEN isfinite(prediction) THEN prediction END AS score, label,
       CASE WHEN label IS NULL THEN 'no_label' WHEN score IS NULL THEN 'no_score' ELSE 'ok' END AS status
FROM candidate_scores LEFT JOIN offers USING (campaign, row_id)
"""

KS_STATISTIC = f"WITH {SCORED} SELECT * FROM {ks_subquery('scored', _MODEL_GROUP_KEYS)}"

KS_BY_ROUTE = f"""
WITH {SCORED},
champion AS (SELECT * FROM scored JOIN candidate_models USING (model_id) WHERE standing = 'champion')
SELECT * FROM {ks_subquery("champion", "model_id, route_id")}
"""

KS_CURVE = f"""
WITH {SCORED},
curve AS (
    SELECT DISTINCT model_id, campaign, score,
           (sum(label) OVER so_far)::BIGINT AS cum_positives,
           (sum(1 - label) OVER so_far)::BIGINT AS cum_negatives,
           sum(label) OVER whole AS goods, sum(1 - label) OVER whole AS bads
    FROM scored WINDOW whole AS (PARTITION BY {_MODEL_GROUP_KEYS}), so_far AS (whole ORDER BY score DESC))
SELECT model_id, campaign, score, cum_positives, cum_negatives,
       cum_positives / nullif(goods, 0) AS positive_share,
       cum_negatives / nullif(bads, 0) AS negative_share,
       goods > 0 AND bads > 0 AND 1 = row_number() OVER (
           PARTITION BY {_MODEL_GROUP_KEYS}
           ORDER BY cum_positives * bads - cum_negatives * goods DESC, score DESC) AS is_peak
FROM curve
"""

SCORE_DECILES = f"""
WITH {SCORED}
SELECT model_id, campaign, row_id, score, {DECILE} AS decile
FROM finite JOIN {decile_edges_subquery("finite", _MODEL_GROUP_KEYS)} USING ({_MODEL_GROUP_KEYS})
"""

GAINS_TABLE = f"""
WITH {SCORED}
SELECT model_id, campaign, {DECILE} AS decile, min(score) AS min_score, max(score) AS max_score,
       count(*) AS total, sum(label)::BIGINT AS goods
FROM scored JOIN {decile_edges_subquery("scored", _MODEL_GROUP_KEYS)} USING ({_MODEL_GROUP_KEYS})
GROUP BY ALL
"""

TOP_DECILE_KS = f"""
WITH tops AS (
    SELECT model_id, campaign, sum(total) AS n, sum(goods) AS p,
           max(total) FILTER (decile = 9) AS top_n, max(goods) FILTER (decile = 9) AS top_p
    FROM ({GAINS_TABLE}) GROUP BY ALL)
SELECT model_id, campaign, coalesce(top_n, 0) AS top_rows, coalesce(top_p, 0) AS top_positives,
       100 * (top_p / nullif(p, 0) - (top_n - top_p) / n) AS top_decile_ks,
       100 * (top_p / nullif(p, 0) - (top_n - top_p) / nullif(n - p, 0)) AS top_decile_ks_corrected
FROM tops
"""

MAILING_DEPTH = f"""
SELECT model_id, campaign, decile, (sum(total) OVER so_far)::BIGINT AS mailed,
       (sum(goods) OVER so_far)::BIGINT AS responders, mailed / sum(total) OVER whole AS mailed_share,
       responders / nullif(sum(goods) OVER whole, 0) AS responder_share,
       responder_share / mailed_share AS lift
FROM ({GAINS_TABLE})
WINDOW whole AS (PARTITION BY {_MODEL_GROUP_KEYS}), so_far AS (whole ORDER BY decile DESC)
"""

RANK_BY_SCORE = f"""
WITH {SCORED}
SELECT model_id, campaign,
       row_number() OVER (PARTITION BY {_MODEL_GROUP_KEYS} ORDER BY score DESC, row_id) AS score_rank,
       row_id, score
FROM finite
"""

TOP_PROSPECTS = f"""
WITH {SCORED},
people AS (
    SELECT model_id, prospect_id, max(score) AS score FROM scored
    WHERE prospect_id IS NOT NULL GROUP BY ALL)
SELECT model_id,
       (row_number() OVER (PARTITION BY model_id ORDER BY score DESC, prospect_id))::INT AS score_rank,
       prospect_id, score
FROM people QUALIFY score_rank <= 100
"""

_CANDIDATES = f"""
candidates AS (
    SELECT family, model_id, c_value, depth, trees,
           max(ks) FILTER (campaign = 'A') AS dev_ks, max(ks) FILTER (campaign = 'B') AS val_ks
    FROM candidate_models LEFT JOIN ({KS_STATISTIC}) USING (model_id) GROUP BY ALL)"""

_IS_BEST = """row_number() OVER (PARTITION BY family ORDER BY round(val_ks, 9) DESC,
    c_value NULLS LAST, depth NULLS LAST, trees NULLS LAST, model_id) = 1"""

BEST_MODEL = f"WITH {_CANDIDATES} SELECT * FROM candidates WHERE val_ks IS NOT NULL QUALIFY {_IS_BEST}"

BEST_MODEL_GUARDED = f"""
WITH {_CANDIDATES},
winners AS (
    SELECT *, count(*) OVER (PARTITION BY family) AS passed
    FROM candidates WHERE val_ks > 0 AND dev_ks / val_ks < 1.2 QUALIFY {_IS_BEST})
SELECT family, coalesce(passed, 0) AS passing_models, model_id, c_value, depth, trees, dev_ks, val_ks
FROM (SELECT DISTINCT family FROM candidate_models) LEFT JOIN winners USING (family)
"""
