"""DuckDB SQL reference queries for the split jobs."""

from propensity.plans.tables_sql import OFFERS, ks_subquery


def _draw(seed: int) -> str:
    return f"left(md5('{seed}:' || campaign || ':' || row_id), 8)"


HOLDOUT_SPLIT = f"""
WITH {OFFERS}
SELECT campaign, row_id, label,
       CASE WHEN row_number() OVER (ORDER BY {_draw(10)}, campaign, row_id)
                 <= floor(count(*) OVER () * 0.8::DOUBLE) THEN 'dev' ELSE 'val' END AS sample_name
FROM offers
"""

FOUR_WAY_SPLIT = f"""
WITH {OFFERS},
placed AS (
    SELECT *, row_number() OVER (ORDER BY {_draw(100)}, campaign, row_id) AS place,
           count(*) OVER () AS total,
           total - ceil(total * 0.2::DOUBLE) AS val1_end,
           val1_end - ceil(val1_end * 0.25::DOUBLE) AS profile_end,
           profile_end - ceil(profile_end * (0.2::DOUBLE / (0.4::DOUBLE + 0.2::DOUBLE))) AS dev_end
    FROM offers)
SELECT campaign, row_id, label,
       CASE WHEN place <= dev_end THEN 'dev' WHEN place <= profile_end THEN 'profile'
            WHEN place <= val1_end THEN 'val1' ELSE 'val2' END AS sample_name
FROM placed
"""

KFOLD_SPLIT = f"""
WITH {OFFERS}
SELECT campaign, row_id, label, (('0x' || {_draw(10)})::BIGINT % 5)::INT AS fold,
       CASE WHEN fold = 2 THEN 'val' ELSE 'dev' END AS sample_name
FROM offers
"""

SAMPLE_COMPLEMENT = f"""
WITH {OFFERS}
SELECT campaign, row_id, label
FROM offers ANTI JOIN (
    SELECT * FROM candidate_scores JOIN candidate_models USING (model_id) WHERE standing = 'challenger'
) USING (campaign, row_id)
"""

HOLDOUT_RISK_KS = f"""
WITH split AS (
    SELECT nullif(segment, '') AS segment, nullif(channel, '') AS channel,
           response_application AS label,
           CASE WHEN row_number() OVER (ORDER BY left(md5('10:' || row_id), 8), row_id)
                     <= floor(count(*) OVER () * 0.8::DOUBLE) THEN 'dev' ELSE 'val' END AS sample_name
    FROM campaign_a),
scored AS (
    SELECT *, sum(label) FILTER (sample_name = 'dev') OVER same_levels
                  / count(*) FILTER (sample_name = 'dev') OVER same_levels AS score
    FROM split WINDOW same_levels AS (PARTITION BY segment, channel))
SELECT sample_name, count(*) AS row_count, sum(label)::BIGINT AS positives,
       count(*) - count(score) AS unscored, max(ks) AS ks
FROM scored LEFT JOIN {ks_subquery("scored", "sample_name")} USING (sample_name)
GROUP BY sample_name
"""
