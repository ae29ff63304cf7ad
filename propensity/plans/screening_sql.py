"""DuckDB SQL reference queries for the screening jobs."""

from propensity.plans.tables_sql import CELLS, ks_subquery

LEVEL_RESPONSE_COUNTS = f"""
WITH {CELLS}
SELECT feature, level AS level_value, count(*) AS row_count, sum(label)::BIGINT AS positives,
       avg(label) AS rate
FROM categorical WHERE campaign = 'A' GROUP BY ALL
"""

BINNED_RESPONSE_RATE = f"""
WITH {CELLS},
placed AS (
    SELECT feature, label,
           min(number) OVER (PARTITION BY feature) AS lo, max(number) OVER (PARTITION BY feature) AS hi,
           CASE WHEN lo = hi THEN 1
                ELSE least(10, 1 + floor((10 * (number - lo)) / (hi - lo))) END::INT AS bin_no
    FROM continuous WHERE campaign = 'A' AND number IS NOT NULL)
SELECT feature, bin_no, lo + (bin_no - 1) * (hi - lo) / 10 AS left_edge, count(*) AS row_count,
       sum(label)::BIGINT AS positives, sum(label) / count(*) AS rate
FROM placed GROUP BY feature, bin_no, lo, hi
"""

RESPONSE_MONOTONICITY = f"""
WITH {CELLS},
ranks AS (
    SELECT feature, rank() OVER (PARTITION BY feature ORDER BY bin_no) AS place,
           rank() OVER (PARTITION BY feature ORDER BY rate)
               + (count(*) OVER (PARTITION BY feature, rate) - 1) / 2 AS rate_rank
    FROM ({BINNED_RESPONSE_RATE}))
SELECT feature, count(place)::INT AS bin_count,
       CASE WHEN min(rate_rank) < max(rate_rank) THEN abs(corr(place, rate_rank)) END AS monotonicity
FROM (SELECT DISTINCT feature FROM continuous) LEFT JOIN ranks USING (feature)
GROUP BY feature
"""

FEATURE_KS_SCREEN = f"""
WITH {CELLS},
rising AS (SELECT feature, label, number AS score FROM continuous WHERE campaign = 'A'),
falling AS (SELECT feature, label, -score AS score FROM rising)
SELECT feature, coalesce(high.row_count, 0) AS value_count, coalesce(high.positives, 0) AS positives,
       high.ks AS ks_high, low.ks AS ks_low
FROM (SELECT DISTINCT feature FROM continuous)
LEFT JOIN {ks_subquery("rising", "feature")} high USING (feature)
LEFT JOIN {ks_subquery("falling", "feature")} low USING (feature)
"""

PAIR_RISK_SCREEN = f"""
WITH {CELLS},
pairs AS (
    SELECT campaign, one.label, one.feature AS feature_1, two.feature AS feature_2,
           sum(one.label) FILTER (campaign = 'A') OVER same_levels
               / count(*) FILTER (campaign = 'A') OVER same_levels AS score,
           [one.level, two.level] AS levels
    FROM categorical one JOIN categorical two USING (campaign, row_id)
    WHERE one.feature < two.feature
    WINDOW same_levels AS (PARTITION BY one.feature, two.feature, one.level, two.level)),
coverage AS (
    SELECT feature_1, feature_2, count(DISTINCT levels) FILTER (campaign = 'A') AS combinations,
           count(*) - count(score) AS val_unscored
    FROM pairs GROUP BY ALL)
SELECT feature_1, feature_2, combinations, max(ks) FILTER (campaign = 'A') AS dev_ks, val_unscored,
       max(ks) FILTER (campaign = 'B') AS val_ks
FROM coverage LEFT JOIN {ks_subquery("pairs", "feature_1, feature_2, campaign")} USING (feature_1, feature_2)
GROUP BY ALL
"""
