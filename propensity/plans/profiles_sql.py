"""DuckDB SQL reference queries for the profiling jobs."""

from propensity.plans.tables_sql import CELLS

INFER_COLUMN_KINDS = f"""
WITH {CELLS},
facts AS (
    SELECT campaign, feature, count(level) AS present, count(number) AS parsed,
           count(DISTINCT number) + (count(level) < count(*))::INT AS levels,
           bool_and(number = floor(number)) AS is_whole,
           sum(CASE WHEN number != floor(number) THEN number::VARCHAR::DECIMAL(30, 6) END) AS total
    FROM listed GROUP BY ALL)
SELECT campaign, feature,
       CASE WHEN present = 0 THEN 'Nulls' WHEN parsed < present THEN 'String'
            WHEN total != floor(total) THEN 'Integers' WHEN levels <= 2 THEN 'Binary'
            WHEN levels <= 4 THEN 'Categorical' WHEN levels > 70 THEN 'Integers'
            ELSE 'Numeric' END AS kind,
       CASE WHEN present > 0 AND parsed = present THEN levels END AS distinct_values,
       CASE WHEN present > 0 AND parsed = present THEN is_whole END AS is_integral
FROM facts
"""

MISSING_COLUMNS = f"""
WITH {CELLS}
SELECT campaign, feature, count(*) - count(level) AS missing_count, count(*) AS row_count
FROM cells GROUP BY ALL HAVING missing_count > 0
"""

DUPLICATE_COLUMNS = f"""
WITH {CELLS},
layout AS (
    SELECT 'A' AS campaign, column_name AS feature, column_type, row_number() OVER () AS place
    FROM (DESCRIBE campaign_a)
    UNION ALL
    SELECT 'B', column_name, column_type, row_number() OVER () FROM (DESCRIBE campaign_b)),
contents AS (SELECT campaign, feature, list(level ORDER BY row_id) AS content FROM cells GROUP BY ALL)
SELECT campaign, feature,
       arg_max(feature, place) OVER (PARTITION BY campaign, column_type, content) AS kept_feature
FROM contents JOIN layout USING (campaign, feature)
QUALIFY feature != kept_feature
"""

NUMERIC_SUMMARY = f"""
WITH {CELLS}
SELECT feature, count(number) AS value_count, fsum(number) AS value_sum, max(number) AS max_value,
       min(number) AS min_value, favg(number) AS mean, median(number) AS median,
       stddev_samp(number) AS sd, quantile_cont(number, 0.25) AS quantile_25,
       quantile_cont(number, 0.5) AS quantile_50, quantile_cont(number, 0.75) AS quantile_75,
       CASE WHEN min(number) < max(number) THEN skewness(number) END AS skew,
       CASE WHEN min(number) < max(number) THEN kurtosis(number) END AS kurtosis
FROM continuous GROUP BY feature
"""

CATEGORICAL_SUMMARY = f"""
WITH {CELLS},
levels AS (
    SELECT feature, level, count(*) AS copies FROM listed
    WHERE feature NOT IN (SELECT feature FROM feature_catalog WHERE data_type = 'continuous')
    GROUP BY ALL)
SELECT feature, sum(copies)::BIGINT AS row_count, count(*) AS level_count,
       first(level ORDER BY copies DESC, level NULLS FIRST) AS top_level, max(copies) AS top_count
FROM levels GROUP BY feature
"""

FEATURES_WITH_MIN_LEVELS = f"""
WITH {CELLS}
SELECT feature, count(*) AS level_count
FROM (SELECT DISTINCT feature, level FROM listed WHERE campaign = 'A')
GROUP BY feature HAVING level_count >= 9
"""

SPECIAL_VALUES = f"""
WITH {CELLS},
counts AS (
    SELECT feature, number, count(*) AS value_count,
           sum(count(*)) OVER (PARTITION BY feature) AS total,
           count(*) OVER (PARTITION BY feature) AS level_count
    FROM continuous WHERE campaign = 'A' AND number IS NOT NULL GROUP BY feature, number)
SELECT feature, number AS special_value, value_count, value_count / total AS share, level_count,
       value_count * level_count > 5 * total AS five_times_expected
FROM counts WHERE level_count > 1 AND 10 * value_count > total
"""
