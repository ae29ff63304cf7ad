"""DuckDB SQL reference queries for the preparation jobs."""

from propensity.plans.profiles_sql import SPECIAL_VALUES
from propensity.plans.tables import CONTINUOUS_FEATURES
from propensity.plans.tables_sql import CELLS, MODEL_CELLS, wide

# Long-format values with per-feature statistics and per-level response rates from the earlier campaign.
FITTED = f"""{CELLS},
figures AS (
    SELECT feature, median(number) AS middle, avg(number) AS mean, min(number) AS lo,
           nullif(max(number) - min(number), 0) AS width, count(number) < count(*) AS has_gaps,
           CASE WHEN min(number) < max(number) THEN stddev_samp(number) END AS sd,
           avg(label) AS overall_rate
    FROM cells WHERE campaign = 'A' GROUP BY feature),
fitted AS (
    SELECT *, (coalesce(number, middle) - mean) / sd AS filled_and_scaled,
           avg(label) FILTER (campaign = 'A') OVER (PARTITION BY feature, level) AS rate
    FROM cells LEFT JOIN figures USING (feature))"""


def _transform_query(campaign: str, value_expr: str) -> str:
    return f"""
WITH {FITTED}
SELECT row_id, {wide(value_expr, CONTINUOUS_FEATURES)} FROM fitted WHERE campaign = '{campaign}' GROUP BY row_id
"""


MEDIAN_IMPUTE = _transform_query("B", "coalesce(number, middle)")

STANDARDIZE = _transform_query("B", "(number - mean) / sd")

IMPUTE_AND_STANDARDIZE = _transform_query("B", "filled_and_scaled")

MINMAX_SCALE = _transform_query("A", "(number - lo) / width")

MISSING_FLAGS = f"""
WITH {CELLS}
SELECT row_id, feature || '#Missing' AS flag_name, (level IS NULL)::INT AS is_set
FROM listed WHERE campaign = 'B'
QUALIFY bool_or(level IS NULL) OVER (PARTITION BY feature)
"""

SPECIAL_VALUE_FLAGS = f"""
WITH {CELLS}
SELECT row_id, feature, special_value, (number IS NOT DISTINCT FROM special_value)::INT AS is_set
FROM cells JOIN ({SPECIAL_VALUES}) USING (feature) WHERE campaign = 'B'
"""

PREPARE_MODEL_INPUT = f"""
WITH {FITTED},
later AS (
    SELECT *, feature IN (SELECT feature FROM continuous) AS is_continuous
    FROM fitted WHERE campaign = 'B')
SELECT row_id, feature, 'missing' AS derivation, (number IS NULL)::DOUBLE AS derived_value
FROM later WHERE is_continuous AND has_gaps
UNION ALL
SELECT row_id, feature, 'scaled', filled_and_scaled FROM later WHERE is_continuous AND sd IS NOT NULL
UNION ALL
SELECT row_id, feature, 'risk', coalesce(rate, overall_rate)
FROM later WHERE NOT is_continuous AND feature IN (SELECT feature FROM categorical)
"""

DROP_DUPLICATE_COLUMNS = f"""
WITH {MODEL_CELLS},
contents AS (
    SELECT feature, list(number ORDER BY row_id) AS content
    FROM model_cells WHERE sample_name = 'dev' GROUP BY feature),
kept AS (
    SELECT arg_max(feature, place) AS feature, (rank() OVER (ORDER BY max(place)) - 1)::INT AS feature_no
    FROM contents JOIN model_columns USING (feature) GROUP BY column_type, content)
SELECT sample_name, feature, feature_no, count(*) AS row_count,
       count(*) FILTER (number != 0) AS nonzero_count
FROM model_cells JOIN kept USING (feature) GROUP BY ALL
"""
