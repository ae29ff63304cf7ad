"""DuckDB SQL reference queries for the loading jobs."""

from propensity.plans.tables import CONTINUOUS_FEATURES
from propensity.plans.tables_sql import CELLS, wide

LOAD_CAMPAIGNS = """
SELECT CASE WHEN COLUMNS(*)::VARCHAR = '' THEN NULL
            WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN NULL
            ELSE COLUMNS(*) END
FROM (
    SELECT 'A' AS campaign, * EXCLUDE (prospect_id, mailed_at, loaded_at, batch_tag) FROM campaign_a
    UNION ALL BY NAME
    SELECT 'B' AS campaign, * EXCLUDE (prospect_id, mailed_at, loaded_at, print_shop) FROM campaign_b)
"""

COERCE_CONTINUOUS = f"""
WITH {CELLS}
SELECT campaign, row_id, {wide("number", CONTINUOUS_FEATURES)} FROM continuous GROUP BY campaign, row_id
"""

CATALOG_VALIDATION = f"""
WITH {CELLS},
found AS (
    SELECT campaign, feature, count(*) FILTER (level IS NOT NULL AND number IS NULL) AS unparsed
    FROM cells GROUP BY ALL),
declared AS (
    SELECT unnest(['A', 'B']) AS campaign, feature, count(*) AS catalog_rows,
           bool_or(data_type = 'continuous') AS is_continuous
    FROM feature_catalog GROUP BY feature)
SELECT campaign, feature, coalesce(catalog_rows, 0) AS catalog_rows,
       unparsed IS NOT NULL AS in_table, coalesce(is_continuous, false) AS is_continuous,
       CASE WHEN is_continuous THEN unparsed END AS unparsed_count
FROM found FULL JOIN declared USING (campaign, feature)
"""
