"""DuckDB SQL reference queries for the final results of the streaming jobs."""

from propensity.plans.evaluation_sql import SCORED
from propensity.plans.preparation_sql import FITTED
from propensity.plans.streams import (
    ENCODED_FEATURES,
    LIVE_RISK_FEATURES,
    SCALED_FEATURES,
)
from propensity.plans.tables_sql import (
    CELLS,
    DECILE,
    decile_edges_subquery,
    texts,
    wide,
)

STREAM_CAMPAIGN_INGEST = f"""
WITH {CELLS},
gaps AS (SELECT row_id, count(*) - count(level) AS cells FROM listed WHERE campaign = 'B' GROUP BY ALL)
SELECT mailed_at::DATE AS mailed_on, count(*) AS row_count,
       sum(response_application)::BIGINT AS positives, sum(cells)::BIGINT AS missing_cells
FROM campaign_b JOIN gaps USING (row_id) GROUP BY ALL
"""

STREAM_RISK_TABLE = f"""
WITH {CELLS}
SELECT feature, level AS level_value, count(*) AS row_count, sum(label)::BIGINT AS positives,
       avg(label) AS rate
FROM cells WHERE campaign = 'A' AND feature IN {texts(LIVE_RISK_FEATURES)} GROUP BY ALL
"""

STREAM_PREPARE_ROWS = f"""
WITH {FITTED}
SELECT row_id, {wide("rate", ENCODED_FEATURES, "_risk")},
       {wide("filled_and_scaled", SCALED_FEATURES, "_scaled")},
       {wide("(number IS NULL)::INT", ["income"], "_missing")}
FROM fitted WHERE campaign = 'B' GROUP BY row_id
"""

STREAM_GAINS_MONITOR = f"""
WITH {SCORED}, earlier AS (SELECT * FROM finite WHERE campaign = 'A')
SELECT model_id, {DECILE} AS decile, count(*) AS total, sum(label)::BIGINT AS goods,
       min(score) AS min_score, max(score) AS max_score
FROM scored JOIN {decile_edges_subquery("earlier", "model_id")} USING (model_id)
WHERE campaign = 'B' GROUP BY ALL
"""
