"""DuckDB reference queries for the encoding jobs."""

from propensity.plans.encodings import (
    MANY_LEVEL_FEATURES,
    MATCHED_FEATURES,
    ONE_HOT_FEATURES,
    RISK_FEATURES,
)
from propensity.plans.tables_sql import CELLS, texts, wide

# Assign one-hot indices to the levels shared by all campaigns in the long-format `chosen` relation.
_SLOTS = """
slots AS (
    SELECT feature, level, (rank() OVER (PARTITION BY feature ORDER BY level NULLS LAST) - 1)::INT AS slot
    FROM (
        SELECT feature, level FROM chosen GROUP BY ALL
        HAVING count(DISTINCT campaign) = (SELECT count(DISTINCT campaign) FROM chosen)
        UNION SELECT feature, NULL FROM chosen))"""


def _level_join_condition(left: str, right: str) -> str:
    return f"{left}.feature = {right}.feature AND {left}.level IS NOT DISTINCT FROM {right}.level"


def _one_hot_query(keys: str, condition: str) -> str:
    return f"""
WITH {CELLS}, chosen AS (SELECT * FROM cells WHERE {condition}), {_SLOTS}
SELECT {keys}, chosen.feature, chosen.level AS level_value, slot,
       (SELECT count(*) FROM slots own WHERE own.feature = chosen.feature)::INT AS width
FROM chosen LEFT JOIN slots ON {_level_join_condition("chosen", "slots")}
"""


ONE_HOT_ENCODE = _one_hot_query(
    "row_id", f"campaign = 'A' AND feature IN {texts(ONE_HOT_FEATURES)}"
)

ONE_HOT_MATCHED = _one_hot_query(
    "campaign, row_id", f"feature IN {texts(MATCHED_FEATURES)}"
)

ROUTE_COUNT_LOOKUP = """
SELECT row_id, later.route_id, coalesce(n, 0) AS train_rows, coalesce(s, 0)::BIGINT AS train_positives
FROM campaign_b later
LEFT JOIN (
    SELECT route_id, count(*) AS n, sum(response_application) AS s FROM campaign_a GROUP BY route_id
) routes ON later.route_id IS NOT DISTINCT FROM routes.route_id
"""


def _risk_encode_query(rate_expr: str) -> str:
    return f"""
WITH {CELLS},
counted AS (
    SELECT *, count(*) FILTER (campaign = 'A') OVER (PARTITION BY feature, level) AS n,
           count(*) FILTER (campaign = 'A' AND label = 1) OVER (PARTITION BY feature, level) AS s,
           (SELECT count(*) FROM campaign_a) AS total,
           (SELECT sum(response_application) FROM campaign_a) AS goods
    FROM cells WHERE feature IN {texts(RISK_FEATURES)})
SELECT row_id, {wide(rate_expr, RISK_FEATURES, "_risk")} FROM counted WHERE campaign = 'B' GROUP BY row_id
"""


RISK_ENCODE = _risk_encode_query("s / nullif(n, 0)")

RISK_ENCODE_SMOOTHED = _risk_encode_query(
    "(s + goods * goods / total) / nullif(n + goods, 0)"
)

COMBINED_RISK_ENCODE = """
SELECT campaign, row_id,
       avg(response_application) FILTER (campaign = 'A') OVER (
           PARTITION BY route_id, nullif(offer_code, ''), nullif(creative_code, '')) AS combined_risk
FROM (SELECT 'A' AS campaign, * FROM campaign_a UNION ALL BY NAME SELECT 'B' AS campaign, * FROM campaign_b)
"""

OUT_OF_FOLD_RISK_ENCODE = f"""
WITH {CELLS},
folded AS (
    SELECT *, ((row_id % 5 + 5) % 5)::INT AS fold FROM cells
    WHERE campaign = 'A' AND feature IN {texts(MANY_LEVEL_FEATURES)}),
encoded AS (
    SELECT *, (SELECT avg(label) FROM folded other
               WHERE {_level_join_condition("own", "other")} AND other.fold != own.fold) AS rate
    FROM folded own)
SELECT row_id, fold, {wide("rate", MANY_LEVEL_FEATURES, "_risk")} FROM encoded GROUP BY row_id, fold
"""

ENCODE_BY_LEVEL_COUNT = f"""
WITH {CELLS}, chosen AS (SELECT * FROM categorical WHERE campaign = 'A'), {_SLOTS},
rates AS (SELECT feature, level, avg(label) AS rate FROM chosen GROUP BY ALL),
later AS (
    SELECT *, feature IN (SELECT feature FROM rates GROUP BY feature HAVING count(*) >= 10) AS is_risk
    FROM categorical WHERE campaign = 'B')
SELECT row_id, later.feature, CASE WHEN is_risk THEN 'risk' ELSE 'one_hot' END AS encoding,
       CASE WHEN NOT is_risk THEN slots.slot END AS slot,
       CASE WHEN is_risk THEN rate ELSE (slots.slot IS NOT NULL)::DOUBLE END AS encoded
FROM later
LEFT JOIN rates ON {_level_join_condition("later", "rates")}
LEFT JOIN slots ON {_level_join_condition("later", "slots")}
"""
