"""DuckDB SQL fragments and helpers shared by the ``_sql`` modules."""

from __future__ import annotations

from collections.abc import Iterable


def _unpivot_query(table: str, campaign: str) -> str:
    return f"""
    SELECT '{campaign}' AS campaign, row_key AS row_id, label, feature, level
    FROM (
        SELECT row_id AS row_key, response_application AS label,
               CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN NULL
                    WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR = '-0.0' THEN '0.0'
                    ELSE nullif(COLUMNS(*)::VARCHAR, '') END
        FROM {table}
    ) UNPIVOT INCLUDE NULLS (level FOR feature IN (COLUMNS(* EXCLUDE (row_key, label))))"""


# CTEs that unpivot both campaigns to string (level) and numeric values, plus subsets filtered by the catalog.
CELLS = rf"""
texts AS ({_unpivot_query("campaign_a", "A")} UNION ALL {_unpivot_query("campaign_b", "B")}),
cells AS (
    SELECT *,
           CASE WHEN regexp_full_match(level, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(level AS DOUBLE))
                THEN try_cast(level AS DOUBLE) END AS number
    FROM texts),
listed AS (SELECT * FROM cells WHERE feature IN (SELECT feature FROM feature_catalog)),
continuous AS (
    SELECT * FROM cells
    WHERE feature IN (SELECT feature FROM feature_catalog WHERE data_type = 'continuous')),
categorical AS (
    SELECT * FROM cells
    WHERE feature IN (SELECT feature FROM feature_catalog WHERE data_type = 'categorical'))"""

# CTE with the keys and labels of both campaigns.
OFFERS = """
offers AS (
    SELECT 'A' AS campaign, row_id, response_application AS label, route_id, prospect_id
    FROM campaign_a
    UNION ALL
    SELECT 'B', row_id, response_application, route_id, prospect_id FROM campaign_b)"""

# CTEs with the unpivoted features of both model samples, and each column's position and data type.
MODEL_CELLS = """
model_columns AS (
    SELECT column_name AS feature, column_type, row_number() OVER () AS place
    FROM (DESCRIBE model_dev)),
model_cells AS (
    SELECT * FROM (
        SELECT 'dev' AS sample_name, row_id, COLUMNS(* EXCLUDE (row_id, response_application))::DOUBLE
        FROM model_dev
        UNION ALL BY NAME
        SELECT 'val' AS sample_name, row_id, COLUMNS(* EXCLUDE (row_id, response_application))::DOUBLE
        FROM model_val
    ) UNPIVOT (number FOR feature IN (COLUMNS(* EXCLUDE (sample_name, row_id)))))"""


def texts(names: Iterable[str]) -> str:
    """Format ``names`` as a parenthesized list of SQL string literals."""
    return "(" + ", ".join(f"'{name}'" for name in names) + ")"


def wide(expr: str, features: Iterable[str], suffix: str = "") -> str:
    """Build aggregate expressions that pivot a long table to one column per feature."""
    return ", ".join(
        f"max({expr}) FILTER (feature = '{name}') AS {name}{suffix}"
        for name in features
    )


def ks_subquery(table: str, group_by: str) -> str:
    """Build a subquery for per-group ``row_count``, ``positives`` and ``ks`` from scores and labels."""
    return f"""(
    SELECT {group_by}, count(*) AS row_count, sum(label)::BIGINT AS positives,
           100 * max(goods_so_far / nullif(goods, 0) - bads_so_far / nullif(bads, 0)) AS ks
    FROM (
        SELECT {group_by}, label,
               sum(label) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS goods_so_far,
               sum(1 - label) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS bads_so_far,
               sum(label) OVER (PARTITION BY {group_by}) AS goods,
               sum(1 - label) OVER (PARTITION BY {group_by}) AS bads
        FROM {table} WHERE score IS NOT NULL)
    GROUP BY {group_by})"""


def decile_edges_subquery(table: str, group_by: str) -> str:
    """Build a subquery that lists the nine decile ``edges`` of ``score`` for each group."""
    edge_exprs = ", ".join(
        f"scores[1 + {k} * (len(scores) - 1) // 10]" for k in range(1, 10)
    )
    return f"""(
    SELECT {group_by}, [{edge_exprs}] AS edges
    FROM (SELECT {group_by}, list(score ORDER BY score) AS scores FROM {table} GROUP BY {group_by}))"""


DECILE = "(" + " + ".join(f"(edges[{k}] < score)::INT" for k in range(1, 10)) + ")"
