"""DuckDB reference queries for the binning jobs, with the four greedy split steps unrolled."""

from propensity.plans.tables import CONTINUOUS_FEATURES
from propensity.plans.tables_sql import CELLS, texts, wide


def _impurity_expr(positives: str, negatives: str) -> str:
    pos_weight = f"(({positives}) / all_goods / 2)"
    neg_weight = f"(({negatives}) / all_bads / 2)"
    terms = (
        f"CASE WHEN {w} > 0 THEN -{w} * log2({w} / ({pos_weight} + {neg_weight})) ELSE 0 END"
        for w in (pos_weight, neg_weight)
    )
    return "(" + " + ".join(terms) + ")"


def _step(previous_cte: str, cte_name: str) -> str:
    return f"""
{cte_name} AS MATERIALIZED (
    WITH parts AS (
        SELECT *, (SELECT count(*) FROM {previous_cte} c WHERE c.feature = v.feature AND cut < number) AS part
        FROM distinct_values v),
    sides AS (
        SELECT *, (number + lead(number) OVER so_far) / 2 AS cut,
               sum(goods) OVER so_far AS low_goods, sum(bads) OVER so_far AS low_bads,
               sum(goods) OVER whole AS part_goods, sum(bads) OVER whole AS part_bads
        FROM parts
        WINDOW whole AS (PARTITION BY feature, part), so_far AS (whole ORDER BY number)),
    gains AS (
        SELECT feature, cut,
               {_impurity_expr("part_goods", "part_bads")} - {_impurity_expr("low_goods", "low_bads")}
                   - {_impurity_expr("part_goods - low_goods", "part_bads - low_bads")} AS gain
        FROM sides
        WHERE cut IS NOT NULL AND part_goods + part_bads >= (all_goods + all_bads) // 5)
    SELECT feature, min(cut) AS cut
    FROM (SELECT *, max(gain) OVER (PARTITION BY feature) AS best FROM gains)
    WHERE best > 1e-12 AND gain >= best - 1e-12 GROUP BY feature
    UNION ALL SELECT * FROM {previous_cte})"""


def _binning_ctes(condition: str) -> str:
    return f"""{CELLS},
chosen AS MATERIALIZED (SELECT * FROM cells WHERE {condition}),
distinct_values AS MATERIALIZED (
    SELECT *, sum(goods) OVER (PARTITION BY feature) AS all_goods,
           sum(bads) OVER (PARTITION BY feature) AS all_bads
    FROM (SELECT feature, number, sum(label) AS goods, sum(1 - label) AS bads
          FROM chosen WHERE campaign = 'A' AND number IS NOT NULL GROUP BY ALL)
    QUALIFY all_goods > 0 AND all_bads > 0),
cuts_0 AS (SELECT '' AS feature, 0::DOUBLE AS cut WHERE false),
{",".join(_step(f"cuts_{i}", f"cuts_{i + 1}") for i in range(4))},
learned AS (
    SELECT feature, coalesce(list(cut ORDER BY cut) FILTER (cut IS NOT NULL), []) AS cuts
    FROM (SELECT DISTINCT feature FROM chosen) LEFT JOIN cuts_4 USING (feature) GROUP BY feature),
binned AS (
    SELECT *, CASE WHEN number IS NULL THEN 0
                   ELSE 1 + len([cut FOR cut IN cuts IF cut < number]) END::INT AS bin_no
    FROM chosen JOIN learned USING (feature))"""


_BOUNDS = "CASE WHEN bin_no > 1 THEN cuts[bin_no - 1] END AS lower_cut, cuts[bin_no] AS upper_cut"

ENTROPY_BINS = f"""
WITH {_binning_ctes("feature = 'utilization'")}
SELECT row_id, bin_no, {_BOUNDS}, least(bin_no, greatest(len(cuts), 1))::INT AS merged_bin_no
FROM binned WHERE campaign = 'B'
"""

ENTROPY_BINS_MANY = f"""
WITH {_binning_ctes(f"feature IN {texts(CONTINUOUS_FEATURES)}")}
SELECT row_id, {wide("bin_no", CONTINUOUS_FEATURES)} FROM binned WHERE campaign = 'B' GROUP BY row_id
"""

BINNED_RISK_ENCODE = f"""
WITH {_binning_ctes(f"feature IN {texts(CONTINUOUS_FEATURES)}")},
rated AS (
    SELECT *, coalesce(avg(label) FILTER (campaign = 'A') OVER (PARTITION BY feature, bin_no),
                       (SELECT avg(response_application) FROM campaign_a)) AS rate
    FROM binned)
SELECT row_id, {wide("rate", CONTINUOUS_FEATURES)} FROM rated WHERE campaign = 'B' GROUP BY row_id
"""

ENTROPY_BIN_RATES = f"""
WITH {_binning_ctes("feature IN (SELECT feature FROM feature_catalog WHERE data_type = 'continuous')")}
SELECT feature, bin_no, {_BOUNDS},
       count(*) FILTER (campaign = 'A') AS dev_rows, avg(label) FILTER (campaign = 'A') AS dev_rate,
       count(*) FILTER (campaign = 'B') AS val_rows, avg(label) FILTER (campaign = 'B') AS val_rate
FROM (SELECT *, unnest(range(len(cuts) + 2))::INT AS bin_no FROM learned)
LEFT JOIN (SELECT * EXCLUDE (cuts) FROM binned) USING (feature, bin_no)
GROUP BY ALL
"""
