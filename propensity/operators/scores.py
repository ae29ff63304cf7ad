"""Operators for delivered scores: joining labels, ranking and exporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, broadcast, desc, expr, row_number

from propensity.functions.literals import quoted
from propensity.operators.columns import with_sql_columns, select_columns, aggregate_by
from propensity.operators.lookups import Lookup
from propensity.operators.ordering import with_row_number
from propensity.runtime import BROADCAST_BYTES

# Prefiltering with a 1-in-N key sample leaves about N candidates for each requested top entity.
_KEYS_PER_SAMPLED_KEY = 64


def join_labels(scores: DataFrame, labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join each score to its ``label`` and add a ``status``: 'ok', 'no_label' or 'no_score'.

    ``labels`` has one row per key. Both tables grow, so the join strategy is left to adaptive
    query execution, which also splits skewed partitions. The join is cheapest if ``keys`` are
    ordered from low to high cardinality, such as campaign and then row id.
    """
    # Spark sorts fastest when the leading key has few ties. Placing that key right after the score
    # also keeps the high-cardinality columns adjacent, which improves shuffle compression.
    join_keys = list(reversed(keys))
    other_cols = scores.drop("score", *keys).columns
    joined = select_columns(scores, [*other_cols, "score", *join_keys]).join(
        labels, join_keys, "left"
    )
    status_expr = "CASE WHEN label IS NULL THEN 'no_label' WHEN score IS NULL THEN 'no_score' ELSE 'ok' END"
    return with_sql_columns(
        select_columns(joined, [*keys, *scores.columns, *labels.columns]),
        {"status": status_expr},
    )


def get_latest_scores(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's latest ``score`` by ``scored_at``; ties go to the highest score."""
    latest = aggregate_by(scores, keys, latest="max(struct(scored_at, score))")
    return latest.selectExpr(*map(quoted, keys), "latest.score", "latest.scored_at")


def rank_by_score(
    scores: DataFrame, groups: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Add a one-based ``score_rank`` per group, by descending ``score`` and ascending ``tiebreaker``."""
    return with_row_number(
        scores, groups, [desc("score"), asc(quoted(tiebreaker))], "score_rank"
    )


def get_top_entities(
    scores: DataFrame, groups: Sequence[str], entity: str, top_n: int
) -> DataFrame:
    """Return each group's ``top_n`` entities, such as people, ranked by their highest ``score``."""
    valid_scores = scores.where(f"{quoted(entity)} IS NOT NULL")
    max_scores = aggregate_by(valid_scores, [*groups, entity], score="max(score)")
    if top_n <= int(
        scores.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark applies the limit in every task before the shuffle.
        window = Window.partitionBy(*map(quoted, groups)).orderBy(
            desc("score"), quoted(entity)
        )
        ranked = max_scores.withColumn("score_rank", row_number().over(window))
    else:
        ranked = rank_by_score(max_scores, groups, entity)
    return with_sql_columns(
        ranked.where(f"score_rank <= {top_n}"), {"score_rank": "int(score_rank)"}
    )


def prefilter_top_entities(
    scores: DataFrame, groups: Sequence[str], entity: str, top_n: int, key: str
) -> DataFrame:
    """Drop rows that cannot affect the result of ``get_top_entities``.

    Ranks a sample of the ``key`` values and uses rank ``top_n`` as each group's cutoff. More rows can
    only raise the cutoff, so rows ranked below it are safe to drop. Groups with fewer than ``top_n``
    sampled entities keep all their rows. ``scores`` is read twice; if it is a join on ``key``, Spark
    pushes both the sample filter and the score cutoff below that join's shuffle.
    """
    sample_df = scores.where(
        f"pmod(xxhash64({quoted(key)}), {_KEYS_PER_SAMPLED_KEY}) = 0"
    )
    cutoff_rows = get_top_entities(sample_df, groups, entity, top_n).where(
        f"score_rank = {top_n}"
    )
    aliases = {f"_group_{i}": group for i, group in enumerate(groups)}
    cutoffs = Lookup.of(
        select_columns(cutoff_rows, [*groups, entity, "score"]).toDF(
            *aliases, "_entity", "_score"
        ),
        aliases,
    )
    if not 0 < cutoffs.size <= BROADCAST_BYTES.get(scores.sparkSession):
        return scores
    same_group = [f"{quoted(group)} = {alias}" for alias, group in aliases.items()]
    # The first predicate does not use the entity, so it can be pushed below the join that supplies it.
    for below_cutoff in (
        "score < _score",
        f"score <= _score AND {quoted(entity)} > _entity",
    ):
        scores = scores.join(
            broadcast(cutoffs.table),
            expr(" AND ".join([*same_group, below_cutoff])),
            "anti",
        )
    return scores


def pivot_scores(scores: DataFrame, key: str, model: str) -> DataFrame:
    """Pivot the latest scores to one row per ``key`` and one column per ``model``, sorted by model."""
    max_pivot_values = int(scores.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    models = sorted(
        row[0]
        for row in select_columns(scores, [model]).distinct().take(max_pivot_values + 1)
    )
    if len(models) > max_pivot_values:
        raise ValueError(
            f"More than spark.sql.pivotMaxValues={max_pivot_values} models need a column each"
        )
    if not models:
        return select_columns(scores, [key])
    latest_scores = get_latest_scores(scores, [key, model])
    return latest_scores.groupBy(quoted(key)).pivot(quoted(model), models).max("score")
