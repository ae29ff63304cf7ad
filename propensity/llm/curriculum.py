"""Data mixing with target source weights that vary over the course of training.

Training time runs from 0 to 1. A source's schedule is an array of at least two weights at evenly
spaced times, linearly interpolated. Its integral is the source's overall weight and determines how
many words it contributes. Each source's documents are read in a seeded order that repeats every epoch,
and each is scheduled at the time when the source's cumulative demand reaches the document's midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from propensity.functions.literals import quoted
from propensity.llm.frames import (
    ScratchTables,
    get_shuffle_partitions,
    unique_column_name,
)
from propensity.operators.ordering import with_row_number
from propensity.runtime import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SLICES_PER_PARTITION = 4


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign a ``schedule`` to each ``source`` round-robin, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_row_number(sources, [], [col("source").asc_nulls_last()], "number")
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = ((col("number") - 1) % len(schedules)).cast("int")
    return numbered.select(
        "source", get(schedule_array, schedule_index).alias("schedule")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    output: str = "mix",
) -> DataFrame:
    """Add a struct column with ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    Sizes are in words. A total of ``budget`` times the corpus size is allocated to sources by weight.
    Each source is capped at ``max_epochs`` times its own size, and the excess is redistributed.
    ``positions`` holds the training time of each occurrence of the document, and ``taken`` their total
    word count. Documents are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source. Sources without a schedule and null or blank texts are never
    sampled. Duplicate rows count as separate documents. The result depends on ``seed`` but not on
    partitioning. An existing ``output`` column is replaced, and all other columns pass through.

    Each source is split into slices by hash range and sorted only within slices, so no task processes
    an entire source. Nothing is broadcast, and only aggregates are collected to the driver.
    """
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("bigint")
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    slice_id = shiftright(
        row_hash,
        64 - (_SLICES_PER_PARTITION * get_shuffle_partitions(docs)).bit_length(),
    )
    key_col, doc_col, plan_col, midpoint_col = (
        unique_column_name(docs, f"mix_{name}")
        for name in ("key", "own", "plan", "middle")
    )
    keyed = docs.withColumns(
        {
            key_col: struct("source", slice_id.alias("slice")),
            doc_col: struct(row_hash.alias("draw"), "doc_id", size.alias("size")),
        }
    )
    size = col(doc_col)["size"]
    slice_sizes = keyed.groupBy(col(key_col).alias("key")).agg(
        F.sum(size).alias("size")
    )
    planned = keyed.join(
        _plan_slices(slice_sizes, schedules, budget, max_epochs).toDF(
            key_col, plan_col
        ),
        key_col,
    )

    plan = col(plan_col)
    window = (
        Window.partitionBy(key_col)
        .orderBy(doc_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_midpoint = planned.withColumn(
        midpoint_col, plan["earlier"] + F.sum(size).over(window) - size / 2
    )
    midpoints = array(
        *(col(midpoint_col) + epoch * plan["size"] for epoch in range(max_epochs))
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < plan["target"]) & (size > 0)
    )
    mix = struct(
        size.alias("size"),
        plan["size"].alias("source_size"),
        plan["target"].alias("target"),
        (size * F.size(sampled_midpoints)).alias("taken"),
        transform(
            sampled_midpoints, lambda midpoint: _inverse_demand(plan, midpoint)
        ).alias("positions"),
    )
    passthrough_cols = [
        quoted(name) for name in docs.columns if name.lower() != output.lower()
    ]
    return with_midpoint.select(*passthrough_cols, mix.alias(output))


def training_order(
    planned: DataFrame, mix_col: str = "mix", output: str = "position"
) -> DataFrame:
    """Return one row per document occurrence, globally sorted by position and then by ``doc_id``."""
    exploded = planned.withColumn(
        output, explode(col(quoted(mix_col))["positions"])
    ).drop(mix_col)
    return exploded.orderBy(quoted(output), "doc_id")


def _plan_slices(
    slice_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each slice's word offset within its source, along with that source's sampling plan."""
    with ScratchTables() as scratch:
        slices = scratch.store(slice_sizes).withColumn("source", struct("key.source"))
        sizes = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = sizes.join(_integrate_schedules(schedules), "source", "left").fillna(
            {"weight": 0.0}
        )
        sources = scratch.store(
            sources.withColumn("most", col("source_size") * float(max_epochs))
        )
        target = least(col("weight") * _solve_words_per_weight(sources, budget), "most")
        word_offset = F.sum("size").over(
            Window.partitionBy("source").orderBy("key.slice")
        ) - col("size")
        plan = struct(
            "earlier",
            col("source_size").alias("size"),
            target.alias("target"),
            "schedule",
            "areas",
        )
        offsets = slices.withColumn("earlier", word_offset)
        return materialize(
            offsets.join(sources, "source").select("key", plan.alias("plan"))
        )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate schedules, then add cumulative ``areas`` per knot (unit spacing) and the mean ``weight``."""
    is_valid = (
        "size(schedule) > 1 AND forall(schedule, w -> w >= 0 AND w < double('inf'))"
    )
    checked = schedules.groupBy("source").agg(
        expr(f"count(*) = 1 AND every(nvl({is_valid}, false)) AS sound")
    )
    if invalid_row := checked.where("NOT sound").first():
        raise ValueError(
            f"{invalid_row.source} needs one schedule of two or more finite weights, none negative"
        )
    areas_expr = """aggregate(sequence(1, size(schedule) - 1), array(0D), (sums, knot) ->
        array_append(sums, element_at(sums, -1) + (schedule[knot - 1] + schedule[knot]) / 2))"""
    return (
        schedules.selectExpr(
            "struct(source) AS source", "CAST(schedule AS array<double>) AS schedule"
        )
        .selectExpr("*", f"{areas_expr} AS areas")
        .selectExpr("*", "element_at(areas, -1) / (size(schedule) - 1) AS weight")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit weight, redistributing the excess from capped sources until convergence."""
    words_per_weight, num_uncapped = 0.0, None
    while True:
        weight, max_words = col("weight"), col("most")
        is_capped = weight * words_per_weight >= max_words
        totals = sources.agg(
            F.sum("source_size").alias("corpus"),
            F.sum(when(is_capped, max_words).otherwise(0)).alias("given"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
            count_if(~is_capped).alias("n_open"),
        ).first()
        if not totals.open_weight or totals.n_open == num_uncapped:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (budget * totals.corpus - totals.given) / totals.open_weight,
        )
        num_uncapped = totals.n_open


def _inverse_demand(plan: Column, word_offset: Column) -> Column:
    """Return the training time at which a source's cumulative demand reaches ``word_offset``."""
    schedule, areas = plan["schedule"], plan["areas"]
    num_segments = F.size(schedule) - 1
    area = word_offset / plan["target"] * element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda knot_area: knot_area < area)) - 1
    w0 = get(schedule, segment)
    w1 = get(schedule, segment + 1)
    remainder = area - get(areas, segment)
    # Solve w0 x + (w1 - w0) x^2 / 2 = remainder in a form that also holds for a flat segment (w0 = w1).
    sqrt_discriminant = sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * remainder, lit(0.0)))
    return (segment + 2 * remainder / (w0 + sqrt_discriminant)) / num_segments
