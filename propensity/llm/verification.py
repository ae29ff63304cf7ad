"""Exact comparison of shingle sets, in tiles of bounded size.

Each candidate group (``family``) has indexed sets and the probe sets that hit one of their posting lists.
A text is shuffled once per tile instead of once per pair, and shingles are compared by their exact text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from propensity.llm.arrays import concat_ranges
from propensity.llm.components import local_spanning_edges
from propensity.llm.frames import salted_lookup, get_shuffle_partitions
from propensity.llm.pigeonhole import Similarity
from propensity.llm.shingles import ShingleSets, exact_sets
from propensity.operators.columns import aggregate_by

# Approximate maximum number of sets and shingles on each side of a tile.
_TILE_SETS = 256
_TILE_SHINGLES = 1 << 18
# Maximum factor by which a side is split further to use tasks that would otherwise be idle.
_FINEST_SPLIT = 8

_NODE = "struct<doc_id: bigint, digest: binary>"


def verified_links(
    indexed: DataFrame,
    probes: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    every_pair: bool,
) -> DataFrame:
    """Return verified edges between each group's probe and indexed sets (``set_id``, ``size``, ``family``).

    ``sets`` has the ``node`` and ``text`` of each ``set_id``. An edge has the probe's ``set_id`` and
    ``node``, the indexed set's node as ``other``, and their Jaccard ``similarity``. Unless ``every_pair``
    is set, each tile returns only edges that span its connected components, with a null similarity.
    """
    members = indexed.withColumn("visits", lit(False)).unionByName(
        probes.withColumn("visits", lit(True))
    )
    side_filters = {"host_parts": "NOT visits", "visitor_parts": "visits"}
    partition_counts = aggregate_by(
        members,
        ["family"],
        **{
            name: _partition_count_sql(members, side)
            for name, side in side_filters.items()
        },
    )
    with_counts = salted_lookup(
        members, partition_counts, "family", spread_by="set_id"
    ).dropna(subset=list(side_filters))
    tiles_sql = """explode(IF(visits,
        transform(sequence(1, host_parts), part -> array(part, pmod(hash(set_id), visitor_parts) + 1)),
        transform(sequence(1, visitor_parts), part -> array(pmod(hash(set_id), host_parts) + 1, part))))"""
    with_texts = with_counts.join(sets.select("set_id", "node", "text"), "set_id")
    tiled = with_texts.selectExpr(
        "family", f"{tiles_sql} AS tile", "visits", "set_id", "node", "text"
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, similarity, every_pair)

    schema = f"set_id bigint, node {_NODE}, other {_NODE}, similarity double"
    return tiled.groupBy("family", "tile").applyInArrow(verify, schema)


def _partition_count_sql(members: DataFrame, side: str) -> str:
    """Build SQL for one side's partition count, to bound tile size and spread large groups over all tasks."""
    load_sql = f"sum(least(greatest(size / {_TILE_SHINGLES}, 1 / {_TILE_SETS}), 1)) FILTER (WHERE {side})"
    parallelism_sql = (
        f"least({_FINEST_SPLIT} * {load_sql}, sqrt({get_shuffle_partitions(members)}))"
    )
    return f"int(ceil(greatest({load_sql}, {parallelism_sql})))"


def _verify_tile(tile: pa.Table, similarity: Similarity, every_pair: bool) -> pa.Table:
    # Sort so each star is rooted at its lowest id, which reduces global connected-components iterations.
    tile = tile.take(
        np.argsort(
            tile["node"].combine_chunks().field("doc_id").to_numpy(), kind="stable"
        )
    )
    sets = exact_sets(tile["text"].combine_chunks(), similarity.width)
    is_probe = tile["visits"].to_numpy()
    probes = np.flatnonzero(is_probe)
    indexed = np.flatnonzero(~is_probe)
    overlap = _intersection_sizes(sets, probes, indexed)
    union = sets.sizes[probes, None] + sets.sizes[indexed] - overlap
    threshold = similarity.fraction
    matches = np.nonzero(
        (threshold.denominator * overlap >= threshold.numerator * union)
        & (overlap < union)
    )
    src = probes[matches[0]]
    dst = indexed[matches[1]]
    similarities = overlap[matches] / union[matches]
    if not every_pair:
        src, dst = local_spanning_edges(src, dst, len(tile))
        similarities = pa.nulls(len(src), pa.float64())
    columns = [
        tile["set_id"].take(src),
        tile["node"].take(src),
        tile["node"].take(dst),
        similarities,
    ]
    return pa.table(columns, ["set_id", "node", "other", "similarity"])


def _intersection_sizes(
    sets: ShingleSets, probes: np.ndarray, indexed: np.ndarray
) -> np.ndarray:
    """Compute each probe's overlap with all indexed sets by summing its shingles' incidence matrix rows."""
    indexed_shingles = sets.values[
        concat_ranges(sets.offsets[indexed], sets.sizes[indexed])
    ]
    is_indexed = (
        np.bincount(indexed_shingles, minlength=sets.values.max(initial=0) + 1) > 0
    )
    # Row 0 stays all zeros, for shingles that are in no indexed set.
    shingle_to_row = np.cumsum(is_indexed) * is_indexed
    incidence = np.zeros((shingle_to_row.max() + 1, len(indexed)), np.uint8)
    incidence[
        shingle_to_row[indexed_shingles],
        np.repeat(np.arange(len(indexed)), sets.sizes[indexed]),
    ] = 1
    overlap = np.zeros((len(probes), len(indexed)), np.int64)
    for i, probe in enumerate(probes):
        shingles = sets.values[sets.offsets[probe] : sets.offsets[probe + 1]]
        overlap[i] = incidence[shingle_to_row[shingles]].sum(0, dtype=np.int32)
    return overlap
