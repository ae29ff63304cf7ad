"""Candidate generation for the Jaccard join using a partition index (Deng, Li, Wen and Feng, 2015).

Sets are grouped into bands by size, and each band hash-partitions shingles into its own number of
segments. Two similar sets differ in at most ``reach`` shingles. If each segment gets 0, 1 or 2 probes,
``reach + 1`` in total, then by the pigeonhole principle some segment has fewer differences than probes:
its subsets are equal, or equal after one deletion. Any such allocation is valid, so probes are
assigned to the segments with the shortest posting lists, which avoids boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, xxhash64

from propensity.llm.arrays import factorize, lengths_to_offsets, concat_ranges, mix64
from propensity.llm.batches import split_batches
from propensity.llm.frames import ScratchTables
from propensity.llm.shingles import ShingleSets, hashed_sets

_BAND_RATIO = Fraction(3, 2)
# Use more segments than the minimum so that a few can be shared without requiring a probe.
_EXTRA_SEGMENT_RATIO = 0.1


@dataclass(frozen=True)
class Similarity:
    """Texts match when the Jaccard similarity of their ``width``-word shingles is at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10_000)


@dataclass(frozen=True)
class Segments:
    """Segment arrays for a batch of sets. ``slots`` maps each shingle to its segment's index."""

    row: np.ndarray
    band: np.ndarray
    number: np.ndarray
    count: np.ndarray
    reach: np.ndarray
    signature: np.ndarray
    shingles: np.ndarray
    slots: np.ndarray


def partition_into_segments(sets: ShingleSets, similarity: Similarity) -> Segments:
    """Partition each set for its own band, and for the band below if that could contain a match.

    Pairs are compared in the smaller set's band. Sets small enough to match only exact duplicates
    get no segments. Signatures are sums of hashes, so deleting a shingle subtracts its hash.
    """
    threshold, sizes = similarity.fraction, sets.sizes
    upper_bounds = [0, 1]
    while upper_bounds[-1] < sizes.max(initial=0):
        upper_bounds.append(
            math.ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / threshold))
        )
    upper_bounds = np.array(upper_bounds)

    def max_distance(size: np.ndarray) -> np.ndarray:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    max_bands = np.searchsorted(upper_bounds, sizes)
    min_bands = np.searchsorted(
        upper_bounds, -(-sizes * threshold.numerator // threshold.denominator)
    )
    rows, bands = np.repeat(
        np.arange(len(sizes)), max_bands - min_bands + 1
    ), concat_ranges(min_bands, max_bands - min_bands + 1)
    max_distances = max_distance(np.minimum(sizes[rows], upper_bounds[bands]))
    rows, bands, max_distances = (
        values[max_distances > 0] for values in (rows, bands, max_distances)
    )
    counts = (
        np.ceil((1 + _EXTRA_SEGMENT_RATIO) * max_distance(upper_bounds[bands])).astype(
            np.int64
        )
        + 1
    )

    sizes = sizes[rows]
    shingles = sets.values[concat_ranges(sets.offsets[rows], sizes)]
    local_slots = (shingles >> 32) * np.repeat(counts.astype(np.uint64), sizes) >> 32
    slots = np.repeat(lengths_to_offsets(counts)[:-1], sizes) + local_slots.view(
        np.int64
    )
    rows, bands, max_distances, n_segments = (
        np.repeat(values, counts) for values in (rows, bands, max_distances, counts)
    )
    segment_ids = concat_ranges(0, counts)
    signatures = mix64(bands << 40 | segment_ids)
    np.add.at(signatures, slots, shingles)
    return Segments(
        rows, bands, segment_ids, n_segments, max_distances, signatures, shingles, slots
    )


def find_candidate_ids(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each ``owner`` in ``texts`` that may have an exact or near duplicate. Owners may repeat.

    A set with more than ``reach`` segments that no other text shares can assign all its probes to them
    at zero cost and needs no deletion index. This prunes most of a corpus in one shuffle.
    Shared segments are summed across texts with the same owner, which can only add false positives.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            segments = partition_into_segments(
                hashed_sets(batch["text"], similarity.width), similarity
            )
            owners = batch["owner"].to_numpy()[segments.row]
            codes = factorize(segments.signature)
            # Only a signature's first occurrence in a batch needs comparing with other batches. The
            # rest are known duplicates, so salt them to avoid partition skew from hot signatures.
            is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
            salts = mix64(owners + np.arange(len(codes))) * ~is_first
            yield pa.record_batch(
                {
                    "signature": (segments.signature + salts).view(np.int64),
                    "owner": owners,
                    "margin": (segments.count - segments.reach).astype(np.int32),
                    "repeated": np.bincount(codes)[codes] > 1,
                }
            )

    schema = "signature bigint, owner bigint, margin int, repeated boolean"
    signatures = texts.select("owner", "text").mapInArrow(compute_signatures, schema)
    signature_counts = signatures.withColumn(
        "holders", F.count("*").over(Window.partitionBy("signature"))
    )
    shared_counts = (
        signature_counts.where("repeated OR holders > 1")
        .groupBy("owner", "margin")
        .count()
    )
    return shared_counts.where("count >= margin").select("owner")


@dataclass(frozen=True)
class InvertedIndex:
    """Posting and probe tables with ``list``, ``set_id``, ``size`` and ``load`` (the set's total probe cost).

    For any two similar sets, each probes a posting list containing the other. A set with zero total
    probe cost has no matches and is omitted from both tables.
    """

    postings: DataFrame
    probes: DataFrame


def build_index(
    sets: DataFrame, similarity: Similarity, scratch: ScratchTables
) -> InvertedIndex:
    """Index distinct sets (``set_id``, ``text``) and allocate their probes by cost."""
    entries = _build_index_entries(sets, similarity)
    posting_counts = entries.groupBy("signature").agg(
        count_if("whole").alias("n_whole"), count_if(~col("whole")).alias("n_short")
    )
    # Materialize the counts so the join uses a plain shuffle, whose skewed partitions Spark can split.
    matched_entries = entries.join(
        scratch.store(posting_counts.where("n_whole > 0 AND n_whole + n_short > 1")),
        "signature",
    )
    lookups = scratch.store(_allocate_probes(matched_entries))
    columns = ["set_id", "size", "load"]
    return InvertedIndex(
        lookups.where("seeks_whole").select(
            xxhash64("signature", "whole").alias("list"), *columns
        ),
        lookups.where("probed").select(
            xxhash64("signature", "seeks_whole").alias("list"), *columns
        ),
    )


def _build_index_entries(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build index entries for each segment's ``whole`` subset and all its single-deletion variants."""

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = hashed_sets(batch["text"], similarity.width)
            segments = partition_into_segments(shingle_sets, similarity)
            whole_signatures = segments.signature
            slots = np.concatenate([np.arange(len(whole_signatures)), segments.slots])
            signatures = np.concatenate(
                [whole_signatures, whole_signatures[segments.slots] - segments.shingles]
            )
            segment_columns = {
                "set_id": batch["set_id"].to_numpy()[segments.row],
                "size": shingle_sets.sizes[segments.row].astype(np.int32),
                "band": segments.band.astype(np.int32),
                "spare": (2 * segments.count - segments.reach - 1).astype(np.int32),
                "segment": segments.number.astype(np.int32),
            }
            yield pa.record_batch(
                {"whole": np.arange(len(slots)) < len(whole_signatures)}
                | {name: values[slots] for name, values in segment_columns.items()}
                | {"signature": signatures.view(np.int64)}
            )

    schema = "whole boolean, set_id bigint, size int, band int, spare int, segment int, signature bigint"
    return sets.select("set_id", "text").mapInArrow(generate_entries, schema)


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Generate two probes per segment and drop the ``spare`` most expensive per set and band.

    Probe 1 looks up the subset among whole subsets. Probe 2 also looks it up among deletion variants,
    and its own deletion variants among whole subsets. The cost of probe 2 includes that of probe 1,
    so it is never selected without probe 1.
    """
    lookups = entries.selectExpr(
        "*",
        """inline(IF(whole,
            array(named_struct('probe', 1, 'seeks_whole', true, 'cost', n_whole - 1),
                  named_struct('probe', 2, 'seeks_whole', false, 'cost', n_short)),
            array(named_struct('probe', 2, 'seeks_whole', true, 'cost', n_whole))))""",
    ).repartition("set_id")
    cumulative_cost = (
        "sum(cost) OVER (PARTITION BY set_id, band, segment ORDER BY probe)"
    )
    cost_rank = "dense_rank() OVER (PARTITION BY set_id, band ORDER BY price DESC, probe DESC, segment)"
    return (
        lookups.selectExpr("*", f"{cumulative_cost} AS price")
        .selectExpr("*", f"cost > 0 AND {cost_rank} > spare AS probed")
        .selectExpr("*", "sum(IF(probed, cost, 0)) OVER (PARTITION BY set_id) AS load")
        .where("load > 0 AND (seeks_whole OR probed)")
        .select("signature", "whole", "seeks_whole", "probed", "set_id", "size", "load")
    )
