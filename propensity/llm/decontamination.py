"""Detect benchmark contamination in training documents, allowing for a few word substitutions.

Words are lowercased runs of letters and digits. A spaced seed hashes the words at a mask's 1 positions
and skips its 0 positions, so substitutions there do not change the hash. Benchmark and document seeds
are joined, and each hit is verified by comparing the aligned words around it.

A bounded-size bitmap filters out nearly all seeds absent from the benchmark before the shuffle. Hits
with the same context are deduplicated into one passage, which is verified once across all documents.
Both the join on seeds and the join back to the documents are salted to avoid skew from frequent passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, struct, xxhash64

from propensity.llm.arrays import GOLDEN_RATIO_64, mix64
from propensity.llm.batches import split_batches, sanitize_text
from propensity.llm.frames import (
    ScratchTables,
    kept,
    row_key,
    salted_join,
    unique_column_name,
)
from propensity.llm.prefilter import HashFilter, build_hash_filter
from propensity.llm.words import tokenize_letter_runs
from propensity.runtime import materialize_and_release


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration. An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    The masks must be lossless: for any mismatch positions, some mask placement avoids them all. An item
    with fewer words than the required number of matches must appear in full. An item shorter than the
    shortest mask (seven words by default) is indistinguishable from ordinary language and never matches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self):
        placements = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap that differs in the words {mismatches}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a hit in a window containing it."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping pair of document and ``benchmark`` item (``item_id``, ``text``).

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``equal_words`` (the most matches in any window),
    and ``first_word`` and ``end_word`` (the document range spanned by the verified seeds). Duplicate
    rows in either input do not add output rows. Null and empty texts never match.
    """
    hits, item_matches = _find_seed_hits_and_items(docs, benchmark, seeds)
    verified_hits = salted_join(hits, item_matches, "passage", spread_by="key")
    return verified_hits.groupBy("key.doc_id", "key.text_hash", "item_id").agg(
        F.max("equal_words").alias("equal_words"),
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``equal_words`` for every row of ``docs``.

    Each row is evaluated on its own text, even if its ID is null or duplicated. An empty benchmark
    flags no rows. Other columns are ignored.
    """
    keys = docs.select(row_key().alias("key"))
    return keys.join(
        _summarize_overlaps(docs, benchmark, seeds), "key", "left"
    ).selectExpr(
        "key.doc_id AS doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "nvl(equal_words, 0) AS equal_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all columns regardless of their names.

    Document-item pairs are never built, so a phrase shared by many items causes no join fan-out.
    """
    key_col = unique_column_name(docs, "key")

    def find_contaminated_keys() -> DataFrame:
        hits, item_matches = _find_seed_hits_and_items(docs, benchmark, seeds)
        verified_hits = salted_join(
            hits, item_matches.select("passage").distinct(), "passage", spread_by="key"
        )
        return verified_hits.select(col("key").alias(key_col)).distinct()

    return docs.join(
        materialize_and_release(docs.sparkSession, find_contaminated_keys),
        row_key() == col(key_col),
        "anti",
    )


def _find_seed_hits_and_items(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return candidate seed hits in the documents and the benchmark items matching each ``passage``."""
    items = benchmark.select(
        col("item_id").alias("key"), sanitize_text("text").alias("text")
    ).distinct()
    texts = docs.select(row_key().alias("key"), sanitize_text("text").alias("text"))
    min_matches = least("n_words", lit(seeds.window - seeds.substitutions))
    with ScratchTables() as scratch:
        item_seeds = scratch.store(
            _extract_seeds(items, seeds, lambda hashes: np.ones(len(hashes), bool))
        )
        candidate_seeds = _extract_seeds(
            texts, seeds, build_hash_filter(item_seeds.select("seed"))
        )
        hits = kept(
            candidate_seeds.withColumn(
                "passage", struct("seed", xxhash64("context").alias("around"))
            )
        )
        passages = scratch.store(hits.select("passage", "seed", "context").distinct())
        item_contexts = item_seeds.selectExpr(
            "seed", "key AS item_id", "n_words", "context AS item_context"
        )
        pairs = salted_join(passages, item_contexts, "seed", spread_by="passage")
        verified = pairs.withColumn("equal_words", _max_matching_words(seeds)).where(
            col("equal_words") >= min_matches
        )
        item_matches = kept(
            verified.groupBy("passage", "item_id").agg(
                F.max("equal_words").alias("equal_words")
            )
        )
    return hits.select("passage", "key", "first_word", "end_word"), item_matches


def _summarize_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    overlaps_by_doc = find_overlaps(docs, benchmark, seeds).groupBy(
        struct("doc_id", "text_hash").alias("key")
    )
    return overlaps_by_doc.agg(
        count("*").alias("n_items"), F.max("equal_words").alias("equal_words")
    )


def _max_matching_words(seeds: SpacedSeeds) -> Column:
    """Return the highest word match count in any window around a hit. Zero hashes are out-of-bounds padding."""
    positions = range(seeds.lead + seeds.window)
    match_exprs = [
        f"int(context[{pos}] = item_context[{pos}] AND context[{pos}] != 0)"
        for pos in positions
    ]
    window_sums = (
        " + ".join(match_exprs[start : start + seeds.window])
        for start in range(seeds.lead + 1)
    )
    return expr(f"greatest(0, {', '.join(window_sums)})")


def _extract_seeds(
    texts: DataFrame, seeds: SpacedSeeds, hash_filter: HashFilter
) -> DataFrame:
    """Extract the seeds that pass ``hash_filter``, with their positions and surrounding word hashes."""

    def extract_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_letter_runs(batch["text"], digits=True)
            hashes = words.hashes()
            for mask in seeds.masks:
                seed_hashes = _masked_hashes(hashes, mask)
                positions = np.flatnonzero(hash_filter(seed_hashes))
                rows = np.searchsorted(words.offsets, positions, side="right") - 1
                seed_in_bounds = positions + len(mask) <= words.offsets[rows + 1]
                positions = positions[seed_in_bounds]
                rows = rows[seed_in_bounds]
                text_starts = words.offsets[rows]
                text_ends = words.offsets[rows + 1]
                context_positions = positions[:, None] + np.arange(
                    -seeds.lead, seeds.window
                )
                in_bounds = (context_positions >= text_starts[:, None]) & (
                    context_positions < text_ends[:, None]
                )
                context = (
                    (hashes.take(context_positions, mode="clip") * in_bounds)
                    .view(np.int64)
                    .ravel()
                )
                offsets = context_positions.shape[1] * np.arange(
                    len(positions) + 1, dtype=np.int32
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows),
                        "seed": seed_hashes[positions].view(np.int64),
                        "first_word": positions - text_starts,
                        "end_word": positions - text_starts + len(mask),
                        "n_words": text_ends - text_starts,
                        "context": pa.ListArray.from_arrays(offsets, context),
                    }
                )

    seed_schema = "seed bigint, first_word bigint, end_word bigint, n_words bigint, context array<bigint>"
    return texts.mapInArrow(
        extract_partition_seeds, f"key {dict(texts.dtypes)['key']}, {seed_schema}"
    )


def _masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the spaced-seed hash starting at each word."""
    n_seeds = max(len(hashes) - len(mask) + 1, 0)
    seed_hashes = np.full(n_seeds, int(mask, 2), np.uint64)
    for pos in _mask_positions(mask):
        seed_hashes *= GOLDEN_RATIO_64
        seed_hashes += hashes[pos : pos + n_seeds]
    return mix64(seed_hashes)
