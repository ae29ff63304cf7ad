"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Text is split on ASCII whitespace, with A to Z lowercased. Documents with identical shingle sets form an
equivalence class and are compared once. ``pigeonhole`` generates candidates and ``verification`` checks
them. Posting list lengths, bucket sizes and match counts are not capped.

To avoid all-pairs comparison in a large group of near-duplicates, each set is first compared with its
anchor, the set with the highest load in the posting lists it probes. Sets that share an anchor form a
family, whose core is the sets that match the anchor. Probes are then joined to families instead of
individual sets, and only to families at least as large as their own. For connected components, sets in
the same core do not need to be compared with each other.

In every function, null or blank text has an empty set and never matches. Each row is evaluated on its
own text, even if ``doc_id`` is duplicated. Null IDs sort last. Empty inputs produce empty results, and
other columns do not affect matching.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from propensity.llm.batches import apply_text_udf, make_struct_array, sanitize_text
from propensity.llm.components import connected_components
from propensity.llm.frames import (
    ScratchTables,
    kept,
    row_key,
    salted_lookup,
    unique_column_name,
)
from propensity.llm.pigeonhole import (
    InvertedIndex,
    Similarity,
    build_index,
    find_candidate_ids,
)
from propensity.llm.prefilter import filtered_semi_join
from propensity.llm.shingles import hashed_sets
from propensity.llm.verification import verified_links

_NULL_ID = 2**63 - 1


@dataclass(frozen=True)
class JoinResult:
    """Similar ``pairs`` (``class_id``, ``other_class_id``, ``similarity``) and the ``members`` of each class.

    ``members`` has one row per document: ``doc_id``, ``n_shingles``, ``class_id`` (the lowest ID with
    the same set) and ``n_links`` (the number of other matching documents, including exact duplicates).
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest ID in its connected component)."""
    components = _with_component_roots(docs, similarity)
    return components.select(
        "key.doc_id", "n_shingles", _doc_id("root").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per connected component, choosing the lowest ID and preserving all columns."""
    key_col = unique_column_name(docs, "key")
    root_keys = (
        _with_component_roots(docs, similarity)
        .where("node = root")
        .groupBy("root")
        .agg(F.min("key").alias(key_col))
    )
    deduplicated_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return deduplicated_docs.join(root_keys.select(key_col), key_col).drop(key_col)


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> JoinResult:
    """Find all similar pairs of distinct sets. Output can be quadratic in the size of a near-duplicate group."""
    members = kept(_summarize_shingle_sets(docs, similarity))
    with ScratchTables() as scratch:
        edges = _find_verified_edges(docs, similarity, scratch, every_pair=True)
        ordered_endpoints = [
            "least(node, other) AS node",
            "greatest(node, other) AS other",
        ]
        pairs = kept(edges.selectExpr(*ordered_endpoints, "similarity").distinct())
    classes = _group_identical_sets(members)
    directed_edges = pairs.selectExpr(
        "stack(2, node.digest, other.digest, other.digest, node.digest) AS (own, digest)"
    )
    match_counts = (
        directed_edges.join(classes, "digest")
        .groupBy("own")
        .agg(F.sum("copies"))
        .toDF("digest", "linked")
    )
    enriched_members = salted_lookup(
        members, classes.join(match_counts, "digest", "left"), "digest", spread_by="key"
    )
    n_links = expr("nvl(copies - 1, 0) + nvl(linked, 0) AS n_links")
    class_ids = _doc_id("node").alias("class_id"), _doc_id("other").alias(
        "other_class_id"
    )
    return JoinResult(
        pairs.select(*class_ids, "similarity"),
        enriched_members.select(
            "key.doc_id",
            "n_shingles",
            _doc_id("nvl(root, node)").alias("class_id"),
            n_links,
        ),
    )


def _doc_id(node_expr: str) -> Column:
    return expr(f"nullif({node_expr}.doc_id, {_NULL_ID})")


def _summarize_shingle_sets(
    docs: DataFrame, similarity: Similarity, *keep: str
) -> DataFrame:
    """Return each row's ``key``, shingle set size and ``digest``, and graph ``node`` (ID and digest)."""

    def summarize_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = hashed_sets(texts, similarity.width)
        return make_struct_array(
            {"n_shingles": shingle_sets.sizes, "digest": shingle_sets.digests()}
        )

    summary_col = apply_text_udf(
        summarize_batch, "text", "n_shingles bigint, digest binary"
    )
    node_expr = f"struct(nvl(key.doc_id, {_NULL_ID}) AS doc_id, summary.digest AS digest) AS node"
    summaries = docs.select(row_key().alias("key"), summary_col.alias("summary"), *keep)
    return summaries.selectExpr("key", "summary.*", node_expr, *keep)


def _group_identical_sets(members: DataFrame) -> DataFrame:
    members_by_digest = members.where("digest IS NOT NULL").groupBy("digest")
    classes = members_by_digest.agg(
        F.min("node.doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return classes.selectExpr("digest", "struct(doc_id, digest) AS root", "copies")


def _with_component_roots(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``_summarize_shingle_sets`` output plus ``root``, the lowest node in each row's component."""
    members = kept(_summarize_shingle_sets(docs, similarity))
    with ScratchTables() as scratch:
        edges = _find_verified_edges(
            docs, similarity, scratch, every_pair=False
        ).select("node", "other")
        component_roots = connected_components(edges, scratch).select(
            "node.digest", "root"
        )
        duplicate_roots = (
            _group_identical_sets(members).where("copies > 1").drop("copies")
        )
        roots = kept(
            component_roots.union(duplicate_roots)
            .groupBy("digest")
            .agg(F.min("root").alias("root"))
        )
    members_with_roots = salted_lookup(members, roots, "digest", spread_by="key")
    return members_with_roots.withColumn("root", coalesce("root", "node"))


def _find_candidate_sets(
    docs: DataFrame, similarity: Similarity, scratch: ScratchTables
) -> DataFrame:
    """Return a ``set_id``, the lowest ``node`` and a representative ``text`` for each class that may match another."""
    owner = coalesce(col("doc_id").cast("bigint"), xxhash64("text"))
    texts = docs.select(
        "doc_id", owner.alias("owner"), sanitize_text("text").alias("text")
    )
    candidates = filtered_semi_join(
        texts, scratch.store(find_candidate_ids(texts, similarity)), "owner"
    )
    classes = _summarize_shingle_sets(candidates, similarity, "text").groupBy("digest")
    distinct_sets = classes.agg(
        F.min("node").alias("node"), any_value("text").alias("text")
    )
    return scratch.store(
        distinct_sets.select(
            monotonically_increasing_id().alias("set_id"), "node", "text"
        )
    )


def _select_anchors(index: InvertedIndex, scratch: ScratchTables) -> DataFrame:
    """Return ``set_id``, ``size`` and ``anchor``. High-load sets are central to their group and match most of it."""
    rank_key = struct("load", "set_id")
    top_per_list = scratch.store(
        index.postings.groupBy("list").agg(F.max(rank_key).alias("busiest"))
    )
    probes_by_set = index.probes.join(top_per_list, "list").groupBy("set_id", "size")
    anchors = scratch.store(
        probes_by_set.agg(
            F.max(greatest("busiest", rank_key))["set_id"].alias("anchor")
        )
    )
    # Probes skip the longest posting lists and may miss the central set. One step of pointer jumping (to the
    # anchor's anchor) merges a group into few families. An anchor whose probes match no posting is left as is.
    parent_anchors = anchors.selectExpr("set_id AS anchor", "anchor AS centre")
    resolved_anchors = salted_lookup(anchors, parent_anchors, "anchor", "set_id")
    return resolved_anchors.selectExpr(
        "set_id", "size", "nvl(centre, anchor) AS anchor"
    )


def _with_family_size(families: DataFrame) -> DataFrame:
    """Prepend the set count to each ``family`` struct so that families are ordered by size."""
    with_counts = salted_lookup(
        families, families.groupBy("family").count(), "family", spread_by="set_id"
    )
    return with_counts.selectExpr(
        "set_id", "size", "struct(count, family.core, family.anchor) AS family"
    )


def _find_verified_edges(
    docs: DataFrame, similarity: Similarity, scratch: ScratchTables, every_pair: bool
) -> DataFrame:
    """Return verified edges between classes: all if ``every_pair``, otherwise enough to preserve connectivity."""
    candidate_sets = _find_candidate_sets(docs, similarity, scratch)
    index = build_index(candidate_sets, similarity, scratch)
    anchors = scratch.store(_select_anchors(index, scratch))

    member_sets = anchors.where("set_id != anchor").withColumnRenamed(
        "anchor", "family"
    )
    anchor_sets = member_sets.selectExpr(
        "family AS set_id", "0 AS size", "family"
    ).distinct()
    anchor_edges = scratch.store(
        verified_links(
            anchor_sets, member_sets, candidate_sets, similarity, every_pair=True
        )
    )
    family_expr = (
        "struct(set_id = anchor OR similarity IS NOT NULL AS core, anchor) AS family"
    )
    assignments = anchors.join(anchor_edges, "set_id", "left").selectExpr(
        "set_id", "size", family_expr
    )
    families = scratch.store(_with_family_size(assignments))

    family_postings = scratch.store(
        index.postings.join(families, "set_id").select("list", "family").distinct()
    )
    probes = index.probes.drop("size").join(
        families.withColumnRenamed("family", "home"), "set_id"
    )
    # Both sets of a similar pair find each other's family, so probing in one direction is enough. Probe
    # from the smaller family to avoid replicating a whole large family to each of many small ones.
    compare_within_family = (col("family") == col("home")) & (
        lit(every_pair) | ~col("home.core")
    )
    probe_hits = probes.join(family_postings, "list").where(
        (col("family") > col("home")) | compare_within_family
    )
    probe_sets = scratch.store(probe_hits.select("set_id", "size", "family").distinct())
    return anchor_edges.union(
        verified_links(families, probe_sets, candidate_sets, similarity, every_pair)
    )
