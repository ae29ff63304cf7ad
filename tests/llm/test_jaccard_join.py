from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, explode, expr, lit, spark_partition_id
from pytest import approx

from propensity.llm import jaccard_join, verification
from propensity.llm.components import connected_components, local_spanning_edges
from propensity.llm.frames import ScratchTables, salted_lookup
from propensity.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from propensity.llm.pigeonhole import (
    InvertedIndex,
    Similarity,
    build_index,
    find_candidate_ids,
)
from propensity.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    brute_force_links,
    brute_force_roots,
    documents,
    sort_records,
    random_text,
    replace_words,
    shingle_set,
)
from tests.support import collect_sorted, settings


def make_near_duplicate_corpus(seed: int) -> list[str]:
    """Generate a shuffled corpus of near-duplicate texts.

    Includes edited and truncated copies of varying length, a long chain of overlapping windows,
    a dense cluster of variants of one text, and texts that share boilerplate.
    """
    rng, texts = random.Random(seed), []
    for size in [*range(1, 40, 2), *range(40, 400, 23)]:
        words = random_text(size, (seed, size)).split()
        for _ in range(7):
            prefix = " ".join(words[: max(1, round(size * rng.uniform(0.75, 1.1)))])
            edit_positions = rng.choices(
                range(len(prefix.split())), k=rng.randint(0, size // 30)
            )
            texts.append(replace_words(prefix, edit_positions, rng.randrange(2)))
    chain = random_text(400, "chain").split()
    cluster_base = random_text(150, "cloud")
    boilerplate = random_text(80, "boilerplate")
    texts += [" ".join(chain[start : start + 102]) for start in range(0, 200, 5)]
    texts += [
        replace_words(cluster_base, rng.sample(range(150), 1 + n % 5), n)
        for n in range(100)
    ]
    texts += [f"{boilerplate} {random_text(rng.randint(2, 60), n)}" for n in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_similar_pairs_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(verification, "_TILE_SETS", 8)
    texts = make_near_duplicate_corpus(width)
    sets = [shingle_set(text, width) for text in texts]
    edges = brute_force_links(texts, width, threshold)
    set_ids = list(map(sets.index, sets))
    degrees = Counter(node for pair in edges for node in pair)
    expected_pairs = {
        (*sorted((set_ids[a], set_ids[b])), float(j))
        for (a, b), j in edges.items()
        if j < 1
    }
    assert len(expected_pairs) > 200 and min(
        score for *_, score in expected_pairs
    ) == approx(float(threshold), abs=0.002)

    result = find_similar_pairs(
        documents(spark, texts), Similarity(width, float(threshold))
    )
    assert collect_sorted(result.pairs) == sorted(expected_pairs)
    expected_members = [
        (i, len(sets[i]), set_ids[i], degrees[i]) for i in range(len(texts))
    ]
    assert collect_sorted(result.members) == expected_members


@pytest.mark.usefixtures("large_data_routes")
def test_components_match_brute_force_despite_pruning(spark, monkeypatch):
    monkeypatch.setattr(verification, "_TILE_SETS", 8)
    words = random_text(12, "edge").split()
    # The first two texts share exactly 9 of 10 shingles; the third shares 8 of 9 with the second.
    texts = [
        *(" ".join(words[:size]) for size in (12, 11, 10)),
        *make_near_duplicate_corpus(7),
    ]
    roots = brute_force_roots(len(texts), brute_force_links(texts, 3, "0.9"))
    assert roots[:3] == [0, 0, 2]
    result = find_similar_groups(documents(spark, texts), Similarity(3, 0.9))
    assert collect_sorted(result, "doc_id", "component_id") == list(enumerate(roots))


def test_sets_are_linked_when_their_anchor_is_unanchored(spark, monkeypatch):
    def build_single_list_index(sets, *_):
        """Index all sets in posting list 0. Document 2 has the highest load and probes only an empty list."""
        entries = sets.selectExpr("set_id", "100 AS size", "node.doc_id + 1 AS load")
        probes = entries.withColumn("list", expr("IF(load = 3, 1, 0)"))
        return InvertedIndex(entries.withColumn("list", lit(0)), probes)

    monkeypatch.setattr(jaccard_join, "build_index", build_single_list_index)
    base = random_text(102, "base")
    unrelated = random_text(102, "unrelated")
    texts = [base, replace_words(base, [50]), unrelated, unrelated]
    result = find_similar_groups(documents(spark, texts), Similarity(3, 0.9))
    assert collect_sorted(result, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
    ]


def test_large_cluster_needs_about_one_comparison_per_near_duplicate(
    spark, monkeypatch
):
    base = random_text(200, "base")
    comparison_counts = []

    def verified_links_spy(indexed_df, probe_df, *args, **kwargs):
        sizes = indexed_df.groupBy("family").count()
        comparison_counts.append(
            probe_df.join(sizes, "family").agg(F.sum("count")).first()[0] or 0
        )
        return verification.verified_links(indexed_df, probe_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "verified_links", verified_links_spy)
    texts = [*(replace_words(base, [i % 200], i) for i in range(1000)), *[base] * 1000]
    assert collect_sorted(
        find_similar_groups(documents(spark, texts)).groupBy("component_id").count()
    ) == [(0, 2000)]
    assert sum(comparison_counts) < 1500


def test_large_cluster_does_not_probe_unrelated_sets_in_shared_posting_list(
    spark, monkeypatch
):
    def build_shared_list_index(sets, *_):
        """Build an index in which the first 100 sets probe posting lists 0 to 2.

        The remaining sets probe only their own lists, but are also indexed in list 2.
        """
        entries = sets.selectExpr("set_id", "200 AS size", "node.doc_id AS number")
        cluster_df = entries.where("number < 100").selectExpr(
            "*", "200 - number AS load"
        )
        cluster_df = cluster_df.withColumn("list", explode(lit([0, 1, 2])))
        unrelated_df = entries.where("number >= 100").selectExpr(
            "*", "1L AS load", "number AS list"
        )
        probes = cluster_df.union(unrelated_df)
        return InvertedIndex(
            probes.union(unrelated_df.withColumn("list", lit(2))), probes
        )

    def verified_links_spy(indexed_df, probe_df, *args, **kwargs):
        probe_counts.append(probe_df.count())
        return verification.verified_links(indexed_df, probe_df, *args, **kwargs)

    base, probe_counts = random_text(200, "base"), []
    monkeypatch.setattr(jaccard_join, "build_index", build_shared_list_index)
    monkeypatch.setattr(jaccard_join, "verified_links", verified_links_spy)
    texts = [
        base,
        *(replace_words(base, [i]) for i in range(99)),
        *(random_text(200, n % 20) for n in range(40)),
    ]
    result = find_similar_groups(documents(spark, texts), Similarity(3, 0.9))
    assert collect_sorted(result.groupBy("component_id").count()) == [
        (0, 100),
        *((n, 2) for n in range(100, 120)),
    ]
    assert probe_counts == [99, 0]


def test_unrelated_texts_are_not_indexed_and_probes_skip_boilerplate(spark):
    boilerplate = random_text(260, "boilerplate")
    texts = [
        *(random_text(300, n) for n in range(50)),
        *(f"{boilerplate} {random_text(60, -n)}" for n in range(1, 51)),
    ]
    docs = documents(spark, texts)
    similarity = Similarity(3, 0.9)
    candidate_ids = {
        row.owner
        for row in find_candidate_ids(docs.toDF("owner", "text"), similarity).collect()
    }
    assert candidate_ids and min(candidate_ids) >= 50
    with ScratchTables() as scratch:
        assert (
            build_index(docs.toDF("set_id", "text"), similarity, scratch).probes.count()
            == 0
        )


def test_every_edge_case_row_is_assigned_a_component(odd_docs):
    result = find_similar_groups(odd_docs, Similarity(3, 0.9))
    expected = [
        (doc_id, len(shingle_set(text, 3)), 6 if doc_id == 7 else doc_id)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_sorted(result) == sort_records(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    variants = odd_docs.where("doc_id = 8").withColumn(
        "text", concat("text", lit(" more"))
    )
    deduped_df = drop_near_duplicates(
        odd_docs.union(variants.withColumn("doc_id", lit(None)))
    )
    assert deduped_df.columns == odd_docs.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == sort_records(
        {row[:2] for row in EDGE_CASE_ROWS if row[0] != 7}
    )


def test_empty_input_returns_no_pairs(no_docs):
    result = find_similar_pairs(no_docs)
    assert result.pairs.collect() == result.members.collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(60, 200)), (5, 5)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    expected = [
        (node, root)
        for node, root in enumerate(brute_force_roots(400, edges))
        if node != root
    ]
    assert list(zip(*local_spanning_edges(*np.array(edges).T, 400))) == expected
    with ScratchTables() as scratch:
        assert (
            collect_sorted(
                connected_components(
                    create_local_df(spark, edges, "a int, b int"), scratch
                )
            )
            == expected
        )


@pytest.mark.usefixtures("large_data_routes")
def test_salted_lookup_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(16_000).selectExpr("id", "IF(id % 2 = 0, 1, id) AS k")
    lookup_df = spark.range(8000).selectExpr("id AS k", "-id AS value")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = (
            salted_lookup(skewed_df, lookup_df, "k", "id")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert len(result) == 16_000 and result.task.value_counts().max() < 0.35 * len(
        result
    )
    assert result.value.fillna(1).tolist() == [-k if k < 8000 else 1 for k in result.k]
