from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from propensity.llm import decontamination, jobs, prefilter
from propensity.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from propensity.llm.frames import salted_join
from propensity.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_records,
    random_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import read_pandas, collect_sorted, settings

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def rows_per_task(spark, monkeypatch):
    """Record each salted join's output rows per partition, with Spark's own skew handling disabled."""
    counts_per_join = []

    def salted_join_spy(*args, **kwargs):
        joined_df = salted_join(*args, **kwargs)
        counts_per_join.append(
            [
                size
                for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
            ]
        )
        return joined_df

    monkeypatch.setattr(decontamination, "salted_join", salted_join_spy)
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        yield counts_per_join


def make_benchmark_df(spark, texts):
    items_df = create_local_df(spark, enumerate(texts), "number long, text string")
    return with_clashing_columns(items_df).withColumn("item_id", items_df.number)


def brute_force_overlaps(texts, items) -> list[tuple[int, int]]:
    """Return overlapping ``(doc_id, item_id)`` pairs by checking every alignment with a matching word."""
    items, inverted_index = [
        re.findall(r"[^\W_]+", item.lower()) for item in items
    ], defaultdict(list)
    for item_id, words in enumerate(items):
        for position, word in enumerate(words):
            inverted_index[word].append((item_id, position))
    overlaps = set()
    for doc_id, text in enumerate(texts):
        alignments = defaultdict(list)
        for position, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
            for item_id, item_position in inverted_index.get(word, ()):
                alignments[item_id, position - item_position].append(position)
        for (item_id, _), matches in alignments.items():
            min_matches = min(len(items[item_id]), 11)
            if min_matches >= 7 and any(
                last - first < 13
                for first, last in zip(matches, matches[min_matches - 1 :])
            ):
                overlaps.add((doc_id, item_id))
    return sorted(overlaps)


def test_match_allows_at_most_two_substitutions_in_thirteen_words(spark):
    item = random_text(13, "item")
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        f"{random_text(5, positions)} {replace_words(item, positions)} {random_text(3, positions)}"
        for positions in edits
    ]
    flagged_df = flag_contaminated(
        documents(spark, texts), make_benchmark_df(spark, [item])
    )
    expected = [(doc_id, len(positions) == 2) for doc_id, positions in enumerate(edits)]
    assert collect_sorted(flagged_df, "doc_id", "contaminated") == expected


@pytest.mark.parametrize(
    "filter_words", [1 << 22, 1], ids=["roomy filter", "saturated filter"]
)
def test_overlaps_match_brute_force(spark, monkeypatch, filter_words):
    monkeypatch.setattr(prefilter, "_MOST_WORDS", filter_words)
    rng = random.Random(1)
    items = [random_text(length, length) for length in (3, 7, 9, 11, 12, 14, 30, 60)]
    texts = []
    for doc_id in range(300):
        words = rng.choice(items).split()[rng.choice([0, 0, 2]) :]
        edits = rng.choices(range(len(words)), k=rng.choice([0, 1, 2, 4, 20]))
        excerpt = replace_words(" ".join(words), edits)
        texts.append(
            f"{random_text(doc_id % 3, doc_id)} {excerpt} {random_text(doc_id % 4, -doc_id)}"
        )
    expected = brute_force_overlaps(texts, items)
    assert 60 < len(expected) < 240
    overlaps_df = find_overlaps(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_sorted(overlaps_df, "doc_id", "item_id") == expected


def test_overlaps_ignore_case_and_punctuation_and_do_not_span_documents(spark):
    words = random_text(20, "item").split()
    texts = [
        f"one two “{', '.join(words).upper()}” three",
        " ".join(words[:10]),
        " ".join(words[10:]),
    ]
    overlaps_df = find_overlaps(
        documents(spark, texts).coalesce(1), make_benchmark_df(spark, [" ".join(words)])
    )
    assert collect_sorted(
        overlaps_df, "doc_id", "equal_words", "first_word", "end_word"
    ) == [(0, 13, 2, 22)]


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(substitutions=3)


def test_flags_and_drops_edge_case_rows_by_text_not_doc_id(spark, odd_docs):
    leaked_texts = [EDGE_CASE_ROWS[index][1] for index in (5, 9, 10, 12)]
    suffixes = [" ".join(text.split()[-15:]) for text in leaked_texts]
    benchmark_df = make_benchmark_df(spark, [None, "", *suffixes])
    flagged_df = flag_contaminated(odd_docs, benchmark_df.union(benchmark_df))
    expected = sort_records(
        (row[0], row[1] in leaked_texts, int(row[1] in leaked_texts))
        for row in EDGE_CASE_ROWS
    )
    assert collect_sorted(flagged_df, "doc_id", "contaminated", "n_items") == expected
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    assert collect_sorted(clean_df, "doc_id", "text") == sort_records(
        row[:2] for row in EDGE_CASE_ROWS if row[1] not in leaked_texts
    )


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert drop_contaminated(odd_docs, make_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        flag_contaminated(
            no_docs, make_benchmark_df(spark, [random_text(20, 1)])
        ).collect()
        == []
    )


def test_benchmark_overlap_job_matches_brute_force(spark, tiny_dir):
    docs = read_pandas(tiny_dir, "documents")
    overlaps = brute_force_overlaps(docs.text, read_pandas(tiny_dir, "benchmark").text)
    result = jobs.benchmark_overlap(spark, tiny_dir).toPandas()
    assert (
        overlaps and len(result) == len(docs) and result.n_items.sum() == len(overlaps)
    )
    assert set(result.doc_id[result.contaminated]) == {
        docs.doc_id[index] for index, _ in overlaps
    }


def test_duplicated_passage_is_verified_once_and_salted_across_partitions(
    spark, rows_per_task
):
    item = random_text(7, "item")
    docs = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS doc_id", f"IF(id % 3 = 0, '{item}', 'no') AS text"
    )
    assert find_overlaps(docs, make_benchmark_df(spark, [item])).count() == 10_000
    candidate_counts, match_counts = rows_per_task
    assert (
        candidate_counts == [1]
        and sum(match_counts) == 10_000
        and max(match_counts) < 10_000 / 3
    )


def test_hot_seed_with_many_contexts_is_salted_across_partitions(spark, rows_per_task):
    item = random_text(7, "item")
    docs = spark.range(0, 6000, 1, 8).selectExpr(
        "id AS doc_id", f"concat('w', id, ' {item}') AS text"
    )
    assert drop_contaminated(docs, make_benchmark_df(spark, [item])).isEmpty()
    candidate_counts, _ = rows_per_task
    assert sum(candidate_counts) == 6000 and max(candidate_counts) < 6000 / 3


def test_drop_contaminated_avoids_join_explosion_on_shared_phrase(spark, rows_per_task):
    phrase = random_text(7, "item")
    docs = documents(spark, [phrase] * 500 + [random_text(30, "clean")])
    assert collect_sorted(
        drop_contaminated(docs, make_benchmark_df(spark, [phrase] * 200)), "doc_id"
    ) == [(500,)]
    assert list(map(sum, rows_per_task)) == [200, 500]
