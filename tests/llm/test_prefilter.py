from __future__ import annotations

import numpy as np

from propensity.llm.prefilter import filtered_semi_join, build_hash_filter


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    members = spark.range(25_000).selectExpr("xxhash64(id) AS hash")
    might_contain = build_hash_filter(members)
    assert might_contain(members.toArrow()["hash"].to_numpy().view(np.uint64)).all()
    non_members = np.random.default_rng(0).integers(
        1 << 64, size=1_000_000, dtype=np.uint64
    )
    assert might_contain(non_members).sum() < 200


def test_semi_join_is_exact_and_handles_empty_key_set(spark):
    keys = spark.range(0, 1000, 7)
    result = filtered_semi_join(spark.range(1000), keys, "id")
    assert sorted(row.id for row in result.collect()) == list(range(0, 1000, 7))
    assert filtered_semi_join(spark.range(1000), keys.where("false"), "id").isEmpty()
