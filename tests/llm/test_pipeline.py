from __future__ import annotations

from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from propensity import llm
from propensity.llm.token_files import read_token_files
from propensity.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SCHEMA,
    random_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import settings

BENCHMARK_ITEM = random_text(25, "item")
CLEAN_DOCS = [
    (100 + n, random_text(150, ("clean", n)), "en", ["books", "web", None][n % 3])
    for n in range(30)
]
DIRTY_DOCS = [
    (200, random_text(80, 1, "漢 字 文 書"), None, "web"),
    (201, CLEAN_DOCS[0][1].upper(), "en", "web"),
    (202, replace_words(CLEAN_DOCS[1][1], [20, 90]), "en", "books"),
    (
        203,
        f"{random_text(90, 'host')} {replace_words(BENCHMARK_ITEM, [6, 18])}",
        "en",
        "web",
    ),
]


def write_input_data(spark, docs, input_dir) -> str:
    docs.write.parquet(f"{input_dir}/documents.parquet")
    create_local_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_stages_drop_expected_rows_and_token_files_preserve_order(
    spark, tmp_path, library_ids
):
    docs = with_clashing_columns(
        create_local_df(spark, [*EDGE_CASE_ROWS[:-2], *CLEAN_DOCS, *DIRTY_DOCS], SCHEMA)
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
    ):
        result = corpus_pipeline.run(
            spark, write_input_data(spark, docs, tmp_path), str(tmp_path / "out")
        )
    stages = [
        pd.read_parquet(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(stage.columns) == docs.columns for stage in stages)

    # Use 0 as the sentinel for a null doc_id.
    lang_filtered, deduped, decontaminated, mixed = (
        stage.doc_id.fillna(0).astype(int).tolist() for stage in stages
    )
    input_counts = Counter(row.doc_id or 0 for row in docs.collect())
    assert (
        set(input_counts - Counter(lang_filtered)) - {5} == {0, 1, 2, 3, 4, 200}
        and 0 in lang_filtered
    )
    assert Counter(lang_filtered) - Counter(deduped) == Counter([6, 7, 201, 202])
    assert Counter(deduped) - Counter(decontaminated) == Counter([203])
    assert (
        Counter(mixed) <= Counter(decontaminated * 2)
        and len(mixed) > len(decontaminated)
        and mixed != sorted(mixed)
    )

    token_rows = (
        read_token_files(spark, result.first().folder).orderBy("start").collect()
    )
    assert [row.doc_id or 0 for row in token_rows] == mixed and result.count() == len(
        mixed
    )
    assert [row.ids for row in token_rows] == [
        [*library_ids(text), 0] for text in stages[-1].text
    ]


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_data(spark, no_docs, tmp_path)).collect()
        == []
    )


@pytest.mark.parametrize("lang", [None, "en"])
def test_first_and_last_stages_accept_in_memory_dataframes(spark, lang):
    docs = create_local_df(
        spark, [(2, random_text(20, 1), lang, None), (1, "42", lang, None)], SCHEMA
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [2]
    result = corpus_pipeline.write_tokens(spark, docs, "").orderBy("start")
    assert [row.doc_id for row in result.collect()] == [1, 2]


def test_readme_example_runs(spark, tiny_dir, tokenizer_path, tmp_path):
    readme = (Path(llm.__file__).parent / "README.md").read_text()
    docs, labels = (
        spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    namespace = {
        "docs": docs,
        "labels": labels,
        "token_folder": str(tmp_path),
        "tokenizer_path": tokenizer_path,
    }
    exec(readme.split("```python")[1].split("```")[0], namespace)
    assert (
        docs.count() / 2 < read_token_files(spark, str(tmp_path)).count() < docs.count()
    )
