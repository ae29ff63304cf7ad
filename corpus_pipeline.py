"""Pipeline from raw documents to token files in training order. Part of ``propensity.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the
previous stage's full output. All but the last preserve the input columns, regardless of their names.
Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from propensity import cli
from propensity.llm.curriculum import (
    plan_mix,
    assign_schedules_round_robin,
    training_order,
)
from propensity.llm.decontamination import drop_contaminated
from propensity.llm.frames import ARROW_BATCH_SIZE_CONF, unique_column_name
from propensity.llm.jaccard_join import drop_near_duplicates
from propensity.llm.jobs import (
    END_ID,
    MAX_EPOCHS,
    MIX_BUDGET,
    SCHEDULES,
    TOKENIZER,
    token_checksums,
)
from propensity.llm.language import fit_languages, identify_language
from propensity.llm.pigeonhole import Similarity
from propensity.llm.token_files import read_token_files, write_token_files
from propensity.llm.vocabulary import resolve_tokenizer_path
from propensity.runtime import resolve_output_folder, ensure_min_partitions
from propensity.sources.parquet_files import write_table

# Set below 1/3 so that a document mixing three known languages is retained.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language found in ``lang``.

    ``lang`` is only a training label, not a per-row filter, and may be null. If the model learns no
    languages, only texts without letters are dropped. Duplicate rows are all kept or all dropped.
    The result is evaluated lazily, so the session stays configured for small Arrow batches.
    """
    spark.conf.set(*ARROW_BATCH_SIZE_CONF)
    docs = ensure_min_partitions(docs)
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return docs.where(identify_language(model)["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates using a Jaccard similarity threshold of 0.8 on five-word shingles.

    Each cluster keeps one row with the lowest ID (nulls last). Texts without words are always kept.
    """
    return drop_near_duplicates(
        ensure_min_partitions(docs), Similarity(width=5, threshold=0.8)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item in the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        ensure_min_partitions(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the curriculum, in training order.

    Null is a separate source, duplicate rows are distinct documents, and texts without words are dropped.
    """
    mix_col = unique_column_name(docs, "mix")
    position_col = unique_column_name(docs, "position")
    planned_df = plan_mix(
        ensure_min_partitions(docs),
        assign_schedules_round_robin(docs, SCHEDULES),
        MIX_BUDGET,
        MAX_EPOCHS,
        output=mix_col,
    )
    return training_order(planned_df, mix_col, position_col).drop(position_col)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write documents as packed token IDs and return each one's location, checksum and ``folder``.

    Rows read directly from Parquet keep their file order, which preserves the curriculum. Other
    inputs are ordered by ``doc_id``. A null or empty text produces only the end token ID.
    """
    folder = resolve_output_folder(spark, "training_tokens")
    write_token_files(
        docs,
        folder,
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
        _source_order_columns(docs),
    )
    checksums_df = token_checksums(read_token_files(spark, folder, as_bytes=True))
    return checksums_df.withColumn("folder", lit(folder))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet and reading it back."""
    folder = resolve_output_folder(spark, "corpus_pipeline", output_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs


def _source_order_columns(docs: DataFrame) -> list[Column]:
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return [col("doc_id")]
    # Part numbers can exceed their five-digit padding, so sort by file name length first.
    return [
        length(file_metadata["file_name"]),
        file_metadata["file_name"],
        file_metadata["row_index"],
    ]


if __name__ == "__main__":
    cli.main(jobs={"run": run})
