"""Corpus processing jobs. Each applies one operator to a full table in a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length

from propensity.llm.batches import sanitize_text
from propensity.llm.curriculum import (
    plan_mix,
    assign_schedules_round_robin,
    training_order,
)
from propensity.llm.decontamination import flag_contaminated
from propensity.llm.fingerprints import text_fingerprints
from propensity.llm.jaccard_join import find_similar_groups
from propensity.llm.language import fit_languages, identify_language
from propensity.llm.personal_data import fit_span_model, detect_personal_spans
from propensity.llm.pigeonhole import Similarity
from propensity.llm.quality import fit_quality, quality_score
from propensity.llm.span_candidates import BASE_KINDS, candidate_spans
from propensity.llm.token_counts import token_count
from propensity.llm.token_files import read_token_files, write_token_files
from propensity.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from propensity.llm.vocabulary import resolve_tokenizer_path
from propensity.runtime import resolve_output_folder, ensure_min_partitions, materialize
from propensity.sources.parquet_files import write_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0

# Mean weights of 3, 1 and 2. The mix starts closer to uniform and becomes more skewed during training.
SCHEDULES = ((2.5, 3.5), (1.5, 0.5), (2.0, 2.0))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    token_limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding the context length ``token_limit``."""
    counts = _read_documents(spark, data_dir).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        token_count("text", resolve_tokenizer_path(TOKENIZER, tokenizer_dir)).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", col("n_tokens") > token_limit)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap a benchmark item, allowing up to 2 substitutions in a 13-word window."""
    return flag_contaminated(
        _read_documents(spark, data_dir), _read_table(spark, data_dir, "benchmark")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality(
        docs, _read_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    scored_docs = docs.select(
        "doc_id", _is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int"))


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language with a model trained without the 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    prediction = identify_language(fit_languages(docs.where(~_is_held_out())))
    return docs.select(
        "doc_id", _is_held_out().alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "size(found.shares) AS n_languages",
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to ``tokens`` as packed token IDs in ``doc_id`` order, and return output checksums."""
    output_path = f"{resolve_output_folder(spark, 'packed_tokens', output_dir)}/tokens"
    docs = _read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_path, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), END_ID
    )
    return token_checksums(read_token_files(spark, output_path, as_bytes=True))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their word shingles."""
    return find_similar_groups(
        _read_documents(spark, data_dir), Similarity(width, threshold)
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    budget: float = MIX_BUDGET,
    max_epochs: int = MAX_EPOCHS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a curriculum's ``training_order`` and return each document's sampled word count and position range.

    The table has one row per document occurrence, sorted by ``position`` within and across files. Its
    ``row_key`` distinguishes documents even when ``doc_id`` is null or duplicated.
    """
    schedules = assign_schedules_round_robin(
        _read_table(spark, data_dir, "documents"), SCHEDULES
    )
    mix_plan = plan_mix(_read_documents(spark, data_dir), schedules, budget, max_epochs)
    keyed_plan = materialize(
        mix_plan.selectExpr(
            "monotonically_increasing_id() AS row_key", "doc_id", "source", "mix"
        )
    )
    output_path = (
        f"{resolve_output_folder(spark, 'source_mix', output_dir)}/training_order"
    )
    order = write_table(training_order(keyed_plan.select("*", "mix.size")), output_path)
    usage_stats = order.groupBy("row_key").agg(
        F.sum("size").alias("taken"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )
    return keyed_plan.join(usage_stats, "row_key", "left").selectExpr(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        "nvl(taken, 0) AS taken",
        "first_position",
        "last_position",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to similarity with URLs that match a rule."""
    return classify_urls(_read_table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id", "judged.*"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a SHA-256 of the base spans."""
    candidates = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", candidate_spans().alias("candidates")
        )
    )
    spans = candidates.select(
        "doc_id", detect_personal_spans(fit_span_model(candidates)).alias("spans")
    )
    span_list_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return spans.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({span_list_template.format('base')}, 256) AS base_sha256",
        f"{span_list_template.format('spans')} AS spans",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weighted MinHash fingerprint per document for estimating term-frequency similarity."""
    return text_fingerprints(_read_table(spark, data_dir, "documents"))


def token_checksums(docs: DataFrame) -> DataFrame:
    """Replace the binary ``ids`` read from token files with their CRC-32 checksum."""
    return docs.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(_read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    """Flag a deterministic 25% of IDs as the holdout set for measuring accuracy. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
