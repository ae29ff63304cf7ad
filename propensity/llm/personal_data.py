"""Personal data (PII) detection using weak supervision, with no labelled examples.

Pattern, gazetteer and context labelers vote on every candidate span. Expectation-maximisation
estimates each labeler's reliability from their agreement and converts the votes into soft labels.
These train a logistic span classifier whose features also include span shape and context words.

Materialize the ``candidate_spans`` column once, fit on it, then apply ``detect_personal_spans`` to it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrow_udf,
    col,
    exp,
    explode,
    expr,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    xxhash64,
)

from propensity.functions.literals import double
from propensity.llm.additive_model import sigmoid
from propensity.llm.frames import ScratchTables, bounded_sample
from propensity.llm.logistic import fit_logistic
from propensity.llm.span_candidates import BASE, FAILED, KINDS
from propensity.llm.span_labelers import LABELERS

# Prior on labeler accuracy, as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_EM_STEPS = 100
# One-hot group sizes: the kind, each labeler's vote, and the hashed shape, previous word and next word.
_FEATURE_SIZES = (len(KINDS), *[3] * len(LABELERS), 128, 96, 32)


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's accuracy when it does not abstain, and the span classifier's coefficients."""

    reliabilities: dict[str, float]
    coefficients: list[float]


def fit_span_model(
    df: DataFrame, candidates: str = "candidates", max_training_spans: int = 20_000
) -> SpanModel:
    """Fit a span model on a ``candidate_spans`` column, ignoring other columns.

    Reliabilities are estimated from counts of the 3^5 vote patterns over all distinct candidates, so
    duplicate passages count once. The classifier is fitted on at most ``max_training_spans``
    candidates, sampled by hash. If there are no candidates, it accepts no spans.
    """
    span = col("span")
    spans = df.select(explode(candidates).alias("span"))
    sample_key = xxhash64(
        *(span[field] for field in ("kind", "before", "value", "after"))
    )
    featurized = spans.select(
        sample_key, array(*_labeler_votes(span)), _features(span)
    ).toDF("draw", "votes", "features")
    with ScratchTables() as scratch:
        examples = scratch.store(featurized.distinct())
        patterns = (
            examples.groupBy("votes")
            .count()
            .orderBy("votes")
            .limit(3 ** len(LABELERS))
            .toArrow()
        )
        sample = bounded_sample(examples, col("draw"), max_training_spans)

    counts = patterns["count"].to_numpy()
    reliabilities = estimate_reliabilities(
        _lists_to_matrix(patterns["votes"], len(LABELERS)), counts
    )
    votes = _lists_to_matrix(sample["votes"], len(LABELERS))
    # Most text is not personal data, so treat spans with no positive votes as negative examples.
    labels = _posterior(votes, reliabilities) * (votes > 0).any(1)
    features = np.zeros((len(sample), sum(_FEATURE_SIZES)))
    np.put_along_axis(
        features, _lists_to_matrix(sample["features"], len(_FEATURE_SIZES)), 1, axis=1
    )
    coefficients = fit_logistic(features, labels)
    return SpanModel(dict(zip(LABELERS, reliabilities.tolist())), coefficients.tolist())


def detect_personal_spans(
    model: SpanModel, candidates: Column | str = "candidates", threshold: float = 0.5
) -> Column:
    """Return all base spans, plus proposed spans whose probability exceeds ``threshold``.

    The result is an array of structs (``kind``, ``start``, ``end``, ``base``, ``probability``), ordered
    by kind and start. Spans of different kinds may overlap. Texts with no spans, including null and
    empty texts, yield an empty array. Rows are scored independently, so equal texts yield equal spans.
    """
    coefficients = expr(f"array({', '.join(map(double, model.coefficients))})")

    def score_span(span: Column) -> Column:
        log_odds = aggregate(
            _features(span), lit(0.0), lambda acc, index: acc + coefficients[index]
        )
        span_fields = (span[field].alias(field) for field in ("kind", "start", "end"))
        probability = 1 / (1 + exp(-log_odds))
        return struct(
            *span_fields,
            (span["origin"] == BASE).alias("base"),
            probability.alias("probability"),
        )

    scored_spans = transform(
        F.filter(candidates, lambda span: span["origin"] != FAILED), score_span
    )
    return F.filter(
        scored_spans, lambda span: span["base"] | (span["probability"] > threshold)
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans merge and use the first span's tag."""

    @arrow_udf("string")
    def replace(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return replace(make_valid_utf8(text), spans)


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy from vote pattern counts using expectation-maximisation.

    Assumes independent labeler errors, accuracy no worse than chance, and equal class priors, so a
    vote carries no information about its labeler's accuracy when all other labelers abstain.
    """
    reliabilities = np.full(patterns.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_EM_STEPS):
        posterior = _posterior(patterns, reliabilities)[:, None]
        expected_correct = counts @ (
            (patterns > 0) * posterior + (patterns < 0) * (1 - posterior)
        )
        reliabilities = np.maximum(
            (expected_correct + _PRIOR_RIGHT)
            / (counts @ (patterns != 0) + _PRIOR_VOTES),
            0.5,
        )
    return reliabilities


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _labeler_votes(span: Column) -> list[Column]:
    return [labeler(span) for labeler in LABELERS.values()]


def _features(span: Column) -> Column:
    """Return the indices of a span's active one-hot features, one per feature group."""
    shape = span["value"]
    for pattern, symbol in (
        ("[0-9]", "9"),
        (r"\p{Ll}+", "a"),
        (r"\p{Lu}+", "A"),
        ("[9aA]{20,}", "x"),
    ):
        shape = regexp_replace(shape, pattern, symbol)
    string_features = [
        shape,
        regexp_extract(lower(span["before"]), r"(\p{L}+)\P{L}*$", 1),
        regexp_extract(lower(span["after"]), r"\p{L}+", 0),
    ]
    values = [
        array_position(lit(list(KINDS)), span["kind"]),
        *_labeler_votes(span),
        *(xxhash64(span["kind"], feature) for feature in string_features),
    ]
    offsets = np.cumsum([0, *_FEATURE_SIZES]).tolist()
    indices = (
        offset + pmod(value, lit(size))
        for offset, value, size in zip(offsets, values, _FEATURE_SIZES)
    )
    return array(*(index.cast("int") for index in indices))


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in sorted(spans or [], key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
