"""Detect personal data (PII) using weak supervision, with no labelled examples.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each (see ``pii_labelers``).
Spark counts each combination of votes and traits across the corpus. The number of combinations is bounded by the
labelers, not by corpus size. The counts are used to estimate labeler reliabilities (see ``label_model``) and derive
soft labels for training the span classifier. Well-formed emails, IPv4 addresses, card numbers and international
phone numbers are always accepted.

Offsets are in code points and end-exclusive. Null or empty text has no spans. Rows are scored independently,
regardless of their ids, and empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat,
    exp,
    explode,
    lit,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from tidebook.llm.label_model import fit_label_model
from tidebook.llm.logistic import fit_logistic
from tidebook.llm.pii_labelers import KINDS, LABELERS, TRAITS, TRIGGERS, candidates
from tidebook.session import materialize

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
            "votes": pa.list_(pa.int8()),
            "traits": pa.list_(pa.int8()),
        }
    )
)
FEATURES = (*LABELERS, *TRAITS, *KINDS)


@dataclass(frozen=True)
class SpanModel:
    """The estimated reliability of each labeler, and the classifier's weight for each of ``FEATURES``."""

    reliabilities: dict[str, float]
    weights: dict[str, float]


def candidate_spans(text: Column | str) -> Column:
    """Return the candidate spans in ``text`` with their votes and traits, ordered by kind and start offset."""

    @arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def extract_candidates(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for kind in KINDS:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, TRIGGERS[kind])
            ).to_pylist():
                spans_by_row[row] += candidates(texts[row].as_py(), kind)
        return pa.array(spans_by_row, _CANDIDATES_TYPE)

    return extract_candidates(text)


def fit_span_model(documents: DataFrame) -> SpanModel:
    """Fit the label model and the classifier on the ``text`` of all documents."""
    return _fit_from_candidates(
        documents.select(candidate_spans("text").alias("candidates"))
    )


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``base`` and ``score``).

    If ``model`` is omitted, one is fitted on these documents in the same pass. Spans of different kinds may overlap.
    """
    candidates_df = documents.select(
        "doc_id", candidate_spans("text").alias("candidates")
    )
    if model is None:
        candidates_df = materialize(candidates_df)
        model = _fit_from_candidates(candidates_df)
    return candidates_df.select(
        "doc_id",
        _filter_accepted_spans(col("candidates"), model, threshold).alias("spans"),
    )


def redact_personal_data(
    documents: DataFrame, model: SpanModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``, merging overlapping spans into one tag.

    Null texts and all other columns are unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    spans = _filter_accepted_spans(
        candidate_spans("text"), model or fit_span_model(documents), threshold
    )
    return documents.withColumn("text", redact("text", spans))


def _span_features(span: Column) -> Column:
    kind_one_hot = array(*((span["kind"] == kind).cast("tinyint") for kind in KINDS))
    return concat(span["votes"], span["traits"], kind_one_hot)


def _fit_from_candidates(candidates_df: DataFrame) -> SpanModel:
    spans = candidates_df.select(explode("candidates").alias("span"))
    pattern_counts = sorted(
        spans.groupBy(_span_features(col("span"))).count().collect()
    )
    features = np.array([pattern for pattern, _ in pattern_counts], float).reshape(
        -1, len(FEATURES)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    label_model = fit_label_model(features[:, : len(LABELERS)], counts)
    weights = fit_logistic(
        features, label_model.positive, np.zeros(len(FEATURES)), counts
    )
    return SpanModel(
        dict(zip(LABELERS, label_model.reliabilities.tolist())),
        dict(zip(FEATURES, weights.tolist())),
    )


def _filter_accepted_spans(
    candidates_col: Column, model: SpanModel, threshold: float
) -> Column:
    weights = lit([model.weights[feature] for feature in FEATURES])

    def score_span(span: Column) -> Column:
        logit = aggregate(
            zip_with(_span_features(span), weights, lambda x, w: x * w),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        fields = (span[name].alias(name) for name in ("kind", "start", "end", "base"))
        return struct(*fields, (1 / (1 + exp(-logit))).alias("score"))

    return F.filter(
        transform(candidates_col, score_span),
        lambda span: span["base"] | (span["score"] > threshold),
    )


def _redact_spans(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
