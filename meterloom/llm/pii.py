"""Detect and redact personally identifiable information (PII) using weak supervision, without labelled data.

Pattern, gazetteer and context labelers vote on candidate spans (``pii_rules``). Expectation-maximisation
estimates each labeler's reliability from their agreement across the corpus. The resulting probabilistic labels
train a span classifier, which also uses features the labelers ignore and makes the final prediction.

Training and inference each take one pass over the texts. Only counts per vote and feature pattern are shuffled
and collected; the number of patterns is bounded by the rules, regardless of corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from meterloom.llm.arrays import decode_strings
from meterloom.llm.logistic import fit_logistic, sigmoid
from meterloom.llm.pii_rules import (
    PII_TYPES,
    LABELERS,
    Candidate,
    Span,
    find_candidates,
    find_high_confidence_spans,
)

# The prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
_MAX_STEPS, _TOLERANCE = 200, 1e-6
_L2_PENALTY = 0.02

_KIND_ORDER = {kind: rank for rank, kind in enumerate(PII_TYPES)}
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "certain": pa.bool_(),
        }
    )
)
_VOTE_COUNTS_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int32()),
        "traits": pa.list_(pa.string()),
        "spans": pa.int64(),
    }
)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(votes: np.ndarray, span_counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns weighted by ``span_counts``.

    Assumes that labelers make independent errors and are no worse than chance.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        pii_probs = sigmoid(votes @ _log_odds(reliabilities))
        expected_correct = (span_counts * pii_probs) @ (votes > 0) + (
            span_counts * (1 - pii_probs)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            span_counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities, previous = np.maximum(estimate, 0.5), reliabilities
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def _build_features(
    kind: str, votes: Sequence[int], span_features: Sequence[str]
) -> list[str]:
    vote_features = [
        f"{labeler}{vote:+d}" for labeler, vote in zip(LABELERS, votes) if vote
    ] or ["no_votes"]
    return [
        *vote_features,
        *(f"{kind}:{feature}" for feature in (*vote_features, *span_features)),
    ]


@dataclass(frozen=True)
class SpanClassifier:
    """Classifies spans by adding learned corrections to the log odds of reliability-weighted labeler votes."""

    reliabilities: dict[str, float]
    weights: dict[str, float]
    intercept: float

    def log_odds(self, candidate: Candidate) -> float:
        """Return the log odds that a candidate is PII."""
        vote_log_odds = (
            _log_odds(np.array(list(self.reliabilities.values()))) @ candidate.votes
        )
        features = _build_features(
            candidate.span.kind, candidate.votes, candidate.traits
        )
        return (
            vote_log_odds
            + self.intercept
            + sum(self.weights.get(feature, 0.0) for feature in features)
        )

    def _accepted(self, text: str) -> list[Span]:
        """Return the candidate spans with a PII probability above 0.5, most probable first."""
        ranked = sorted(
            (-self.log_odds(candidate), candidate.span)
            for candidate in find_candidates(text)
        )
        return [span for neg_log_odds, span in ranked if neg_log_odds < 0]

    def _around(self, text: str, high_confidence_spans: list[Span]) -> list[Span]:
        """Return accepted spans that cover text outside the high-confidence spans and do not start or end inside one.

        A candidate can extend into an adjacent high-confidence span, so the text is also searched with those masked.
        """
        characters = list(text)
        for span in high_confidence_spans:
            characters[span.start : span.end] = "\n" * (span.end - span.start)
        masked_text = "".join(characters)
        interior_offsets = {
            i for span in high_confidence_spans for i in range(span.start + 1, span.end)
        }
        eligible_spans = (
            span
            for span in self._accepted(text)
            if interior_offsets.isdisjoint((span.start, span.end))
        )
        return [
            span
            for span in eligible_spans
            if masked_text[span.start : span.end].strip()
        ] + self._accepted(masked_text)

    def find(self, text: str) -> list[tuple[Span, bool]]:
        """Return ``(span, is_high_confidence)`` pairs for the PII in a text, sorted by start offset and kind.

        High-confidence spans are always included. Accepted candidates are added, most probable first, unless they
        start or end in another. Spans can nest: an email address with accents may contain a match of its ASCII suffix.
        """
        high_confidence_spans = list(find_high_confidence_spans(text))
        detections = [(span, True) for span in high_confidence_spans]
        covered = bytearray(len(text))
        for span in (
            self._around(text, high_confidence_spans)
            if high_confidence_spans
            else self._accepted(text)
        ):
            if not (covered[span.start] or covered[span.end - 1]):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                detections.append((span, False))
        return sorted(
            detections,
            key=lambda detection: (detection[0].start, _KIND_ORDER[detection[0].kind]),
        )

    def redact(self, text: str) -> str:
        """Replace each span with a placeholder such as ``[EMAIL]``. Overlaps merge and use the first span's kind."""
        parts, position = [], 0
        for span, _ in self.find(text):
            if span.start >= position:
                parts += [text[position : span.start], f"[{span.kind.upper()}]"]
            position = max(position, span.end)
        return "".join([*parts, text[position:]])


def _count_vote_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = (text for batch in batches for text in decode_strings(batch["text"]))
    counts = Counter(
        (span.kind, votes, features)
        for text in texts
        for span, votes, features in find_candidates(text)
    )
    rows = [
        dict(zip(_VOTE_COUNTS_SCHEMA.names, (*pattern, count)))
        for pattern, count in counts.items()
    ]
    yield pa.RecordBatch.from_pylist(rows, _VOTE_COUNTS_SCHEMA)


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on all candidate spans in ``docs``. With no candidates, it reduces to a majority vote."""
    counts_df = docs.select("text").mapInArrow(
        _count_vote_patterns, from_arrow_type(pa.struct(_VOTE_COUNTS_SCHEMA))
    )
    rows = sorted(
        counts_df.groupBy("kind", "votes", "traits")
        .agg(F.sum("spans").alias("spans"))
        .collect()
    )
    votes = np.array([row.votes for row in rows], int).reshape(-1, len(LABELERS))
    span_counts = np.array([row.spans for row in rows], float)
    reliabilities = estimate_reliabilities(votes, span_counts)
    vote_log_odds = votes @ _log_odds(reliabilities)

    features = [_build_features(row.kind, row.votes, row.traits) for row in rows]
    feature_names, feature_ids = np.unique(
        np.array([name for row_features in features for name in row_features], str),
        return_inverse=True,
    )
    weights, intercept = fit_logistic(
        example=np.repeat(
            np.arange(len(rows)),
            np.array([len(row_features) for row_features in features], int),
        ),
        feature=feature_ids,
        # Candidates on which every labeler abstains are negative examples.
        targets=sigmoid(vote_log_odds) * votes.any(axis=1),
        scales=np.ones(len(feature_names)),
        penalty=_L2_PENALTY,
        # Log-scale the counts so that repeated boilerplate does not outweigh rare PII types.
        importance=1 + np.log(span_counts),
        offsets=vote_log_odds,
    )
    reliability_by_labeler = dict(zip(LABELERS, reliabilities.tolist()))
    return SpanClassifier(
        reliability_by_labeler,
        dict(zip(feature_names.tolist(), weights.tolist())),
        intercept,
    )


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a ``spans`` column of PII: ``kind``, ``start`` and ``end`` in code points, and a ``certain`` flag.

    ``certain`` marks high-confidence matches. Null and empty texts get an empty array.
    """

    def find(texts: pa.Array) -> pa.Array:
        detections = map(classifier.find, decode_strings(texts))
        return pa.array(
            [
                [(*span, is_high_confidence) for span, is_high_confidence in spans]
                for spans in detections
            ],
            _SPANS_TYPE,
        )

    return docs.withColumn(
        "spans", arrow_udf(find, from_arrow_type(_SPANS_TYPE))("text")
    )


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace PII in the ``text`` column with placeholders, preserving nulls."""

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [classifier.redact(text) for text in decode_strings(texts)]
        return pa.array(
            redacted, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )

    return docs.withColumn("text", arrow_udf(redact, "string")("text"))
