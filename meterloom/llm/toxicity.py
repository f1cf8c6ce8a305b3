"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Each text is lowercased and represented by binary features, one per hashed n-gram. Each feature is scaled by the log
ratio of its frequency in toxic and non-toxic texts, and a logistic regression is fitted on the most informative
ones. Features are not normalised by length, so a toxic passage weighs as much in a long text as in a short one.

Training reads a bounded sample of the labelled documents. Scoring is a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, log, struct, xxhash64

from meterloom.llm.arrays import (
    HASH_MULTIPLIER,
    to_code_points,
    pieces,
    find_run_starts,
    decode_strings,
)
from meterloom.llm.logistic import fit_logistic, sigmoid
from meterloom.llm.tables import null_to_empty
from meterloom.operators.lineage import stage

THRESHOLD = 0.3
MAX_EXAMPLES = 40_000
MAX_FEATURES = 8_192

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 7
_BUCKET_BITS = 22
_CHARS_AT_ONCE = 1 << 19
_SMOOTHING = 1.0
_PENALTY = 1.0


def _buckets(
    code_points: np.ndarray, text_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and n-gram hash bucket at every position, once per n-gram length.

    The trailing ``code_points`` are only used to complete n-grams. N-grams that cross a boundary in ``text_ends``
    are assigned to bucket 0, which is never a feature.
    """
    size = len(code_points) - _LONGEST_GRAM
    text_indices = np.repeat(
        np.arange(len(text_ends)), np.diff(np.clip(text_ends, 0, size), prepend=0)
    )
    hashes = np.zeros(size, np.uint64)
    boundary_positions = np.empty(0, int)
    for n in range(1, _LONGEST_GRAM + 1):
        hashes += code_points[n - 1 : n - 1 + size]
        hashes *= np.uint64(HASH_MULTIPLIER)
        if n >= _SHORTEST_GRAM:
            buckets = (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
            buckets[boundary_positions] = 0
            yield text_indices, buckets
        boundary_positions = np.append(
            boundary_positions, text_ends[(n <= text_ends) & (text_ends < size + n)] - n
        )


def _extract_text_buckets(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, bucket) pairs, optionally filtered by ``bucket_mask``.

    Whitespace is collapsed and each text is padded with a space on both sides. Hashing is chunked to bound memory.
    """
    padded = [f" {' '.join(text.lower().split())} " for text in decode_strings(texts)]
    code_points = to_code_points("".join(padded) + " " * _LONGEST_GRAM)
    ends = np.cumsum([len(text) for text in padded])
    keys = np.empty(0, np.int64)
    for start in range(0, ends[-1], _CHARS_AT_ONCE):
        chunk = code_points[start : start + _CHARS_AT_ONCE + _LONGEST_GRAM].astype(
            np.uint64
        )
        key_arrays = [keys]
        for text_indices, buckets in _buckets(chunk, ends - start):
            matches = (
                slice(None)
                if bucket_mask is None
                else np.flatnonzero(bucket_mask.take(buckets))
            )
            key_arrays.append(text_indices[matches] << _BUCKET_BITS | buckets[matches])
        keys = np.sort(np.concatenate(key_arrays))
        keys = keys[find_run_starts(keys)]
    return keys >> _BUCKET_BITS, keys & ((1 << _BUCKET_BITS) - 1)


class _FeatureFinder:
    """Extracts (text index, feature index) pairs from texts, given a sorted array of feature buckets."""

    def __init__(self, buckets: np.ndarray):
        self._buckets = buckets
        self._is_feature = np.zeros(1 << _BUCKET_BITS, bool)
        self._is_feature[buckets] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_indices, buckets = _extract_text_buckets(texts, self._is_feature)
        return text_indices, np.searchsorted(self._buckets, buckets)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the selected feature buckets, their log-odds weights and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 << _BUCKET_BITS, np.int32)
    for batch in pieces(batches, "text"):
        text_indices, buckets = _extract_text_buckets(batch["text"])
        np.add.at(
            counts, 2 * buckets + batch["toxic"].to_numpy()[text_indices], np.int32(1)
        )
    clean, toxic = counts[::2], counts[1::2]
    seen_buckets = np.flatnonzero(clean[1:] + toxic[1:]) + 1
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "clean": clean[seen_buckets],
            "toxic": toxic[seen_buckets],
        }
    )


def compute_log_count_ratios(examples: DataFrame, max_features: int) -> DataFrame:
    """Compute the log-count ``ratio`` of the most informative buckets from ``text`` and ``toxic`` examples."""
    counts = examples.mapInArrow(_count_buckets, "bucket bigint, clean int, toxic int")
    counts = stage(
        counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = (
        (total or 0) + 1 for total in counts.agg(F.sum("clean"), F.sum("toxic")).first()
    )
    # Smooth in proportion to the class totals, so that an n-gram without evidence has a log ratio of 0.
    prior = 2 * _SMOOTHING / (total_clean + total_toxic)
    clean = col("clean") + prior * total_clean
    toxic = col("toxic") + prior * total_toxic
    ratio = log((toxic / total_toxic) / (clean / total_clean))
    pooled_rate = (clean + toxic) / (total_clean + total_toxic)
    divergence = toxic * log(toxic / total_toxic / pooled_rate) + clean * log(
        clean / total_clean / pooled_rate
    )
    ranked = counts.orderBy((divergence * F.abs(ratio)).desc(), "bucket")
    return ranked.limit(max_features).select("bucket", ratio.alias("ratio"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, with their ``text`` and ``toxic`` label."""
    labelled = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labelled = labelled.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled = labelled.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples = docs.select("doc_id", null_to_empty("text")).join(
        broadcast(sampled), "doc_id"
    )
    return stage(examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train on up to ``max_examples`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Examples are deduplicated by id and are toxic if any of their labels is; null ids are ignored. Only feature
    lists (at most ``max_features`` long) are collected, not texts. Without examples, every text scores 0.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    ratios = (
        compute_log_count_ratios(examples, max_features).toArrow().sort_by("bucket")
    )
    buckets = ratios["bucket"].to_numpy()

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_features = _FeatureFinder(buckets)
        for batch in pieces(batches, "text"):
            text_indices, features = find_features(batch["text"])
            offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            feature_lists = pa.ListArray.from_arrays(offsets, features.astype(np.int32))
            yield batch.drop_columns("text").append_column("features", feature_lists)

    train_data = examples.mapInArrow(
        extract_features, examples.drop("text").schema.toDDL() + ", features array<int>"
    )
    train_data = train_data.toArrow().sort_by("doc_id")
    if not len(train_data):
        return ToxicityModel(buckets, np.zeros(0), -np.inf)
    feature_lists = train_data["features"].combine_chunks()
    row_idx = feature_lists.value_parent_indices().to_numpy()
    col_idx = feature_lists.flatten().to_numpy().astype(np.intp)
    params = fit_logistic(
        row_idx,
        col_idx,
        train_data["toxic"].to_numpy(),
        ratios["ratio"].to_numpy(),
        _PENALTY,
    )
    return ToxicityModel(buckets, *params)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the whole text is toxic. Null text is treated as empty."""

    def score_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find_features = _FeatureFinder(model.buckets)
        for batch in pieces(
            (pa.record_batch({"text": texts}) for texts in text_batches), "text"
        ):
            text_indices, features = find_features(batch["text"])
            yield pa.array(
                sigmoid(
                    model.intercept
                    + np.bincount(text_indices, model.weights[features], len(batch))
                )
            )

    return docs.withColumn(
        "score", arrow_udf(score_batches, "double")(null_to_empty("text"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")
