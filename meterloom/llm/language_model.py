"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted sum of a uniform estimate and the maximum-likelihood estimates of each
order. The weights depend on the token's *bucket*: the length of its longest context seen in training, and the
log2 bin of that context's count. They are fitted by expectation-maximisation (EM) on a deleted split of the
training documents, using counts from the retained split. Scoring then uses counts from all training documents.

No n-grams are pruned. The count tables stay distributed, and only the weights are collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from meterloom.functions.numbers import is_true
from meterloom.llm.ngram_counts import (
    BLOCK_BYTES,
    DELETED,
    RETAINED,
    UNSEEN,
    Block,
    NgramCounts,
    Totals,
    count_ngrams,
)
from meterloom.llm.tables import null_to_empty

NGRAM_ORDER = 3

_DELETED_SPLIT_MODULUS = 10
_BUCKETS_PER_ORDER = 64
# Quantisation levels per power of two. Grouping deleted-split tokens by quantised estimates bounds the rows per bucket.
_LEVELS_PER_BIT = 2
_MAX_STEPS, _TOLERANCE = 200, 1e-6


def _compute_ml_estimates(
    block: Block, count_lookups: pa.Table, totals: Totals, order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each order (0 for an unseen context)."""
    context_counts = np.full(block.lengths.sum(), float(totals.tokens))
    buckets = np.zeros(len(context_counts), np.int32)
    estimates = []
    for n, counts in enumerate(block.counts(count_lookups, order), 1):
        buckets = np.where(
            context_counts > 0,
            n * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            buckets,
        )
        estimates.append(counts / np.maximum(context_counts, 1))
        # Every word is followed by a token, so an n-gram's context count equals its occurrence count.
        context_counts = block.previous(counts, totals.documents)
    return buckets, estimates


def fit_mixture_weights(estimates: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit a mixture weight for each column of ``estimates`` by EM, weighting the rows by ``token_counts``.

    Each column gets a pseudocount of one so that no weight becomes zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_MAX_STEPS):
        expected_counts = 1 + weights * (
            (token_counts / (estimates @ weights)) @ estimates
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _fit_bucket_weights(
    ngram_counts: NgramCounts, order: int
) -> dict[int, list[float]]:
    """Fit weights for each bucket in the deleted split, listed from the uniform estimate to the highest order."""
    totals = ngram_counts.totals(RETAINED)
    estimate_columns = [f"estimate_{n}" for n in range(1, order + 1)]

    def build_histogram(blocks: pa.Table, count_lookups: pa.Table) -> pa.Table:
        buckets, estimates = _compute_ml_estimates(
            Block(*blocks.to_pylist()), count_lookups, totals, order
        )
        with np.errstate(divide="ignore"):
            quantised = [
                np.exp2(np.rint(np.log2(estimate) * _LEVELS_PER_BIT) / _LEVELS_PER_BIT)
                for estimate in estimates
            ]
        tokens = pa.table([buckets, *quantised], ["bucket", *estimate_columns])
        return tokens.group_by(tokens.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )

    def fit_bucket(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by([(name, "ascending") for name in estimate_columns])
        bucket = bins["bucket"][0].as_py()
        ml_estimates = [
            bins[name].to_numpy()
            for name in estimate_columns[: bucket // _BUCKETS_PER_ORDER]
        ]
        estimates = np.column_stack(
            [np.full(len(bins), 1 / (totals.vocabulary + 1)), *ml_estimates]
        )
        return pa.table(
            {
                "bucket": [bucket],
                "weights": [fit_mixture_weights(estimates, bins["tokens"].to_numpy())],
            }
        )

    deleted_blocks = ngram_counts.blocks.filter(col("part") == DELETED).groupBy("block")
    schema = ", ".join(
        [
            "bucket int",
            *(f"{name} double" for name in estimate_columns),
            "count_all bigint",
        ]
    )
    histogram = deleted_blocks.cogroup(
        ngram_counts.answers(RETAINED).groupBy("asked")
    ).applyInArrow(build_histogram, schema)
    histogram = histogram.groupBy("bucket", *estimate_columns).agg(
        F.sum("count_all").alias("tokens")
    )
    return dict(
        histogram.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
        .collect()
    )


def _build_weight_table(
    bucket_weights: dict[int, list[float]], order: int
) -> np.ndarray:
    """Build a weight lookup table indexed by order and bucket.

    An unfitted bucket falls back to the nearest fitted bucket of the same order, or to uniform weights.
    """
    table = np.zeros((order + 1, (order + 1) * _BUCKETS_PER_ORDER))
    for bucket in range(table.shape[1]):
        n = bucket // _BUCKETS_PER_ORDER
        neighbours = sorted(
            (abs(other - bucket), other)
            for other in bucket_weights
            if other // _BUCKETS_PER_ORDER == n
        )
        table[: n + 1, bucket] = (
            bucket_weights[neighbours[0][1]] if neighbours else 1 / (n + 1)
        )
    return table


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = NGRAM_ORDER,
    deleted: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    ``deleted`` selects the training documents used to fit the weights; the default is 10%, by hash of ``doc_id``.
    Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities: ``base_score`` (add-one unigram baseline) and the model's ``score``.
    Training documents score far higher because the counts include their own n-grams, so compare only held-out scores.

    Null or empty text is treated as a single end token. Duplicate rows are counted and scored separately. All
    out-of-vocabulary words share one vocabulary entry, so every score is 0 when there is no training text.
    """
    deleted = (
        xxhash64("doc_id") % _DELETED_SPLIT_MODULUS == 0 if deleted is None else deleted
    )
    split = when(is_true(held_out), UNSEEN).when(deleted, DELETED).otherwise(RETAINED)
    ngram_counts = count_ngrams(
        docs.select("doc_id", split.alias("part"), null_to_empty("text")),
        order,
        block_bytes,
    )
    weights = _build_weight_table(_fit_bucket_weights(ngram_counts, order), order)
    totals = ngram_counts.totals(DELETED)

    def score_block(blocks: pa.Table, count_lookups: pa.Table) -> pa.Table:
        block = Block(*blocks.to_pylist())
        buckets, estimates = _compute_ml_estimates(block, count_lookups, totals, order)
        interpolated_probs = weights[0][buckets] / (totals.vocabulary + 1)
        for order_weights, estimate in zip(weights[1:], estimates):
            interpolated_probs += order_weights[buckets] * estimate
        add_one_probs = (np.rint(estimates[0] * totals.tokens) + 1) / (
            totals.tokens + totals.vocabulary + 1
        )
        return pa.table(
            {
                "doc_id": pa.array(block.doc_ids, pa.int64()),
                "held_out": pa.repeat(block.part == UNSEEN, len(block.doc_ids)),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(
                    estimates[0] > 0, block.firsts, dtype=np.int64
                ),
                "train_tokens": pa.repeat(totals.tokens, len(block.doc_ids)),
                "base_score": np.add.reduceat(np.log10(add_one_probs), block.firsts),
                "score": np.add.reduceat(np.log10(interpolated_probs), block.firsts),
            }
        )

    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    )
    blocks_with_counts = ngram_counts.blocks.groupBy("block").cogroup(
        ngram_counts.answers(DELETED).groupBy("asked")
    )
    return blocks_with_counts.applyInArrow(score_block, schema)
