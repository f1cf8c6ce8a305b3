"""Tests for language model scoring against an in-memory reference model."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from meterloom.llm import jobs
from meterloom.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def extract_trigrams(text):
    padded = ["", "", *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceTrigramModel:
    """In-memory trigram model that derives a token's bucket and probability estimates from n-gram counts."""

    def __init__(self, texts):
        self.counts = Counter(
            trigram[skip:]
            for text in texts
            for trigram in extract_trigrams(text)
            for skip in range(3)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.uniform = 1 / (1 + sum(len(ngram) == 1 for ngram in self.counts))

    def estimates(self, trigram):
        ngrams = [
            trigram[skip:] for skip in (2, 1, 0) if self.contexts[trigram[skip:-1]]
        ]
        bucket = len(ngrams), self.contexts[ngrams[-1][:-1]].bit_length()
        return bucket, [
            self.uniform,
            *(self.counts[ngram] / self.contexts[ngram[:-1]] for ngram in ngrams),
        ]


def generate_markov_text(rng, length):
    """Generate a list of words from a noisy second-order Markov chain."""
    words = [rng.randrange(30), rng.randrange(30)]
    while len(words) < length:
        words.append(
            (words[-1] + 2 * words[-2]) % 30
            if rng.random() < 0.8
            else rng.randrange(30)
        )
    return [f"W{word}" for word in words]


def test_expectation_maximisation_recovers_known_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    assert fit_mixture_weights(
        components, 1e6 * components @ [0.3, 0.7]
    ) == pytest.approx([0.3, 0.7], abs=1e-3)


def test_scores_match_reference_deleted_interpolation(spark, rng):
    texts = [" ".join(generate_markov_text(rng, 60)) for _ in range(300)]
    texts[-1] = " ".join(rng.sample(texts[-2].split(), 60))
    retained_model = ReferenceTrigramModel(texts[100:250])
    by_bucket = defaultdict(list)
    for trigram in (
        trigram for text in texts[:100] for trigram in extract_trigrams(text)
    ):
        bucket, estimates = retained_model.estimates(trigram)
        by_bucket[bucket].append(estimates)
    weights = {
        bucket: fit_mixture_weights(np.array(rows), np.ones(len(rows)))
        for bucket, rows in by_bucket.items()
    }
    model = ReferenceTrigramModel(texts[:250])

    def log_probability(trigram):
        (order, bits), estimates = model.estimates(trigram)
        _, nearest_bucket = min(
            (abs(bucket[1] - bits), bucket) for bucket in weights if bucket[0] == order
        )
        return math.log10(weights[nearest_bucket] @ estimates)

    docs = with_conflicting_columns(documents(spark, texts))
    doc_id = col("doc_id")
    scored = sorted(
        score_documents(
            docs, doc_id >= 250, deleted=doc_id < 100, block_bytes=5_000
        ).collect()
    )
    # The weights differ slightly because the operator fits them on rounded estimates.
    expected = [sum(map(log_probability, extract_trigrams(text))) for text in texts]
    assert [row.score for row in scored] == pytest.approx(expected, rel=0.02)
    assert sum(row.score for row in scored[250:-1]) > 0.7 * sum(
        row.base_score for row in scored[250:-1]
    )
    assert scored[-1].score < 1.5 * scored[-2].score


def test_counts_and_base_scores_are_exact(spark, corpus_dir, rng):
    texts = (
        [generate_text(rng, rng.randint(1, 40)).title() for _ in range(60)]
        + EDGE_CASE_TEXTS * 3
        + [generate_text(rng, 50_000)]
    )
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in rows
    }
    counts = Counter(
        token
        for doc_id, text in rows
        if not held_out[doc_id]
        for token in tokenize(text)
    )
    scored = jobs.language_model_scores(spark, corpus_dir(documents=rows)).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        token_counts = [counts[token] for token in tokenize(dict(rows)[row.doc_id])]
        assert row[1:5] == (
            held_out[row.doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((n + 1) / (counts.total() + len(counts) + 1))
                for n in token_counts
            )
        )
        assert -math.inf < row.score < 0


def test_scores_are_zero_without_training_data(spark):
    assert score_documents(documents(spark, ["a b"]), lit(True)).collect() == [
        (0, True, 3, 0, 0, 0.0, 0.0)
    ]
