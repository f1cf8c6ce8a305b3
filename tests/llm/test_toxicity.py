"""Tests for the toxicity classifier, evaluated on held-out labels. The insults are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from meterloom.llm import jobs, toxicity
from meterloom.llm.arrays import HASH_MULTIPLIER
from meterloom.llm.logistic import fit_logistic, sigmoid
from meterloom.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

INSULTS = ["zonkhead", "grubwit", "flumpnose"]


def generate_labelled_documents(rng, num_docs):
    """Return document rows and label rows, with insults in every fifth document."""
    texts = [
        " ".join(
            [
                generate_text(rng, 40),
                *rng.sample(INSULTS, 2 * (n % 5 == 0)),
                generate_text(rng, 9),
            ]
        )
        for n in range(num_docs)
    ]
    return list(enumerate(texts)), [(n, None, int(n % 5 == 0)) for n in range(num_docs)]


def reference_buckets(text):
    padded = f" {' '.join((text or '').lower().split())} "
    ngrams = (
        padded[start : start + n]
        for n in range(3, 8)
        for start in range(len(padded) - n + 1)
    )
    return {
        sum(ord(char) * HASH_MULTIPLIER**power for power, char in enumerate(g[::-1], 1))
        % 2**64
        >> 42
        for g in ngrams
    }


@pytest.mark.parametrize("chars_at_once", [1, 5, 64, 10_000])
def test_ngram_buckets_match_reference_across_chunk_boundaries(
    rng, monkeypatch, chars_at_once
):
    monkeypatch.setattr(toxicity, "_CHARS_AT_ONCE", chars_at_once)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 60), "", generate_text(rng, 3)]
    actual = [
        (index, bucket)
        for index, bucket in zip(*toxicity._extract_text_buckets(pa.array(texts)))
        if bucket
    ]
    assert actual == [
        (index, bucket)
        for index, text in enumerate(texts)
        for bucket in sorted(reference_buckets(text))
    ]


def test_logistic_regression_recovers_positive_rate_per_group():
    targets = np.array([1, 1, 1, 0, 1, 0, 0, 0, 0])
    weights, intercept = fit_logistic(
        np.arange(4), np.zeros(4, int), targets, np.array([2.0]), penalty=1e-6
    )
    assert sigmoid(intercept + np.array([weights[0], 0])) == pytest.approx(
        [0.75, 0.2], abs=1e-3
    )


def test_held_out_precision_and_recall_on_sample_corpus(spark, samples):
    sample_dir = str(samples / "sf0.1")
    held_out_df = (
        jobs.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    true_pos, predicted_pos, actual_pos = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_pos / predicted_pos > 0.95 and true_pos / actual_pos > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, rng):
    docs, labels = generate_labelled_documents(rng, 400)
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(400)]
    corrupted_labels = [(n, None, toxic ^ held_out[n]) for n, _, toxic in labels] + [
        (None, 1, 1),
        (1, 1, None),
        (999, 1, 1),
    ]
    scored = sorted(
        jobs.toxicity_scores(
            spark, corpus_dir(documents=docs, labels=corrupted_labels * 2)
        ).collect()
    )
    assert [(row.held_out, row.predicted) for row in scored] == [
        (held_out[n], toxic) for n, _, toxic in labels
    ]


def test_scores_use_full_text_and_are_independent_of_partitioning(spark, rng):
    docs, labels = generate_labelled_documents(rng, 600)
    model = toxicity.train_toxicity_model(
        table(spark, "documents", docs), table(spark, "labels", labels), 500, 100
    )
    long_text = generate_text(rng, 50_000)
    non_toxic_texts = [*EDGE_CASE_TEXTS, "zonk", "head", long_text]
    df = with_conflicting_columns(
        documents(spark, [*non_toxic_texts, f"{long_text} ZONKHEAD, Grubwit"])
    )
    single_partition, multi_partition = (
        sorted(toxicity.score_toxicity(df.repartition(n), model).collect())
        for n in (1, 20)
    )
    assert (
        single_partition == multi_partition
        and single_partition[0].score == single_partition[1].score
    )
    assert sorted(toxicity.drop_toxic(df, model).collect()) == sorted(df.collect())[:-1]


@pytest.mark.parametrize("labels", [[], [(0, 1, 0), (1, 1, 0)]])
def test_drops_nothing_when_trained_without_toxic_examples(spark, labels):
    docs = documents(spark, ["some text", None])
    assert (
        toxicity.drop_toxic(
            docs, toxicity.train_toxicity_model(docs, table(spark, "labels", labels))
        ).count()
        == 2
    )
