"""Tests for quality rules and robust distances. Low-quality texts are deliberately corrupted."""

from collections import Counter

import numpy as np
import pytest

from meterloom.llm import jobs, quality
from meterloom.llm.robust_distance import (
    chi_square_quantile,
    fit_robust_estimates,
    with_mahalanobis_distance,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_brute_force(spark, rng):
    texts = [
        "".join(
            rng.choices(
                ["a ", "a ", "é😀 ", "#<\n", "\n", " \r\n"], k=rng.randint(0, 60)
            )
        )
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 40_000) * 2, "x " * 50_000]
    stats = quality.compute_text_statistics(
        with_conflicting_columns(documents(spark, texts))
    ).orderBy("doc_id")
    assert [row[3:8] for row in stats.collect()] == [
        reference_counts(text) for text in texts
    ]


def test_chi_square_quantiles_match_published_values():
    assert [
        chi_square_quantile(0.975, 2),
        chi_square_quantile(0.999, 5),
    ] == pytest.approx([7.378, 20.515], abs=1e-3)


def test_estimates_are_robust_to_20_percent_outliers(spark):
    np_rng = np.random.default_rng(3)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0.2], [0, 0.2, 2]])
    inliers = np_rng.multivariate_normal([5, 0, 1], covariance, 4_000)
    # Each coordinate is within the normal range, so these outliers are detectable only through the correlation.
    outliers = np_rng.normal([6.8, -1.8, 1], 0.5, (1_000, 3))
    points = [("dirty", *point) for point in np.vstack([inliers, outliers]).tolist()]
    points += [("clean", *point) for point in (10 * inliers).tolist()]
    df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)],
        ["n", "group", "x0", "x1", "x2"],
    )
    distances_df = (
        with_mahalanobis_distance(df, fit_robust_estimates(df, [0.01] * 3), 3)
        .orderBy("n")
        .select("distance")
    )
    distances = np.array(distances_df.collect()).ravel()
    assert (
        np.mean(distances[:4_000] > 14) < 0.01
        and np.mean(distances[4_000:5_000] > 14) > 0.97
    )
    centered = inliers - [5, 0, 1]
    expected = np.sum(centered @ np.linalg.inv(covariance) * centered, axis=1)
    assert distances[5_000:] == pytest.approx(expected, rel=0.25, abs=0.3)


def test_documents_are_scored_within_their_peer_group(
    spark, corpus_dir, rng, as_if_large
):
    def make_text():
        return generate_text(rng, rng.randint(80, 400))

    def make_table_text():
        return make_text().replace(" ", " | ")

    valid = [(make_text(), "en", None) for _ in range(80)] + [
        (make_table_text(), "en", "tables") for _ in range(22)
    ]
    valid += [valid[0]] * 100 + [
        (generate_text(rng, 30_000), "en", None),
        (make_text(), None, "rare"),
    ]
    outliers = [
        (make_table_text(), "en", None),
        (make_text().upper(), "en", None),
        (make_text().replace(" ", "### "), None, "rare"),
    ]
    rule_failures = [
        (None, None, None),
        (generate_text(rng, 9), "en", None),
        ("a b c d e " * 3 + generate_text(rng, 59), "en", None),
    ]
    valid.append(("a b c d e " * 3 + generate_text(rng, 60), "en", None))
    rows = [(n, *row) for n, row in enumerate(valid + outliers + rule_failures)]
    results = sorted(jobs.quality_verdicts(spark, corpus_dir(documents=rows)).collect())
    expected = (
        [(False, True)] * len(valid)
        + [(False, False)] * len(outliers)
        + [(True, False)] * len(rule_failures)
    )
    assert [(row.base_failed, row.kept) for row in results] == expected


def test_small_corpus_uses_only_base_rules(spark, rng):
    scored = quality.score_quality(documents(spark, [generate_text(rng, 10), "short"]))
    assert sorted(scored.select("doc_id", "distance", "kept").collect()) == [
        (0, None, True),
        (1, None, False),
    ]


def test_filter_preserves_valid_rows_and_columns(spark, rng):
    valid = [
        (None, generate_text(rng, 12)),
        (1, generate_text(rng, 12), "en", "web"),
    ] * 2
    docs = with_conflicting_columns(
        table(spark, "documents", [*valid, (None, None), (1, "short", "en", "web")])
    )
    filtered = quality.drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert Counter(row[:2] for row in filtered.collect()) == Counter(
        row[:2] for row in valid
    )
