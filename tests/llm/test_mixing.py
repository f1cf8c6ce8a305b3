"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest

from meterloom.llm import jobs, mixing
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    split_words,
)


def weights(spark, **by_source):
    return spark.createDataFrame(
        list(by_source.items()), "source string, weight double"
    )


def test_redistributes_excess_until_no_source_exceeds_cap(
    spark, corpus_dir, as_if_large
):
    # The weights are 1, 2, 3, 1, 2 and the budget is 1,110 words. Source "a" is capped at 30,
    # and "b" exceeds its cap of 540 only after the excess from "a" is redistributed.
    sizes = {"Z": 600, "a": 10, "b": 180, "é": 320, None: 0}
    rows = [
        ("w " * 10, None, source)
        for source, size in sizes.items()
        for _ in range(size // 10)
    ] + [(None,)]
    mix = jobs.source_mix(
        spark, corpus_dir(documents=[(n, *row) for n, row in enumerate(rows)])
    ).collect()
    assert len(mix) == len(rows)
    for source, target in {"Z": 270, "a": 30, "b": 540, "é": 270, None: 0}.items():
        source_rows = [row for row in mix if row.source == source]
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (sizes[source], target)
        }
        assert sum(row.taken for row in source_rows) == target


def test_sampling_is_deterministic_and_within_half_a_document_of_target(spark, rng):
    texts = ["w " * rng.randint(0, 90) for _ in range(20_000)] + EDGE_CASE_TEXTS
    rows = [(n, text, None, rng.choice("aaabc")) for n, text in enumerate(texts)]
    runs = []
    for num_partitions, seed in (3, 1), (5, 1), (3, 2):
        sizes = mixing.compute_document_sizes(
            table(spark, "documents", rows, num_partitions)
        )
        plan = mixing.plan_mix(sizes, weights(spark, a=1.0, b=1.0, c=2.0), seed=seed)
        runs.append(sorted(mixing.with_repetitions(sizes, plan).collect()))
    assert runs[0] == runs[1] != runs[2]
    assert [row.size for row in runs[0]] == [len(split_words(text)) for text in texts]
    for source in "abc":
        source_rows = [row for row in runs[0] if row.source == source]
        assert sum(row.size * row.repetitions for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=45
        )
        full_epochs = source_rows[0].target // source_rows[0].source_size
        assert {row.repetitions for row in source_rows} == {
            full_epochs,
            full_epochs + 1,
        }


def test_mix_repeats_full_rows_up_to_max_epochs(spark):
    rows = [
        (1, "x y", None, "a"),
        (1, "x y", None, "a"),
        (None, "z", None, "a"),
        (2, "not wanted", None, "b"),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    mix = mixing.mix_sources(docs, weights(spark, a=1.0), share=10, max_epochs=2)
    assert mix.columns == docs.columns
    actual = mix.collect()
    assert Counter((row.doc_id, row.epoch) for row in actual) == {
        (1, 1): 2,
        (1, 2): 2,
        (None, 1): 1,
        (None, 2): 1,
    }
    assert all(
        actual[0][name] == name for name in CONFLICTING_COLUMN_NAMES if name != "epoch"
    )


def test_excludes_sources_with_invalid_weights(spark):
    docs = table(
        spark,
        "documents",
        [(n, "word", None, source) for n, source in enumerate("aaaabcde")],
    )
    mix = mixing.mix_sources(
        docs, weights(spark, a=1.0, b=float("nan"), c=float("inf"), d=-1.0, e=None)
    )
    assert Counter(row.source for row in mix.collect()) == {"a": 8}
