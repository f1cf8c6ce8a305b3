"""End-to-end tests for the corpus pipeline. The toxic terms and email address are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from meterloom.cli import main
from meterloom.jobs.catalog import discover_jobs
from meterloom.llm import jobs
from meterloom.llm.tables import read_table
from meterloom.operators.lineage import stage
from tests.llm.corpus import generate_text, with_conflicting_columns


def test_each_stage_removes_only_expected_documents(spark, corpus_dir, rng):
    item = generate_text(rng, 30)
    original = generate_text(rng, 3_000)
    texts = {
        n: generate_text(rng, 50) + " zonkhead grubwit" * (n < 40) for n in range(200)
    }
    texts |= {
        200: original,
        201: original,
        202: f"{original} more",
        203: f"{generate_text(rng, 50)} {item}",
        204: None,
    }
    texts[205] = "write to kim.lo@example.com"
    rows = [(n, text, None, ("a", "b", None)[n % 3], None) for n, text in texts.items()]
    labels = [(n, None, int(n < 40)) for n in range(203)]
    data_dir = corpus_dir(
        documents=[*rows, rows[50]], labels=labels, benchmark=[(1, item)]
    )

    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    removed_ids, expected_dtypes = [], docs.dtypes
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stage(transform(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        removed_ids.append(
            sorted(
                doc_id
                for (doc_id,) in input_docs.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )
    assert removed_ids == [list(range(40)), [50, 201, 202], [203], []]
    cleaned_texts = {row.doc_id: row.text for row in docs.collect()}
    assert cleaned_texts == {n: texts[n] for n in cleaned_texts} | {
        205: "write to [EMAIL]"
    }

    mix = corpus_pipeline.run(spark, data_dir).collect()
    word_counts = Counter()
    assert all(
        row.text == cleaned_texts[row.doc_id] and row.n_chars == len(row.text or "")
        for row in mix
    )
    for row in mix:
        word_counts[row.source] += len((row.text or "").split())
    words_per_weight = (
        sum(len((text or "").split()) for text in cleaned_texts.values()) / 6
    )
    assert [word_counts["a"], word_counts["b"]] == pytest.approx(
        [words_per_weight, 2 * words_per_weight], abs=25
    )


@pytest.mark.parametrize("job", [*discover_jobs(jobs).values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_job_runs_from_cli(spark, corpus_dir, out_dir):
    data_dir = corpus_dir(pages=[(1, "u", "<p>Text")])
    assert main(["page_texts", data_dir, "--save", out_dir], discover_jobs(jobs)) == 0
    assert spark.read.parquet(out_dir).collect() == [(1, "u", "Text", 4)]
