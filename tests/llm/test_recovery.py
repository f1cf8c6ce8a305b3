"""Tests that shuffle-heavy jobs return identical results when shuffle outputs are lost mid-run."""

import pytest

from meterloom.llm import jobs
from tests.lost_shuffles import run_with_shuffle_recovery


@pytest.mark.parametrize(
    "job",
    [
        jobs.chat_digests,
        jobs.source_mix,
        jobs.repeated_passages,
        jobs.language_model_scores,
        jobs.near_duplicates,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, samples, job):
    def run_job():
        return sorted(job(spark, str(samples / "sf0.01")).collect())

    assert run_with_shuffle_recovery(spark, run_job) == run_job()
