"""Test that jobs using salting, row numbering or iteration match their reference SQL after shuffle output loss."""

import pytest

from meterloom.jobs.catalog import JOBS
from tests.comparison import assert_same_rows, run_sql, load_reference_sql
from tests.lost_shuffles import run_with_shuffle_recovery


@pytest.mark.parametrize(
    "job", ["node_quality_checks", "missing_hours_ranking", "grid_islands"]
)
def test_result_matches_reference_sql_after_shuffle_output_loss(
    spark, rough_dir, as_if_large, job
):
    result = run_with_shuffle_recovery(
        spark, lambda: JOBS[job](spark, rough_dir).toArrow()
    )
    assert_same_rows(result, run_sql(rough_dir, load_reference_sql(job)))
