"""Tests that each job's output matches its reference SQL on sample, very dirty and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterloom.jobs.catalog import JOBS
from tests.comparison import assert_same_rows, run_sql, load_reference_sql


@pytest.fixture(scope="module")
def data_dirs(samples, rough_dir, empty_dir):
    return {"sample": str(samples / "sf0.01"), "rough": rough_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield futures for the selected jobs, run concurrently because one small job leaves most cores idle."""

    def run_job(data, job):
        return JOBS[job](spark, data_dirs[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {(case["data"], case["job"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("data", ["sample", "rough", "empty"])
def test_job_matches_reference_sql(results, data_dirs, data, job):
    result = results[data, job].result()
    assert result.num_rows > 0 or data == "empty"
    if load_reference_sql(job):
        assert_same_rows(result, run_sql(data_dirs[data], load_reference_sql(job)))
