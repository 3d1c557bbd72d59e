"""Tests that jobs match their reference SQL and that every job handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from geocensus.jobs import get_jobs
from geocensus.statements import has_statement
from tests import country
from tests.comparing import assert_same_rows, run_reference_sql

JOBS = get_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]
EMPTY_INPUT_ROW_COUNTS = {
    "full_release": 5,
    "full_release_from_files": 5,
    "name_profile": 8,
    "rebase_population": 1,
}


@pytest.fixture(scope="module")
def started_jobs():
    with ThreadPoolExecutor(4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_on(request, started_jobs):
    """Return a function that fetches the job result for the current test case.

    Small jobs spend most of their time in query planning, so the jobs for all selected cases of a test run concurrently.
    """
    pool, futures = started_jobs

    def get_result(session, data_dir):
        for item in request.session.items:
            if item.function is request.function and item not in futures:
                job = JOBS[item.callspec.params["name"]]
                futures[item] = pool.submit(
                    lambda job=job: job(session, data_dir).toArrow()
                )
        return futures[request.node].result()

    return get_result


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return country.write_tables(tmp_path_factory.mktemp("empty"), {"name_rules": []})


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_sample_data(spark, result_on, sample_dir, name):
    assert_same_rows(result_on(spark, sample_dir), run_reference_sql(name, sample_dir))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_cases(
    shuffling_spark, result_on, awkward_dir, name
):
    expected = run_reference_sql(name, awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(result_on(shuffling_spark, awkward_dir), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_accepts_empty_tables(spark, result_on, empty_dir, name):
    assert result_on(spark, empty_dir).num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
