"""Tests that every job matches its reference SQL, if it has any, and handles empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.support.compare import assert_matches_sql
from tests.support.tables import InputTables
from weekbeat.jobs import all_jobs, load_reference_sql

JOBS = all_jobs()
EMPTY_INPUT_ROW_COUNTS = {"approx_headline_counts": 1, "rejection_odds_model": 4}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_tables = InputTables(tmp_path_factory.mktemp("empty"))
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_tables.path}


@pytest.fixture(scope="module")
def runs(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the jobs for the selected tests concurrently, since a single job leaves cores idle."""

    def run_job(job: str, inputs: str) -> DataFrame:
        return JOBS[job](spark, folders[inputs]).checkpoint()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["inputs"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", [name for name in JOBS if load_reference_sql(name)])
def test_job_matches_reference_sql(runs, folders, job, inputs):
    assert_matches_sql(runs[job, inputs].result(), job, folders[inputs])


@pytest.mark.parametrize("inputs", ["empty"])
@pytest.mark.parametrize("job", [name for name in JOBS if not load_reference_sql(name)])
def test_job_without_reference_sql_handles_empty_input(runs, job, inputs):
    assert runs[job, inputs].result().count() == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
