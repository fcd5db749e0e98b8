"""Compare every job that has an exact result with its SQL or Python reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from coursekeep.vendors import KINDS
from tests import sample_jobs
from tests.comparing import (
    assert_same_rows,
    compute_expected_rows,
    has_expected_rows,
    collect_rows,
)

JOBS = {name: job for name, job in sample_jobs.JOBS.items() if has_expected_rows(name)}
MAX_CONCURRENT_JOBS = 4
# Single-kind ingestion fails on an active lock, and some locks in the corrupted tables last decades.
FUTURE_TIME_OVERRIDES = {
    f"{kind}_ingestion": dict(now=datetime(2100, 1, 1)) for kind in KINDS
}


@pytest.fixture(scope="module")
def cases(spark, sample_tables, as_if_huge, odd_tables):
    return {
        "sample": (spark, sample_tables),
        "odd_and_as_if_huge": (as_if_huge, odd_tables),
    }


@pytest.fixture(scope="module")
def results(request, cases):
    """Start the selected tests' jobs concurrently, since one small job leaves most cores idle."""

    def run_job(case, name):
        session, tables = cases[case]
        return collect_rows(
            JOBS[name](session, tables.folder, **FUTURE_TIME_OVERRIDES.get(name, {}))
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (params["case"], params["name"]): pool.submit(run_job, **params)
        for params in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("case", ["sample", "odd_and_as_if_huge"])
def test_job_returns_expected_rows(cases, results, case, name):
    _, tables = cases[case]
    expected = compute_expected_rows(name, tables)
    assert expected, "the input must give the job something to return"
    assert_same_rows(results[case, name].result(), expected)
