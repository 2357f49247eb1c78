"""Test each job against an independent DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.statements import REFERENCE_QUERIES

# Fixture names for each scenario's Spark session and data directory.
SCENARIOS = {
    "given": ("spark", "medium_dir"),
    "awkward": ("cramped_spark", "awkward_dir"),
    "degenerate": ("spark", "degenerate_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def outcomes(request):
    """Yield a future of (actual, expected) results per selected job; small jobs finish faster when run concurrently."""
    session, data_dir = map(request.getfixturevalue, SCENARIOS[request.param])
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job_and_query(job):
        return job(session, data_dir).toArrow(), run_sql(
            REFERENCE_QUERIES[job], data_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {
        case["job"]: pool.submit(run_job_and_query, case["job"])
        for case in cases
        if case["outcomes"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(outcomes, job):
    assert_same_rows(*outcomes[job].result())
