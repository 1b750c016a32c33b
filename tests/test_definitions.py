"""Test that every job with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from funnelscope.catalog import jobs
from funnelscope.definitions import list_defined_jobs
from tests.support.compare import assert_matches_sql_definition


@pytest.fixture(scope="module")
def comparisons(request, spark, shuffling, awkward, sample, empty):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    scenarios = {
        "awkward": (shuffling, awkward),
        "sample": (spark, sample),
        "empty": (spark, empty),
    }
    catalog = jobs()

    def run_comparison(warehouse, job):
        session, source = scenarios[warehouse]
        assert_matches_sql_definition(catalog[job](session, source), source, job)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        item.name: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list_defined_jobs())
@pytest.mark.parametrize("warehouse", ["awkward", "sample", "empty"])
def test_job_matches_sql_definition(request, comparisons, warehouse, job):
    comparisons[request.node.name].result()
