"""Compare each exact job with its reference SQL on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewood.catalog import get_table_jobs
from tablewood.plans.incidents import sql as incident_sql
from tablewood.plans.lookups import sql as lookup_sql
from tablewood.plans.passengers import sql as passenger_sql
from tablewood.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

JOBS = get_table_jobs()
REFERENCE_QUERIES = {
    name: getattr(module, name.upper())
    for module in (passenger_sql, incident_sql, lookup_sql, streaming_sql)
    for name in JOBS
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(spark, request, folder):
    """Run the selected comparisons concurrently, since query planning dominates on small tables."""

    def compare(name):
        assert_matches_sql(JOBS[name](spark, folder), folder, REFERENCE_QUERIES[name])

    tests = (item for item in request.session.items if item.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in selected_jobs}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
