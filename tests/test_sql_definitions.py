"""Check that every report and job with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyworks.catalog import JOBS, REPORTS, get_sql_definition
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in (REPORTS | JOBS).items() if get_sql_definition(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def compare(name: str, dataset: str) -> None:
        query = QUERIES_WITH_SQL[name]
        assert_matches_sql(
            query(spark, data_dirs[dataset]),
            get_sql_definition(query),
            data_dirs[dataset],
        )

    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_result_matches_sql(comparisons, name, data):
    comparisons[name, data].result()
