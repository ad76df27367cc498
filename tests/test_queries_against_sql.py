"""Check that every exact query returns the same rows as its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tailrace.crosscheck import find_sql_files
from tailrace.query_index import discover_queries
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
EXACT_QUERIES = [name for name in QUERIES if name in find_sql_files()]


@pytest.fixture(scope="module", params=["supplied", "awkward"])
def data_dir(request, data_root, awkward_inputs) -> str:
    return (
        str(data_root / "sf0.01")
        if request.param == "supplied"
        else awkward_inputs.folder
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Submit the selected queries ahead of their tests and yield futures keyed by query name.

    Running the queries sequentially would leave most cores idle.
    """
    items = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in items)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda name: QUERIES[name](spark, data_dir).toArrow(), name)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_matches_sql(results[name].result(), name, data_dir)
