"""Compare every SQL-expressible query with its reference SQL on the sample and edge-case datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.sql_cases import SQL_BY_QUERY
from tests.support import assert_same_rows, collect_rows, run_duckdb_query


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest, spark) -> Iterator[dict[tuple, Future]]:
    """Run the Spark queries for all selected cases in a thread pool, since query planning dominates their runtime."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }

    def run_query(query, tables):
        return collect_rows(query(spark, input_dirs[tables]))

    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_result_matches_reference_sql(request, results, tables, query):
    expected = run_duckdb_query(request.getfixturevalue(tables), SQL_BY_QUERY[query])
    assert_same_rows(results[query, tables].result(), expected)
