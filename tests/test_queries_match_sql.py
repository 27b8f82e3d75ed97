"""Every query that has an equivalent in SQL must return the same rows."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lanetrust import queries
from tests.support.compare import assert_same_rows, run_sql

QUERIES = queries.discover_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def folders(sample, hostile) -> dict[str, str]:
    return {"sample": sample, "hostile": hostile}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected queries, run concurrently as small ones leave most cores idle."""

    def run_query(name: str, dataset: str):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["hostile", "sample"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, folders, name, dataset):
    actual = results.pop((name, dataset)).result()
    assert actual.num_rows > 0
    expected = run_sql(SQL_BY_QUERY[name], folders[dataset])
    assert_same_rows(actual, expected, ignore=["last_scored_at", "seconds"])
