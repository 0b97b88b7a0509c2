"""Check that queries with reference SQL match it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from wardbook.queries import discover_queries, get_reference_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name: str, data: str) -> None:
        query, folder = QUERIES[name], folders[data]
        assert_matches_sql(query(spark, folder), folder, get_reference_sql(query))

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.name: pool.submit(compare, **item.callspec.params) for item in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(request, comparisons, name, data):
    comparisons[request.node.name].result()
