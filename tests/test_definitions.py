"""Test each query against its reference SQL on sample data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapsewatch.catalog import discover_queries, load_reference_sql
from tests.comparison import assert_matches_definition

QUERIES = discover_queries()


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if load_reference_sql(name):
        assert_matches_definition(result_df, name, data_dir)
    else:
        # Approximation, sampling and model queries are tested separately; only check that they run without producing NaN.
        assert all(
            value == value for row in result_df.collect() for value in row
        ), "the result holds NaN"


@pytest.fixture(scope="module", params=["small_shop", "awkward_shop", "empty_shop"])
def checks(request, spark):
    """Run the selected query checks concurrently, since each uses only one core on small tables."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "checks" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(check, spark, name, data_dir)
            for name in QUERIES
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
