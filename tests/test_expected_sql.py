"""Compare each query with its reference SQL, if it has any, on sample and edge-case tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.catalog import QUERIES
from tests.comparing import assert_matches_sql, expected_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons concurrently, as one query on tiny tables leaves cores idle."""

    def compare(name: str, tables: str) -> None:
        data_dir = {"sample": sample_dir, "odd": odd_dir}[tables]
        result_df = QUERIES[name](spark.newSession(), data_dir)
        assert_matches_sql(result_df, expected_sql(name), data_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", [name for name in QUERIES if expected_sql(name)])
def test_query_matches_expected_sql(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()
