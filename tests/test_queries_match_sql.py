"""Compare every query that has a SQL equivalent against DuckDB on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokeflow.catalog import all_queries
from spokeflow.runtime.session import configured
from spokeflow.sql_text import get_query_sql
from tests.compare import assert_matches_sql
from tests.conftest import TINY_LIMITS

EXACT_QUERIES = [query for query in all_queries().values() if get_query_sql(query)]

SETTINGS_FOR_TABLES = {"sample_dir": {}, "awkward_dir": TINY_LIMITS, "empty_dir": {}}


def compare(session, query, data_dir: str, settings: dict) -> None:
    with configured(session, settings):
        assert_matches_sql(query(session, data_dir), data_dir, get_query_sql(query))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a small query leaves cores idle."""
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            query = item.callspec.params["query"]
            tables = item.callspec.params["tables"]
            args = (query, request.getfixturevalue(tables), SETTINGS_FOR_TABLES[tables])
            futures[query, tables] = pool.submit(compare, spark.newSession(), *args)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS_FOR_TABLES)
@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_sql(comparisons, query, tables):
    comparisons[query, tables].result()
