"""Check each query against its reference SQL, where one exists, on edge-case, empty and realistic data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_matches_sql

PACKAGES = ("plans", "streaming", "sources", "bronze", "models", "quality", "analytics")


def collect_queries_with_sql() -> dict[str, tuple]:
    """Map each query name to its function and the SQL constant of the same name."""
    queries_by_name = {}
    for package in PACKAGES:
        queries, sql = (
            vars(import_module(f"tillhouse.{package}.{module}"))
            for module in ("queries", "sql")
        )
        names = [
            name for name in queries if callable(queries[name]) and name.upper() in sql
        ]
        queries_by_name |= {name: (queries[name], sql[name.upper()]) for name in names}
    return queries_by_name


QUERIES = collect_queries_with_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since stage scheduling dominates runtime on small data."""

    def compare(name: str, folder: str) -> None:
        query, sql = QUERIES[name]
        assert_matches_sql(query(spark.newSession(), folder), sql, folder)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["data"]).folder
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["odd", "empty", "sample"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
