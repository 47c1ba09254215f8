"""Check query results against their DuckDB reference SQL, where available."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from metricloom.cli import Query, get_available_reports
from tests.support import check_query

REPORTS = get_available_reports()


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL from the query's companion module, or None if absent."""
    is_streaming = query.__module__.startswith("metricloom.streaming")
    module_name = (
        "metricloom.streaming.sql" if is_streaming else f"{query.__module__}_sql"
    )
    return getattr(import_module(module_name), query.__name__.upper(), None)


REFERENCE_SQL = {name: get_reference_sql(query) for name, query in REPORTS.items()}


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, hostile_dir, empty_dir):
    """Run the selected query checks concurrently, since a single check leaves most cores idle."""
    tests = [
        t
        for t in request.session.items
        if t.function is test_query_matches_its_statement
    ]
    data_dirs = (sample_dir, hostile_dir, empty_dir)
    with ThreadPoolExecutor(3) as pool:
        yield {
            name: pool.submit(
                check_query, spark, REPORTS[name], REFERENCE_SQL[name], *data_dirs
            )
            for name in (test.callspec.params["name"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name, sql in REFERENCE_SQL.items() if sql])
def test_query_matches_its_statement(checks, name):
    checks[name].result()


def test_queries_without_reference_sql_have_dedicated_tests():
    estimate_tests = dir(import_module("tests.plans.test_estimates"))
    untested = [
        n
        for n, sql in REFERENCE_SQL.items()
        if not sql and f"test_{n}" not in estimate_tests
    ]
    assert untested == []
