"""Every deterministic query returns the same result as its SQL definition."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from earshot.functions.sentiment import FIXED_PHRASES
from earshot.queries import definitions
from earshot.queries.catalog import discover_queries
from tests import odd_tables
from tests.support import (
    ExpectedResults,
    assert_same_rows,
    collect_rows,
    treated_as_huge,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions.names()]


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the queries for selected tests that use the requesting fixture, concurrently to keep all cores busy."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = [
        test.callspec.params["name"]
        for test in selected_tests
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda query: collect_rows(query(spark, data_dir)), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    with treated_as_huge():
        return run_selected_queries(request, non_utc_session, odd_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.SCHEMAS, [])
    )


@pytest.fixture(scope="module")
def empty(empty_dir) -> ExpectedResults:
    return ExpectedResults(empty_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


def test_full_sql_definition_depends_only_on_input_tables(odd, odd_dir):
    assert_same_rows(
        ExpectedResults(odd_dir).sql(definitions.definition("full_run")),
        odd.rows("full_run"),
    )
