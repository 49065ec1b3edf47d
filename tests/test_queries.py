"""Test every built-in query on empty tables and against its equivalent SQL, where defined."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from railtally.plans.catalog import all_queries, get_equivalent_sql
from tests.support import assert_matches_sql, row_multiset, physical_plan

QUERIES = all_queries()
CASES = [
    pytest.param(name, dataset, marks=() if dataset == "hostile" else pytest.mark.slow)
    for dataset in ("hostile", "recorded", "empty")
    for name, query in QUERIES.items()
    if get_equivalent_sql(query) or dataset == "empty"
]

# Plan nodes that evaluate a Cartesian product or run row-at-a-time Python UDFs.
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# These queries replace the same views, so a shared lock prevents them from running concurrently.
QUERY_LOCKS = dict.fromkeys(("build_reporting_models", "model_catalog"), Lock())


def check(spark, name: str, data_dir: str) -> None:
    with QUERY_LOCKS.get(name, nullcontext()):
        result_df = QUERIES[name](spark, data_dir)

    if sql := get_equivalent_sql(QUERIES[name]):
        assert_matches_sql(result_df, sql, data_dir)
    elif name == "model_catalog":
        assert row_multiset(result_df, "null_count") == {(0,): 29}
    else:
        assert result_df.isEmpty()
    plan = physical_plan(result_df)
    assert [node for node in UNSCALABLE_NODES if node in plan] == []


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since a single case is too small to use all cores."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    cases = [(case["name"], case["dataset"]) for case in selected]
    pool = ThreadPoolExecutor(4)
    yield {
        (n, d): pool.submit(check, spark, n, request.getfixturevalue(d))
        for n, d in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "dataset"), CASES)
def test_query_returns_expected_rows(checks, name, dataset):
    checks[name, dataset].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
