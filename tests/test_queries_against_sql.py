"""Compare every query that has reference SQL against DuckDB.

Covers sample data, edge-case data under both execution strategies, and empty input.
"""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tastemill.plans.catalog import named_queries
from tests.support import assert_matches_sql, get_executed_plan

SQL_STATEMENTS = {
    name: statement
    for name, query in named_queries().items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
CASES = [("spark", "sample"), ("spark", "odd"), ("cramped", "odd"), ("spark", "empty")]
QUERIES_REJECTING_EMPTY_INPUT = {"prepare_ratings"}


def compare(session, name, data_dir):
    result_df = named_queries()[name](session, data_dir)
    assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dir)
    plan = get_executed_plan(result_df)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons in a thread pool, since scheduling overhead dominates jobs this small."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["session"], case["data"]): pool.submit(
            compare,
            request.getfixturevalue(case["session"]),
            case["name"],
            request.getfixturevalue(case["data"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("session", "data"), CASES)
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, session, data):
    future = comparisons[name, session, data]
    if data == "empty" and name in QUERIES_REJECTING_EMPTY_INPUT:
        with pytest.raises(ValueError, match="No valid rating"):
            future.result()
    else:
        future.result()
