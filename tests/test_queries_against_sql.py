"""Verify that each named query with a reference SQL statement returns the same result as that statement."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from dunlin import statements
from dunlin.catalog import get_named_queries
from dunlin.settings import DEFAULTS
from tests.feeds import write_feeds
from tests.support import assert_matches_sql, connect, explain_plan

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if name in statements.files()
}

# Queries that read staged tables when available. Together they cover every way the library reads those tables.
STAGED_TABLE_QUERIES = [
    "kpi_due_buckets",
    "dq_summary",
    "assignment_daily_summary",
    "debt_not_measurable_accounts",
    "contact_daily_metrics",
    "top_clients_by_month",
    "collection_funnel",
    "recovery_vs_target",
    "operator_collections",
    "contact_load_summary",
    "payment_load_summary",
    "dq_coverage",
    "publish_period_reports",
]

# Queries that switch to a different execution strategy for large input.
LARGE_GROUP_QUERIES = ["contacts_homologated", "kpi_due_buckets"]

# Queries that return fixed rows, write tables or compute global aggregates, even on empty input.
EMPTY_FEED_QUERIES = [
    "dq_summary",
    "detect_daily_inputs",
    "contact_source_profile",
    "rejected_rows",
]


def check(spark, name, source_dir, settings=DEFAULTS):
    result_df = QUERIES[name](spark, source_dir, settings)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", explain_plan(result_df)
    )
    assert_matches_sql(
        result_df, connect(source_dir), statements.build_standalone_sql(name)
    )


@pytest.fixture(scope="module")
def check_together(request, spark):
    """Check a test's selected queries concurrently, since a single query on tiny input leaves Spark mostly idle."""

    def run_checks(test_func, source_dir, settings=DEFAULTS) -> dict[str, Future]:
        query_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test_func
        ]
        with ThreadPoolExecutor(max_workers=4) as pool:
            return {
                name: pool.submit(check, spark, name, source_dir, settings)
                for name in query_names
            }

    return run_checks


@pytest.fixture(scope="module")
def on_messy_feeds(check_together, messy_dir):
    return check_together(test_on_messy_feeds, messy_dir)


@pytest.fixture(scope="module")
def on_empty_feeds(check_together, tmp_path_factory):
    return check_together(
        test_on_empty_feeds, write_feeds(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_on_messy_feeds(on_messy_feeds, name):
    on_messy_feeds[name].result()


@pytest.mark.parametrize("name", EMPTY_FEED_QUERIES)
def test_on_empty_feeds(on_empty_feeds, name):
    on_empty_feeds[name].result()


@pytest.mark.parametrize("name", LARGE_GROUP_QUERIES)
def test_large_input_strategies_match_sql(spark, messy_dir, as_if_large, name):
    check(spark, name, messy_dir)
