"""Check that each query with a reference SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from playmart.definitions import get_query_sql
from playmart.operators import skew
from playmart.queries import QUERIES
from tests.helpers import NO_BROADCASTS, assert_matches_sql, settings

QUERIES_WITH_DEFINITIONS = [
    name for name, query in QUERIES.items() if get_query_sql(query)
]

# Surrogate keys and file counts have no fixed values. The warehouse tests cover their invariants.
NONDETERMINISTIC_COLUMNS = (
    "surrogate_id",
    "listen_id",
    "user_sk",
    "files_before",
    "files_after",
)


def check(spark, name, archive_dir):
    result_df = QUERIES[name](spark, archive_dir).drop(*NONDETERMINISTIC_COLUMNS)
    if name in QUERIES_WITH_DEFINITIONS:
        assert_matches_sql(result_df, archive_dir, get_query_sql(QUERIES[name]))
    else:
        assert result_df.isEmpty()


def run_checks_concurrently(request, spark, archive_dir):
    """Run checks concurrently for the selected tests using this fixture; return futures by name."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check, spark, name, archive_dir) for name in query_names
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, archives):
    return run_checks_concurrently(request, spark, archives["sample"])


@pytest.fixture(scope="module")
def on_odd(request, spark, archives):
    with settings(spark, NO_BROADCASTS), patch.object(skew, "HOT_ROWS", 100):
        return run_checks_concurrently(request, spark, archives["odd"])


@pytest.fixture(scope="module")
def on_empty(request, spark, archives):
    return run_checks_concurrently(request, spark, archives["empty"])


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_on_sample_feeds(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_on_edge_case_rows_with_large_table_plans(on_odd, name):
    on_odd[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_feeds(on_empty, name):
    on_empty[name].result()
