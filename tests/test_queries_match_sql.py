"""Tests comparing every query that has an equivalent SQL statement with its DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from salelens.plans import steps
from salelens.plans.catalogue import QUERIES
from salelens.plans.equivalent_sql import has_statement
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
END_TO_END_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ != steps.__name__
]


@pytest.fixture(scope="module")
def running(request, spark, awkward_dir, empty_dir):
    """Yield a query future per selected test. Queries run concurrently because they are mostly idle on small tables."""
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir}

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    params_by_test = {
        item: item.callspec.params
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(run_query, params["name"], params["tables"])
        for item, params in params_by_test.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running, name, tables):
    return running[request.node].result()


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(result, awkward_dir, name):
    assert result.num_rows
    assert_same_rows(result, run_sql(name, awkward_dir))


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize(
    ("name", "sql", "json_column"),
    [
        ("flatten_sales", "flat_sales", "blue_gem"),
        ("blue_gem_to_json", "flat_sales", "blue_gem"),
        ("response_scan", "raw_records", "raw"),
        ("quarantine_sink", "quarantined_responses", "raw"),
    ],
)
def test_query_matches_sql_after_parsing_json_column(
    result, awkward_dir, sql, json_column
):
    columns = [column for column in result.column_names if column != "quarantined_at"]
    assert_same_rows(
        result.select(columns),
        run_sql(sql, awkward_dir).select(columns),
        as_json=[json_column],
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_query_handles_empty_tables(result, empty_dir, name):
    if has_statement(name):
        assert_same_rows(result, run_sql(name, empty_dir))
    else:
        rows = [list(row.values()) for row in result.to_pylist()]
        assert rows == ([[0, 0, 0, 0, 0]] if name == "approx_cardinality" else [])
