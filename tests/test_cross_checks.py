"""Check that every standard query returns the same result as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallybook.plans.catalog import discover_queries
from tallybook.plans.cross_check import load_cross_check_sql, get_sql_path
from tests.support import to_multiset, connect_duckdb

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_path(query).exists()
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures of (columns, rows) by query and dataset, run concurrently as planning dominates small queries."""

    def run_query(name: str, data_dir: str):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, request, name, tables):
    expected = connect_duckdb(request.getfixturevalue(tables)).execute(
        load_cross_check_sql(QUERIES[name])
    )
    columns, rows = results[name, tables].result()
    assert columns == [column[0] for column in expected.description]
    assert to_multiset(rows) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(results, name, tables):
    _, rows = results[name, tables].result()
    assert rows == []


@pytest.mark.parametrize("tables", ["awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_handle_edge_case_rows(results, name, tables):
    _, rows = results[name, tables].result()
    assert rows
