"""Check every built-in query that has a SQL equivalent against DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_rows, get_queries_with_sql, run_sql

QUERIES = get_queries_with_sql()


@pytest.fixture(scope="module")
def folders(awkward_tables, tiny_tables):
    return {"awkward": awkward_tables, "tiny": tiny_tables}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates their runtime."""

    def run_query(tables, name):
        query, _ = QUERIES[name]
        result_df = query(spark, folders[tables])
        return result_df.columns, result_df.collect()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [test.callspec.params for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["awkward", "tiny"])
def test_query_matches_reference_sql(results, folders, tables, name):
    _, sql = QUERIES[name]
    expected_columns, expected_rows = run_sql(folders[tables], sql)

    columns, rows = results[tables, name].result()

    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or tables == "tiny"
