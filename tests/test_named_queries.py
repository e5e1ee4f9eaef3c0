"""Tests that compare named queries with their DuckDB reference SQL."""

import pytest

from spokeline.plans import get_named_queries, sql
from tests.helpers import to_multiset, run_duckdb

QUERIES = get_named_queries()
SQL_QUERIES = sql.list_sql_queries()


def assert_query_matches_sql(spark, name, data_dir):
    result_df = QUERIES[name](spark, str(data_dir))
    columns, expected = run_duckdb(data_dir, sql.get_query_sql(name))
    assert result_df.columns == columns
    assert to_multiset(result_df) == to_multiset(expected)
    return expected


def test_every_sql_statement_has_a_documented_query():
    assert set(SQL_QUERIES) <= set(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_sql_on_sample_tables(spark, data_root, name):
    assert_query_matches_sql(spark, name, data_root / "sf0.001")


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_large_data_plan_matches_sql_on_edge_cases(
    spark, awkward_dir, as_if_large, name
):
    assert assert_query_matches_sql(
        spark, name, awkward_dir
    ), "the input should give the query something to find"


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
