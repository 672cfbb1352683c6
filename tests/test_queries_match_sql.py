"""Test that every query with a reference SQL statement returns the same rows as that statement."""

import pytest

from quillmesh.plans import (
    books,
    books_sql,
    movies,
    movies_sql,
    posts,
    posts_sql,
    routes,
    routes_sql,
    tweets,
    tweets_sql,
)
from quillmesh.streaming import archive, messages, monitor, search, streams_sql
from tests.support import assert_same_rows, get_data_dir, connect_duckdb, started

QUERY_MODULES = {
    routes_sql: [routes],
    movies_sql: [movies],
    books_sql: [books],
    tweets_sql: [tweets],
    posts_sql: [posts],
    streams_sql: [archive, messages, monitor, search],
}

SQL_BY_QUERY = {
    query: getattr(sql_module, name.upper())
    for sql_module, modules in QUERY_MODULES.items()
    for module in modules
    for name, query in vars(module).items()
    if hasattr(sql_module, name.upper())
    and "data_dir" in getattr(query, "__annotations__", ())
}


@pytest.fixture(scope="module", params=["sample", "odd, without broadcasts", "empty"])
def run(request, spark, shuffling_spark, odd_tables, empty_tables):
    session, data_dir = {
        "sample": (spark, get_data_dir("sf0.001")),
        "odd, without broadcasts": (shuffling_spark, odd_tables),
        "empty": (spark, empty_tables),
    }[request.param]
    with started(SQL_BY_QUERY, session, data_dir) as futures:
        yield futures, connect_duckdb(data_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(run, query):
    futures, conn = run
    assert_same_rows(futures[query].result(), conn, SQL_BY_QUERY[query])
