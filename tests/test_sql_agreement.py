"""Check that each query with reference SQL matches the result of running that SQL in DuckDB."""

import inspect

import pytest

from inciscope.plans import named_queries
from tests.support import assert_matches_sql


def get_queries_with_sql():
    for name, query in named_queries().items():
        if sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
