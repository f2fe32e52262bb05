"""Check that each query with a reference SQL statement returns the same schema and rows."""

import inspect

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support.compare import assert_same_rows, run_sql
from trinket.queries import all_queries

SQL_QUERY_CASES = [
    pytest.param(query, statement, id=name)
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "statement"), SQL_QUERY_CASES)
def test_query_matches_reference_sql(spark, query, statement, data_dir):
    actual = query(spark, data_dir)
    expected = run_sql(statement, data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected.to_pylist())
