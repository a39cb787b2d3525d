"""Test that queries match their SQL definitions in columns, types and rows, and that result keys are unique."""

import pyarrow as pa
import pytest

from tests.support.interfaces import query_key
from tests.support.results import (
    all_queries,
    assert_rows_equal,
    group_rows,
    run_queries,
    run_sql,
)
from tillhouse.definitions import load_sql_definitions


def describe_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in schema]


@pytest.fixture(scope="session")
def awkward_results(spark, awkward):
    return run_queries(spark, awkward, all_queries())


@pytest.fixture(scope="module")
def results(spark, tables, awkward, awkward_results):
    return (
        awkward_results
        if tables == awkward
        else run_queries(spark, tables, load_sql_definitions())
    )


@pytest.mark.parametrize("name", [name for name in all_queries() if query_key(name)])
def test_query_keys_are_unique(awkward_results, name):
    rows = awkward_results[name].result().to_pylist()
    assert len(group_rows(rows, *query_key(name))) == len(rows)


@pytest.mark.parametrize("name", load_sql_definitions())
def test_query_matches_sql_definition(results, tables, name):
    actual = results[name].result()
    expected = run_sql(load_sql_definitions()[name], tables)
    assert describe_schema(actual.schema) == describe_schema(expected.schema)
    assert expected.num_rows > 0
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())
