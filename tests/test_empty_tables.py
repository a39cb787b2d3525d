"""Tests that every query runs on empty input tables and returns its declared schema."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support.awkward_tables import write_table
from tests.support.interfaces import query_columns
from tests.support.results import all_queries, run_queries
from tillhouse.sources.tables import INPUTS

# Expected row counts for queries that always return a fixed set of rows.
FIXED_ROW_COUNTS = {
    "refresh_marts": 9,
    "check_duplicate_keys": 8,
    "period_dashboard": 4,
    "dashboard_report_first": 5,
    "preset_revenue_summaries": 1,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table in INPUTS:
        write_table(input_dir, table, [])
    return run_queries(spark, str(input_dir), all_queries())


@pytest.mark.parametrize("name", all_queries())
def test_query_on_empty_tables(results, name):
    result = results[name].result()
    assert result.num_rows == FIXED_ROW_COUNTS.get(name, 0)
    assert [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(result.schema)
    ] == query_columns(name)
