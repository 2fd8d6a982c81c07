"""Tests that text queries with reference SQL match its column names, types and rows."""

import pytest

from lendscope.llm import queries
from lendscope.llm.tables import build_reference_sql
from tests.support import assert_same_rows, run_duckdb


@pytest.mark.parametrize(
    "name", ["url_verdicts", "repeated_passages", "near_duplicates"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_duckdb(sample_dir, build_reference_sql(name))
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
