"""Tests that each query with DuckDB reference SQL returns exactly the same columns and rows as its reference."""

from __future__ import annotations

import importlib
from importlib.util import find_spec

import pytest

from masthead.plans.catalog import QUERIES
from tests.support import assert_rows, run_sql


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    expected_columns, expected_rows = run_sql(data_dir, get_reference_sql(name))
    result = QUERIES[name](spark, data_dir)
    assert result.columns == expected_columns
    assert_rows(result, expected_rows)
