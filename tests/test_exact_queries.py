"""Tests that every exact query returns the same result as its reference SQL."""

import importlib
import importlib.util

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.plans.registry import get_named_queries
from tests.helpers import assert_rows_equal, collect_rows, run_sql


def get_reference_sql(query):
    """Return a query's reference SQL from its ``_sql`` module, or None if it has no unique correct result."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


EXACT_QUERIES = [
    query for query in get_named_queries().values() if get_reference_sql(query)
]


@pytest.fixture(scope="module", autouse=True)
def start_selected_queries(request, start_query):
    for item in request.session.items:
        if item.parent is request.node:
            start_query(item.callspec.params["query"], item.callspec.params["dataset"])


@pytest.mark.parametrize("query", EXACT_QUERIES)
@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_query_matches_reference_sql(start_query, dataset, any_data, query):
    actual = start_query(query, dataset).result()
    expected = run_sql(any_data, get_reference_sql(query))
    schemas = [
        from_arrow_schema(table.schema).simpleString() for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1]
    assert_rows_equal(actual, collect_rows(expected))
    assert len(expected) > 0 or dataset == "empty"
