"""Tests that each built-in query returns the same rows as its reference SQL, where one exists."""

import importlib

import pytest

from tests.compare import assert_same_rows, run_sql
from txlens.cli import get_query_catalogue

QUERIES = get_query_catalogue()


def _get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return getattr(importlib.import_module(module_name), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, without_broadcast, name):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir),
        run_sql(_get_reference_sql(name), awkward_dir),
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_same_rows(
        QUERIES[name](spark, sample_dir), run_sql(_get_reference_sql(name), sample_dir)
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_same_rows(result, run_sql(_get_reference_sql(name), empty_dir))
    else:
        assert result.collect() == []
