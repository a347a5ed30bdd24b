"""Tests that every query with a SQL equivalent returns the same result as its reference SQL."""

from importlib import import_module

import pytest

from streakline.catalog import QUERIES
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    name.removesuffix("_SQL").lower(): sql
    for package in ("plans", "audits", "jobs", "streaming")
    for name, sql in vars(import_module(f"streakline.{package}.sql")).items()
    if name.endswith("_SQL")
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_BY_QUERY[name], data_dir)
