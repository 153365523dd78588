"""Tests that every query handles empty input tables."""

import pytest

from scoreloom.catalog import all_queries
from tests.rows import write_tables

QUERIES = all_queries()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
