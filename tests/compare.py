"""Test helpers for order-insensitive result comparison and query plan checks."""

import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

from scoreloom.schemas import INPUT_SCHEMAS

# Matches joins with no join key and row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()), key=_order
    )


def run_sql(data_dir, query):
    """Run a DuckDB query against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts contain the same rows in any order, comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []

    def sort_rows(rows):
        return sorted(rows, key=lambda row: _order(row[name] for name in columns))

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        approx_matches = {
            name: expected_row[name]
            for name in columns
            if _close(actual_row[name], expected_row[name])
        }
        assert {**actual_row, **approx_matches} == expected_row


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` matches the schema and rows of the DuckDB query result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_no_unscalable_operators(plans):
    """Assert that physical plans were captured and contain no keyless joins or row-at-a-time Python UDFs."""
    assert "Physical Plan" in plans and not re.search(
        UNSCALABLE_OPERATOR_PATTERN, plans
    )


def snapshot_file_metadata(directory):
    """Map each file under ``directory`` to its size and modification time."""
    return {
        str(path): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _get_column_types(table):
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _close(a, b):
    return (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    )


def _order(values):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in values
    ]
