"""Tests for repeated, interrupted and concurrent writes to the store and published reports."""

import random

import pyarrow.parquet as pq
import pytest

from scoreloom.functions.results import GRADE_POINTS
from scoreloom.reports import sql
from scoreloom.sinks.manifest import Manifest
from tests.compare import snapshot_file_metadata, collect_sorted_tuples
from tests.rows import make_timestamp, make_dataframe, make_marks_rows, record


def make_queue_tables(spark, *students):
    """Build the queue's result_records and marks DataFrames from (record, grades) pairs."""
    marks = [
        mark for result, grades in students for mark in make_marks_rows(result, grades)
    ]
    return make_dataframe(
        spark, "result_records", [result for result, _ in students]
    ), make_dataframe(spark, "marks", marks)


def inject_write_failure(monkeypatch, failing_table):
    """Patch Manifest.write to raise OSError after the given table's files are written to disk."""
    original_write = Manifest.write

    def write_then_fail(manifest, df, name, load):
        cohorts = original_write(manifest, df, name, load)
        if name == failing_table:
            raise OSError("disk full")
        return cohorts

    monkeypatch.setattr(Manifest, "write", write_then_fail)


def test_missing_store_reads_as_empty(output):
    store = output.store()
    assert (store.row_count, store.read().count(), store.read_marks().count()) == (
        0,
        0,
        0,
    )


def test_nothing_is_published_without_records(output):
    assert output.reports().publish(output.store().read(), GRADE_POINTS) == []
    assert output.reports().refresh(output.store(), GRADE_POINTS) == []
    assert snapshot_file_metadata(output.folder) == {}
