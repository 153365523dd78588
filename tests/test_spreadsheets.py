"""Tests for sheet files and workbooks, read with the standard library as an external consumer would read them."""

import csv
import os
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scoreloom.files import with_arrow_scheme
from scoreloom.plans import sql
from scoreloom.records.scorecards import read_scorecards
from scoreloom.reports.results import with_rank
from scoreloom.reports.wide import with_subject_columns
from scoreloom.sinks.sheet_files import write_sheet_files
from tests.awkward import HEADER
from tests.compare import collect_sorted_tuples
from tests.rows import make_marks_rows, record, write_tables

TITLE = "B.Tech — Semester 3 Result Analysis"
SPECIAL_CHARS_NAME = 'Zoë "Z" <&>,\nTest'


@pytest.fixture
def cards(spark, tmp_path):
    students = [
        (
            record(1, "000000000001", "9.5", name=SPECIAL_CHARS_NAME),
            {"S1": "O", "S2": "P"},
        ),
        (record(2, "000000000002", "8", "WITHHELD"), {"S1": "A"}),
        (record(3, "000000000003", "7", "PASS"), {"S1": "F"}),
        (record(4, "000000000004", "6", "Fail"), {"S2": "P"}),
        (record(5, "000000000005", "", "NOT REGISTERED", name="", cgpa=""), {}),
    ]
    marks = [
        mark for result, grades in students for mark in make_marks_rows(result, grades)
    ]
    return read_scorecards(
        spark,
        write_tables(
            tmp_path / "input",
            result_records=[result for result, _ in students],
            marks=marks,
        ),
    )


def test_translates_supported_storage_schemes_and_rejects_unsupported():
    assert with_arrow_scheme("s3a://bucket/books") == "s3://bucket/books"
    assert (
        with_arrow_scheme("wasbs://container@account/books")
        == "abfss://container@account/books"
    )
    with pytest.raises(ValueError, match="ftp://host"):
        with_arrow_scheme("ftp://host/books")


def test_splits_large_cohort_into_sheet_files_each_with_title_and_header(
    cards, tmp_path
):
    write_sheet_files(
        with_subject_columns(with_rank(cards)),
        str(tmp_path / "sheets"),
        students_per_sheet=2,
    )
    paths = sorted((tmp_path / "sheets").rglob("part-*"))
    sheets = [
        list(csv.reader(path.read_text("utf-8").splitlines(keepends=True)))
        for path in paths
    ]
    assert [rows[:2] for rows in sheets] == [[[TITLE], [*HEADER, "S1", "S2"]]] * 3
    assert [[row[0] for row in rows[2:]] for rows in sheets] == [
        ["1", "2"],
        ["3", "4"],
        ["5"],
    ]
    assert sheets[0][2] == [
        "1",
        "000000000001",
        SPECIAL_CHARS_NAME,
        "PASS",
        "9.5",
        "7.0",
        "O",
        "P",
    ]


def get_rejection_reasons_by_file(output):
    rows = collect_sorted_tuples(
        output.spark.read.parquet(output.path("quarantine/sheet_files/rows")),
        "sheet_id.path",
        "reason",
    )
    return {os.path.basename(path): reason for path, reason in rows}
