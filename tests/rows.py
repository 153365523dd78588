"""Builders for test input rows. All names, roll numbers and pages are synthetic."""

import io
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoreloom.functions.results import GRADE_POINTS
from scoreloom.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
COHORT = {"program": "B.Tech", "semester": 3}
DIMENSIONS = {
    "grade_dim": [
        {"grade": grade, "points": points} for grade, points in GRADE_POINTS.items()
    ],
    "program_dim": [
        {
            "program": "B.Tech",
            "endpoint": "https://results.example/technology",
            "label": "Technology",
        },
        {
            "program": "MBA",
            "endpoint": "https://results.example/business",
            "label": "Business",
        },
    ],
}


def make_timestamp(**offset):
    return datetime(2025, 3, 1, 9, tzinfo=UTC) + timedelta(**offset)


def make_request_row(run_id, start_key, end_key, **overrides):
    return {
        "run_id": run_id,
        "started_at": make_timestamp(),
        **COHORT,
        "start_key": start_key,
        "end_key": end_key,
        **overrides,
    }


def record(arrival_seq, roll_no, sgpa="7.00", result_status="PASS", **overrides):
    fields = {
        "name": "TEST STUDENT",
        "result_status": result_status,
        "sgpa": sgpa,
        "cgpa": "7.00",
    }
    return {
        "arrival_seq": arrival_seq,
        "run_id": 1,
        **COHORT,
        "roll_no": roll_no,
        **fields,
        "captured_at": make_timestamp(seconds=arrival_seq),
        **overrides,
    }


def make_marks_rows(result_record, grades):
    key = {
        name: result_record[name]
        for name in ("arrival_seq", "program", "semester", "roll_no")
    }
    return [
        {**key, "subject_code": code, "grade": grade} for code, grade in grades.items()
    ]


def page(capture_id, roll_no, html, attempt=1, **overrides):
    metadata = {
        "capture_id": capture_id,
        "run_id": 1,
        "attempt": attempt,
        "captured_at": make_timestamp(seconds=capture_id),
    }
    return {
        **metadata,
        **COHORT,
        "roll_no": roll_no,
        "alert_text": None,
        "html": html,
        **overrides,
    }


def make_result_html(
    name="TEST STUDENT", sgpa="7.00", grades=None, result="PASS", roll_no=""
):
    labels = {
        "lblNameGrading": name,
        "lblFnameGrading": "TEST PARENT",
        "lblRollNo": roll_no,
        "lblResultNew": result,
        "lblSGPA": sgpa,
    }
    spans = "".join(
        f'<span id="x_{label}">{text}</span>' for label, text in labels.items()
    )
    rows = "".join(
        f"<tr><td>{code}</td><td>Some Title</td><td>{grade}</td></tr>"
        for code, grade in (grades or {}).items()
    )
    return f'<html><body><div id="x_pnlGrading">{spans}<table>{rows}</table></div></body></html>'


def sheet(sheet_id, header, *student_rows, **overrides):
    rows = enumerate([["Title"], header, *student_rows], 1)
    return [
        {"sheet_id": sheet_id, **COHORT, "row_no": row_no, "cells": cells, **overrides}
        for row_no, cells in rows
    ]


def make_skip_row(run_id, roll_no, reason="Failed after retries", **offset):
    return {
        "run_id": run_id,
        "roll_no": roll_no,
        "reason": reason,
        "logged_at": make_timestamp(**offset),
    }


def make_log_rows(run_id, *lines):
    return [
        {"run_id": run_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_arrow_table(table_name, rows):
    columns = [column.split() for column in INPUT_SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet. Omitted dimension tables use default rows; other omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, {**DIMENSIONS, **tables}.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
