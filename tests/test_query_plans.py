"""Tests for the Spark query plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import array_repeat, lit

from scoreloom.operators.joins import Measured
from scoreloom.pages import audits, extract
from scoreloom.pages.outcomes import (
    classify_pages,
    parse_page_scorecards,
    resolve_attempts,
    build_skip_entries,
)
from scoreloom.reports import queries as reports
from tests.compare import get_query_plan, collect_sorted_tuples

PAGE_EXTRACTORS = {
    "fields": extract.page_fields,
    "subject rows": lambda pages_df: extract.subject_rows(
        extract.table_rows(pages_df)
    ).distinct(),
    "grades": extract.subject_grades,
    "skips": lambda pages_df: build_skip_entries(
        resolve_attempts(classify_pages(pages_df))
    ),
    "scorecards": lambda pages_df: resolve_attempts(parse_page_scorecards(pages_df)),
    "unknown grades": audits.unknown_grades,
    "layouts": audits.layout_census,
}


def find_plan_nodes(df, operator):
    """Return the details of each query plan node that matches the given operator."""
    return re.findall(
        rf"^\(\d+\) {operator}\b.*?\n\n", get_query_plan(df), re.MULTILINE | re.DOTALL
    )


def test_summary_broadcast_depends_on_byte_size_not_row_count(spark, monkeypatch):
    monkeypatch.setattr("scoreloom.operators.joins.MAX_SUMMARY_BYTES", 10_000)
    narrow_df = spark.range(3)
    assert (
        Measured.of(narrow_df).is_small and Measured.of(narrow_df.limit(0)).count == 0
    )
    assert not Measured.of(
        narrow_df.withColumn("codes", array_repeat(lit("KS-301"), 1_000))
    ).is_small
