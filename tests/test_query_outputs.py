"""Tests for the side effects of named queries: output files and log messages."""

import pytest

from scoreloom.pages.queries import blocked_page_quarantine, subject_catalogue
from scoreloom.records.queries import record_validation
from scoreloom.reports.queries import results_wide
from scoreloom.runs.queries import run_parameter_check
from scoreloom.schemas import KEY
from scoreloom.session import OUTPUT_SETTING
from tests.awkward import BLOCKED, FORM
from tests.compare import collect_sorted_tuples
from tests.rows import page, make_result_html, write_tables


@pytest.fixture
def written(spark, tmp_path, caplog):
    """Redirect query output to a temporary directory and yield a function that reads Parquet tables from it."""
    caplog.set_level("INFO", "scoreloom")
    spark.conf.set(OUTPUT_SETTING, str(tmp_path / "output"))
    yield lambda name: spark.read.parquet(str(tmp_path / "output" / name))
    spark.conf.unset(OUTPUT_SETTING)


def test_blocked_pages_are_counted_and_quarantined_with_key_and_html(
    spark, tmp_path, written, caplog
):
    pages = [
        *[page(1, "R1", BLOCKED)] * 2,
        page(2, "R2", make_result_html() + BLOCKED),
        page(3, "R3", FORM),
    ]
    blocked_page_quarantine(
        spark, write_tables(tmp_path / "input", captured_pages=pages)
    )
    assert caplog.messages == [
        f"Writing to {tmp_path}/output",
        "2 pages are blocked and 1 are clean.",
    ]
    assert collect_sorted_tuples(
        written("quarantine/blocked_pages/rows"), *KEY, "keyword", "html"
    ) == [
        ("B.Tech", 3, "R1", "access denied", BLOCKED),
        ("B.Tech", 3, "R2", "access denied", None),
    ]


def test_catalogue_reads_credits_using_nearest_matching_header(
    spark, tmp_path, written
):
    def make_html_table(*rows):
        return "<table>" + "".join(
            "<tr><td>" + row.replace("|", "<td>") for row in rows
        )

    first_html = make_html_table(
        "KS-301|none|9",
        "Code|Title|CREDITS",
        "KS-301|data bases|4",
        "KS 301|Lab|03",
        "KS-302|Lab|0",
    )
    second_html = make_html_table(
        "Code|Credits|Credits",
        "ks301|4|7",
        "KS-303|1|wider|row",
        "KS-303|100|x",
        "KS-304|Credits|2",
    )
    pages = [
        page(1, "R1", first_html),
        page(1, "R1", first_html),
        page(2, "R2", second_html),
    ]
    subject_catalogue(spark, write_tables(tmp_path / "input", captured_pages=pages))
    assert collect_sorted_tuples(written("subject_catalogue.parquet")) == [
        ("KS301", 2, "KS-301", "Data Bases", 4, 2),
        ("KS302", 1, "KS-302", None, 0, 1),
        ("KS303", 1, "KS-303", None, None, 0),
        ("KS304", 1, "KS-304", "Credits", None, 0),
    ]
