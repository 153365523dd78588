"""Queries over the captured pages in an input directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count_distinct, size, when

from scoreloom.functions.text import contains_any_phrase
from scoreloom.pages import audits, extract
from scoreloom.pages.catalogue import build_catalogue
from scoreloom.pages.outcomes import (
    block_keyword,
    classify_pages,
    is_blocked,
    resolve_attempts,
)
from scoreloom.schemas import RUN_KEY
from scoreloom.session import output_folder, run_concurrently
from scoreloom.sinks.output import Output
from scoreloom.sources.tables import Tables

log = logging.getLogger(__name__)


def page_extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, result status, SGPA and CGPA from each result page as strings."""
    return extract.page_fields(Tables(spark, data_dir).pages())


def page_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract HTML table rows with at least three cells, joining the cell values with ``|``."""
    rows = extract.table_rows(Tables(spark, data_dir).pages())
    cells = array_join("cells", "|")
    return rows.select(
        "capture_id", "row_pos", size("cells").alias("cell_count"), cells.alias("cells")
    ).distinct()


def page_subject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subject code, title and grade from each subject row."""
    rows = extract.subject_rows(extract.table_rows(Tables(spark, data_dir).pages()))
    return rows.select(
        "capture_id", "row_pos", "subject_code", "title", "grade"
    ).distinct()


def page_subject_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last listed grade for each page and subject."""
    return extract.subject_grades(Tables(spark, data_dir).pages())


def subject_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ``subject_catalogue``: each subject's most common code, title and credits across pages."""
    subjects = build_catalogue(Tables(spark, data_dir).pages())
    path = f"{output_folder(spark, 'subjects')}/subject_catalogue.parquet"
    subjects.write.parquet(path)
    return spark.read.schema(subjects.schema).parquet(path)


def page_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetch attempt as result found, no result or retry needed."""
    return (
        classify_pages(Tables(spark, data_dir).pages())
        .select("capture_id", "outcome", "rule_no")
        .distinct()
    )


def blocked_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine pages containing a block notice and return all pages with a ``blocked`` flag.

    The HTML of a quarantined page is set to null if it includes the name of a student's parent.
    """
    pages = Tables(spark, data_dir).read("captured_pages")
    output = Output.fresh(spark, "blocked-pages")
    html = col("html")
    redacted_html = when(~contains_any_phrase(html, [extract.PARENT_LABEL]), html)
    blocked_pages = pages.filter(is_blocked()).withColumns(
        {"keyword": block_keyword(), "html": redacted_html}
    )
    captures = pages.select("capture_id", "run_id", "roll_no").distinct()
    quarantined, total = run_concurrently(
        spark,
        lambda: output.quarantine("blocked_pages", blocked_pages, ["capture_id"]),
        captures.count,
    )
    log.info(
        "%d pages are blocked and %d are clean.",
        quarantined.row_count,
        total - quarantined.row_count,
    )
    return captures.join(
        quarantined.read().select("capture_id", "keyword"), "capture_id", "left"
    ).select(*captures.columns, col("keyword").isNotNull().alias("blocked"), "keyword")


def attempt_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final outcome for each run and roll number, allowing up to five attempts."""
    tables = Tables(spark, data_dir)
    counts = (
        tables.read("captured_pages")
        .groupBy(RUN_KEY)
        .agg(count_distinct("capture_id").alias("page_count"))
    )
    resolved = resolve_attempts(classify_pages(tables.pages()))
    return resolved.select(*RUN_KEY, "outcome", "capture_id", "attempt").join(
        counts, RUN_KEY
    )


def attempt_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roll numbers resolved at each of the five attempts to help tune the retry limit."""
    return audits.compute_attempt_funnel(
        resolve_attempts(classify_pages(Tables(spark, data_dir).pages()))
    )


def page_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale result pages whose displayed roll number differs from the requested one."""
    return audits.find_roll_number_mismatches(Tables(spark, data_dir).pages())


def unknown_grade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unrecognised grade values and count the subjects dropped because of them."""
    return audits.unknown_grades(Tables(spark, data_dir).pages())


def page_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages by their HTML element IDs to detect portal layout changes."""
    return audits.layout_census(Tables(spark, data_dir).pages())


def block_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group blocked pages into outages and count the runs and roll numbers affected by each."""
    return audits.detect_outages(Tables(spark, data_dir).read("captured_pages"))
