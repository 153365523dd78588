"""Classify each lookup attempt and resolve a run's attempts to one outcome per roll number."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    element_at,
    lit,
    when,
)

from scoreloom.functions.results import NOT_REGISTERED
from scoreloom.functions.text import contains_any_phrase, is_non_empty
from scoreloom.operators.dedup import first_per_key
from scoreloom.pages.extract import with_parsed_html, with_page_marks
from scoreloom.records.scorecards import empty_marks, parse_result_fields
from scoreloom.schemas import KEY, RESULT_FIELDS, RUN_KEY

MAX_ATTEMPTS = 5

FOUND = "FOUND"
NOT_FOUND = "NOT_FOUND"
RETRY = "RETRY"
FAILED = "FAILED"

# Portal strings that identify a result page, an alert for an unknown roll number, and a blocked request.
RESULT_MARKERS = ("pnlGrading", "lblNameGrading")
UNKNOWN_KEY_ALERTS = ("not found", "enrollment")
BLOCK_KEYWORDS = (
    "service unavailable",
    "access denied",
    "403 forbidden",
    "too many requests",
)

# Skip log reasons by outcome.
SKIP_REASONS = {NOT_FOUND: "No result found on portal", FAILED: "Failed after retries"}


def is_blocked(keywords: Sequence[str] = BLOCK_KEYWORDS) -> Column:
    """Return whether ``html`` contains any of the block ``keywords``."""
    return contains_any_phrase(col("html"), keywords)


def block_keyword(keywords: Sequence[str] = BLOCK_KEYWORDS) -> Column:
    """Return the first entry in ``keywords`` that occurs in ``html``, or null if the page is not blocked."""
    first_match = coalesce(
        *[when(is_blocked([keyword]), keyword) for keyword in keywords]
    )
    return when(is_blocked(keywords), first_match)


def is_result_candidate() -> Column:
    """Return whether a page qualifies as FOUND if it also has a name. Only these pages need their HTML parsed."""
    return col("alert_text").isNull() & reduce(
        or_, map(col("html").contains, RESULT_MARKERS)
    )


def is_within_attempt_limit() -> Column:
    """Return whether ``attempt`` is between 1 and ``MAX_ATTEMPTS``."""
    return col("attempt").between(1, MAX_ATTEMPTS)


def is_answer() -> Column:
    """Return whether a classified page is a definitive response that can resolve its roll number."""
    return (
        is_non_empty("roll_no") & is_within_attempt_limit() & (col("outcome") != RETRY)
    )


def classify_pages(
    pages: DataFrame,
    *,
    fields: Sequence[str] = (),
    rows: bool = False,
    ids: bool = False
) -> DataFrame:
    """Add ``outcome``, the matching ``rule_no``, ``name`` and any other columns requested from ``with_parsed_html``.

    The first matching rule applies:

    1. An alert reports an unknown roll number: NOT_FOUND.
    2. Any other alert: RETRY.
    3. A result page with a name: FOUND.
    4. The page reports that there is no result: NOT_FOUND.
    5. Anything else: RETRY.

    Unless ``ids`` is set, HTML is parsed only for result candidates.
    """
    html = col("html")
    alert = col("alert_text")
    has_name = col("name") != ""
    html_to_parse, is_found = (
        (html, has_name & is_result_candidate())
        if ids
        else (when(is_result_candidate(), html), has_name)
    )
    rule_no = (
        when(contains_any_phrase(alert, UNKNOWN_KEY_ALERTS), 1)
        .when(alert.isNotNull(), 2)
        .when(is_found, 3)
        .when(html.contains("No Result") | contains_any_phrase(html, ["not found"]), 4)
        .otherwise(5)
    )
    return (
        with_parsed_html(
            pages,
            html_to_parse,
            fields=list(dict.fromkeys(["name", *fields])),
            rows=rows,
            ids=ids,
        )
        .withColumn("rule_no", rule_no)
        .withColumn(
            "outcome",
            element_at(
                lit([NOT_FOUND, RETRY, FOUND, NOT_FOUND, RETRY]), col("rule_no")
            ),
        )
    )


def parse_page_scorecards(pages: DataFrame) -> DataFrame:
    """Parse pages for ingestion in one pass, returning ``outcome``, block ``keyword`` and a result or placeholder."""
    is_found = col("outcome") == FOUND
    result_cols = {field: when(is_found, col(field)) for field in RESULT_FIELDS}
    result_cols["result_status"] = result_cols["result_status"].otherwise(
        NOT_REGISTERED
    )
    result_cols["marks"] = when(is_found, col("marks")).otherwise(empty_marks())
    parsed_pages = with_page_marks(
        classify_pages(pages, fields=RESULT_FIELDS, rows=True)
    )
    return parse_result_fields(parsed_pages.withColumns(result_cols)).select(
        "capture_id",
        *RUN_KEY,
        "attempt",
        "captured_at",
        "outcome",
        block_keyword().alias("keyword"),
        *result_cols
    )


def resolve_attempts(attempts: DataFrame) -> DataFrame:
    """Select one classified page per run and key: the definitive response with the lowest attempt number.

    Ties go to the first to arrive. A key with no definitive response keeps its latest page, with ``outcome``
    FAILED and null ``capture_id`` and ``attempt``. Duplicate pages do not affect the result.
    """
    is_definitive = is_answer()
    candidates = attempts.filter(is_non_empty("roll_no")).withColumns(
        {
            "outcome": when(is_definitive, col("outcome")).otherwise(FAILED),
            "capture_id": when(is_definitive, col("capture_id")),
            "attempt": when(is_definitive, col("attempt")),
        }
    )
    return first_per_key(
        candidates,
        RUN_KEY,
        asc_nulls_last("attempt"),
        "capture_id",
        desc("captured_at"),
    )


def select_first_answers(pages: DataFrame, prefer_found: bool = False) -> DataFrame:
    """Return the first FOUND or NOT_FOUND page to arrive per key. With ``prefer_found``, FOUND takes precedence."""
    outcome_order = [col("outcome") != FOUND] if prefer_found else []
    return first_per_key(
        pages.filter(col("outcome").isin(FOUND, NOT_FOUND)),
        KEY,
        *outcome_order,
        "capture_id"
    )


def build_skip_entries(resolved_attempts: DataFrame) -> DataFrame:
    """Build skip log entries for resolved keys with an outcome other than FOUND."""
    reason = when(col("outcome") == NOT_FOUND, SKIP_REASONS[NOT_FOUND]).otherwise(
        SKIP_REASONS[FAILED]
    )
    return resolved_attempts.filter(col("outcome") != FOUND).select(
        *RUN_KEY, reason.alias("reason"), col("captured_at").alias("logged_at")
    )


def find_unusable_pages(attempts: DataFrame) -> DataFrame:
    """Return the unusable pages in ``parse_page_scorecards`` output, each with a ``reason``.

    The reason is NO_KEY for a missing roll number, or BLOCKED for a blocked page that is not a definitive response.
    The raw HTML is referenced by ``capture_id`` rather than copied, because it may name a student's parent.
    """
    is_missing_key = ~is_non_empty("roll_no")
    reason = when(is_missing_key, "NO_KEY").otherwise("BLOCKED")
    return attempts.filter(
        is_missing_key | (col("keyword").isNotNull() & ~is_answer())
    ).select(
        "capture_id",
        *RUN_KEY,
        "attempt",
        "captured_at",
        "keyword",
        reason.alias("reason")
    )
