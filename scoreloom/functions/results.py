"""Business rules for pass, fail and backlog status.

Three definitions of failure are used, to match the departments' existing reports:
the summary counts every non-passing result, the subject table counts only the grade F,
and the backlog list includes students with a failing result or any F.

Scorecard predicates read ``result_status`` (already stripped) and ``marks``, and never return null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    transform,
    upper,
    when,
)

from scoreloom.functions.text import strip_upper_to_null

# Valid grades on a result page.
GRADES = (
    "O",
    "A+",
    "A",
    "B+",
    "B",
    "C+",
    "C",
    "D+",
    "D",
    "P",
    "F",
    "EX",
    "AB",
    "F(ABS)",
    "F (ABS)",
    "FAIL",
)

# Default points per grade. P, FAIL and both spellings of F(ABS) have no point value.
GRADE_POINTS = {
    "O": 10,
    "A+": 9,
    "A": 8,
    "B+": 7,
    "B": 6,
    "C+": 5,
    "C": 4,
    "D+": 4,
    "D": 4,
    "F": 0,
    "EX": 10,
    "AB": 0,
}

FAIL_GRADES = ("F",)
ABSENT_GRADES = ("AB", "F(ABS)", "F (ABS)")
# Non-passing grades that the standard reports still count as passes.
IMPLICIT_FAIL_GRADES = ("FAIL", *ABSENT_GRADES)

# Result status of a stub, the placeholder record for a roll number not found on the portal.
NOT_REGISTERED = "NOT REGISTERED"


def clean_grade() -> Column:
    """Strip and upper-case ``grade``, returning null if blank. Most grades are already valid and take a fast path."""
    return when(col("grade").isin(*GRADES), col("grade")).otherwise(
        strip_upper_to_null("grade")
    )


def _normalize_status(status_col: str = "result_status") -> Column:
    return upper(coalesce(status_col, lit("")))


def is_stub(status_col: str = "result_status") -> Column:
    """Whether the record only says that the roll number is not registered."""
    return _normalize_status(status_col) == NOT_REGISTERED


def status_passes() -> Column:
    """Return whether the status contains PASS or CLEAR. Note that ``Not Cleared`` also matches."""
    status = _normalize_status()
    return status.contains("PASS") | status.contains("CLEAR")


def status_fails() -> Column:
    """Return whether the status contains FAIL or equals F. A status can match both this and ``status_passes``."""
    status = _normalize_status()
    return status.contains("FAIL") | (status == "F")


def subjects_with_grades(grades: Sequence[str] = FAIL_GRADES) -> Column:
    """Return the codes of subjects whose grade is in ``grades``, in ascending order."""
    return F.filter("marks", lambda mark: mark["grade"].isin(*grades))["subject_code"]


def has_grade(grades: Sequence[str] = FAIL_GRADES) -> Column:
    """Return whether any subject has a grade in ``grades``."""
    return arrays_overlap("marks.grade", lit(list(grades)))


def in_backlog(fail_grades: Sequence[str] = FAIL_GRADES) -> Column:
    """Return whether the student has a failing status or any grade in ``fail_grades``."""
    return status_fails() | has_grade(fail_grades)


def subject_count() -> Column:
    """Return the number of graded subjects."""
    return size("marks").cast("long")


def failed_subjects(fail_grades: Sequence[str] = FAIL_GRADES) -> Column:
    """Format the failed subject codes as a comma-separated string, e.g. ``KS-301, KS-304``."""
    return array_join(subjects_with_grades(fail_grades), ", ")


def format_grades() -> Column:
    """Format all marks as a single string, e.g. ``KS-301=A; KS-302=F``."""
    entries = transform(
        "marks", lambda mark: concat_ws("=", mark["subject_code"], mark["grade"])
    )
    return array_join(entries, "; ")
