"""Ranked results and backlog reports.

``by`` lists the grouping columns of a report: the cohort by default, or the class for workbooks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc_nulls_last, size, when

from scoreloom.functions.points import GradeScale, grade_to_points
from scoreloom.functions.results import (
    FAIL_GRADES,
    failed_subjects,
    in_backlog,
    is_stub,
    status_fails,
    status_passes,
    subjects_with_grades,
)
from scoreloom.operators.dedup import top_n_per_group
from scoreloom.operators.ordering import with_row_number
from scoreloom.records.scorecards import explode_marks
from scoreloom.schemas import COHORT, KEY, RESULT_FIELDS

TOP_PLACES = 3


def merit_order() -> list[Column]:
    """Return the ranking sort order: SGPA descending with nulls last, then roll number as the tiebreaker."""
    return [desc_nulls_last("sgpa"), asc("roll_no")]


def with_rank(records: DataFrame, by: Sequence[str] = COHORT) -> DataFrame:
    """Add a 1-based ``rank`` within each ``by`` group, including stub records."""
    return with_row_number(records, by, merit_order(), "rank")


def with_global_rank(records: DataFrame) -> DataFrame:
    """Add a global ``rank`` across all cohorts."""
    return with_row_number(records, [], [*merit_order(), *COHORT], "rank")


def leaders(records: DataFrame) -> DataFrame:
    """Return the top three records per cohort with their ``rank``, avoiding a full sort of the cohort."""
    return top_n_per_group(records, COHORT, merit_order(), TOP_PLACES, "rank")


def backlog(
    ranked: DataFrame,
    by: Sequence[str] = COHORT,
    fail_grades: Sequence[str] = FAIL_GRADES,
) -> DataFrame:
    """Filter ranked scorecards to those with a failing result or grade, and list their failed subjects."""
    return ranked.filter(in_backlog(fail_grades)).select(
        *by,
        "roll_no",
        "rank",
        *RESULT_FIELDS,
        failed_subjects(fail_grades).alias("failed_subjects")
    )


def with_highlights(ranked: DataFrame) -> DataFrame:
    """Add the row highlighting columns for the results sheet. Stubs are greyed out with no other highlighting."""
    is_registered = ~is_stub()
    is_even_rank = col("rank") % 2 == 0
    return ranked.withColumns(
        {
            "result_class": when(~is_registered, "NOT_REGISTERED")
            .when(status_fails(), "FAIL")
            .when(status_passes(), "PASS")
            .when(is_even_rank, "ALT")
            .otherwise("PLAIN"),
            "top3": is_registered & (col("rank") <= TOP_PLACES),
            "banded": is_registered & is_even_rank,
        }
    )


def with_cell_counts(scorecards: DataFrame) -> DataFrame:
    """Add per-row counts of failing (``fail_cells``) and other (``ok_cells``) grades. Both are 0 for stubs."""
    fail_count = size(subjects_with_grades())
    counts = {"fail_cells": fail_count, "ok_cells": size("marks") - fail_count}
    return scorecards.withColumns(
        {
            name: when(is_stub(), 0).otherwise(n).cast("long")
            for name, n in counts.items()
        }
    )


def classify_marks(scorecards: DataFrame, scale: GradeScale) -> DataFrame:
    """Return one row per grade cell with its points and highlight class: FAIL, OK, or NONE for stubs."""
    grade = col("grade")
    grade_class = (
        when(col("stub"), "NONE").when(grade.isin(*FAIL_GRADES), "FAIL").otherwise("OK")
    )
    return explode_marks(scorecards.withColumn("stub", is_stub()), *KEY, "stub").select(
        *KEY,
        "subject_code",
        "grade",
        grade_to_points(grade, scale).alias("points"),
        grade_class.alias("grade_class")
    )
