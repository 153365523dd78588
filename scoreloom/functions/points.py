"""Grade-to-point conversion. The grading scale is small, so lookups use a map literal instead of a join."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    map_from_arrays,
    size,
    transform,
    try_divide,
    try_element_at,
)

GradeScale = Mapping[str, int]


def grade_to_points(grade: Column, scale: GradeScale) -> Column:
    """Look up the points for an upper-case grade. Return null if the grade is not in the scale."""
    grades = lit(list(scale)).cast("array<string>")
    points = lit(list(scale.values())).cast("array<int>")
    return try_element_at(map_from_arrays(grades, points), grade)


def marks_with_points(scale: GradeScale) -> Column:
    """Add a ``points`` field to a scorecard's ``marks``, dropping entries whose grade is not in the scale."""
    scored_marks = transform(
        "marks",
        lambda mark: mark.withField("points", grade_to_points(mark["grade"], scale)),
    )
    return F.filter(scored_marks, lambda mark: mark["points"].isNotNull())


def array_sum(values: Column | str) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an integer array, or null if it is empty."""
    return try_divide(array_sum(values), size(values))
