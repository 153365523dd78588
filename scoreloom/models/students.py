"""Per-record predictions. Features use only the current and earlier semesters to avoid data leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    lit,
    log1p,
    size,
    try_divide,
)

from scoreloom.analytics.students import student_semester_window, next_semester_value
from scoreloom.functions.numbers import clamp
from scoreloom.functions.points import (
    GradeScale,
    array_mean,
    array_sum,
    marks_with_points,
)
from scoreloom.functions.results import (
    IMPLICIT_FAIL_GRADES,
    in_backlog,
    is_stub,
    subjects_with_grades,
)
from scoreloom.models.training import (
    MAX_POINTS,
    fit_predict_probability,
    fit_predict_value,
    null_if_out_of_range,
    with_features,
)
from scoreloom.schemas import KEY

# Subject code suffixes for theory papers and practicals, which carry different credits.
PAPER_KINDS = ("[T]", "[P]")
# Grades at or below this many points are considered close to failing.
WEAK_POINTS = 5


def _running_mean(value: Column | str) -> Column:
    return avg(value).over(student_semester_window())


def _with_zero_for_fails(scale: GradeScale) -> GradeScale:
    """Extend the scale with zero points for implicit fails, matching the university's SGPA calculation."""
    return {**dict.fromkeys(IMPLICIT_FAIL_GRADES, 0), **scale}


def predict_backlog_risk(scorecards: DataFrame, scale: GradeScale) -> DataFrame:
    """Predict the ``risk`` of a backlog in the next semester for each registered student and semester."""
    weak_grades = F.filter("points", lambda points: points <= WEAK_POINTS)
    records = (
        scorecards.filter(~is_stub())
        .withColumn("points", marks_with_points(_with_zero_for_fails(scale))["points"])
        .select(
            *KEY,
            in_backlog().alias("backlog"),
            size(subjects_with_grades()).alias("fails"),
            coalesce(null_if_out_of_range("sgpa"), array_mean("points")).alias("level"),
            null_if_out_of_range("cgpa").alias("cgpa"),
            try_divide(size(weak_grades), size("points")).alias("weak"),
        )
    )
    running_gpa = coalesce(_running_mean("level"), col("cgpa"))
    features = {
        "level": coalesce("level", running_gpa),
        "level_so_far": running_gpa,
        "level_so_far_squared": running_gpa * running_gpa,
        "level_unknown": running_gpa.isNull(),
        "cgpa": coalesce("cgpa", running_gpa),
        "backlog": col("backlog"),
        "backlog_so_far": _running_mean(col("backlog").cast("int")),
        "fails": log1p("fails"),
        "weak_so_far": _running_mean("weak"),
    }
    features_df = with_features(records, KEY, next_semester_value("backlog"), features)
    return features_df.select(
        *KEY, "split", "label", fit_predict_probability(features_df).alias("risk")
    )


def forecast_sgpa(scorecards: DataFrame, scale: GradeScale) -> DataFrame:
    """Return a next-semester ``forecast`` for each valid SGPA by regressing it towards the student's average."""
    passing_points = F.filter(
        marks_with_points(scale)["points"], lambda points: points > 0
    )
    records = scorecards.filter(null_if_out_of_range("sgpa").isNotNull()).withColumn(
        "points", passing_points
    )
    records = records.select(
        *KEY,
        "sgpa",
        null_if_out_of_range("cgpa").alias("cgpa"),
        array_mean("points").alias("passing_mean"),
    )
    sgpa = col("sgpa")
    features = {
        "sgpa": sgpa,
        "sgpa_squared": sgpa * sgpa,
        "to_cgpa": coalesce("cgpa", _running_mean(sgpa)) - sgpa,
        "to_mean_so_far": _running_mean(sgpa) - sgpa,
        # A fail or an absence lowers the current semester's SGPA much more than the next one's.
        "to_passing_mean": col("passing_mean") - sgpa,
        "to_passing_mean_so_far": _running_mean("passing_mean") - sgpa,
    }
    features_df = with_features(
        records, [*KEY, "sgpa"], next_semester_value(sgpa), features
    )
    forecast = clamp(fit_predict_value(features_df, sgpa), 0.0, MAX_POINTS)
    return features_df.select(
        *KEY, "sgpa", "split", "label", forecast.alias("forecast")
    )


def estimate_sgpa_from_grades(scorecards: DataFrame, scale: GradeScale) -> DataFrame:
    """Return an SGPA ``estimate`` for each record with grade points, using only its subjects and grades.

    SGPA is weighted by subject credits, which the records do not include. The model learns the weights
    of theory papers and practicals relative to an unweighted mean.
    """
    all_points = col("counted.points")

    def compute_weighted_deviation(suffix: str) -> Column:
        points = F.filter(
            "counted", lambda mark: mark["subject_code"].endswith(suffix)
        )["points"]
        return (array_sum(points) - size(points) * col("counted_mean")) / size(
            "counted"
        )

    records = (
        scorecards.filter(
            arrays_overlap("marks.grade", lit(list(scale)).cast("array<string>"))
        )
        .withColumns(
            {
                "points": marks_with_points(scale)["points"],
                "counted": marks_with_points(_with_zero_for_fails(scale)),
            }
        )
        .withColumns(
            {
                "mean_points": array_mean("points"),
                "counted_mean": array_mean(all_points),
            }
        )
    )
    features = {
        "mean_points": col("mean_points"),
        "unrated_fails": col("counted_mean") - col("mean_points"),
        **{suffix: compute_weighted_deviation(suffix) for suffix in PAPER_KINDS},
    }
    features_df = with_features(
        records, [*KEY, "mean_points"], null_if_out_of_range("sgpa"), features
    )
    estimate = clamp(
        fit_predict_value(features_df, col("mean_points")), 0.0, MAX_POINTS
    )
    return features_df.select(
        *KEY, "mean_points", "split", "label", estimate.alias("estimate")
    )
