"""Additive models of grade points as a subject effect plus student ability."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from scoreloom.functions.names import normalize_subject_code
from scoreloom.functions.numbers import clamp
from scoreloom.functions.points import GradeScale, grade_to_points, marks_with_points
from scoreloom.functions.results import ABSENT_GRADES
from scoreloom.models.training import MAX_POINTS, SCORE, TEST, TRAIN, is_test_student
from scoreloom.operators.joins import join_summary
from scoreloom.records.scorecards import explode_marks
from scoreloom.schemas import KEY, STUDENT
from scoreloom.session import checkpoint, task_count

ITERATIONS = 10

# Pseudo-counts: each effect is shrunk towards 0 as if it had this many extra grades with zero residual.
SUBJECT_SHRINKAGE = 3
STUDENT_SHRINKAGE = 1
SEMESTER_SHRINKAGE = 8


def fit_subject_difficulty(
    scorecards: DataFrame, scale: GradeScale, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each subject's raw mean points and its ``adjusted_mean``, which controls for student ability.

    Alternates between fitting subject effects and abilities, starting from equal abilities. Grades are partitioned
    by student once, so each iteration shuffles only per-subject sums as long as the subjects can be broadcast.
    """
    grades = (
        explode_marks(
            scorecards.repartition(
                task_count(scorecards.sparkSession), *STUDENT
            ).sortWithinPartitions(*STUDENT),
            *STUDENT
        )
        .select(
            *STUDENT,
            "subject_code",
            grade_to_points(col("grade"), scale).alias("points")
        )
        .filter(col("points").isNotNull())
        .persist()
    )

    def fit_subject_effects(grades_with_ability: DataFrame) -> DataFrame:
        return grades_with_ability.groupBy("subject_code").agg(
            F.count("*").alias("observations"),
            avg("points").alias("raw_mean"),
            avg(col("points") - col("ability")).alias("adjusted_mean"),
        )

    ability = avg(col("points") - col("adjusted_mean")).over(
        Window.partitionBy(*STUDENT)
    )
    try:
        subject_effects = fit_subject_effects(grades.withColumn("ability", lit(0.0)))
        for _ in range(iterations - 1):
            joined_df = join_summary(
                grades,
                subject_effects.select("subject_code", "adjusted_mean"),
                ["subject_code"],
            )
            subject_effects = fit_subject_effects(
                joined_df.withColumn("ability", ability)
            )
        return checkpoint(subject_effects)
    finally:
        grades.unpersist()


def _estimate_shrunk_means(grades: DataFrame) -> DataFrame:
    """Return an initial ``estimate`` per ``subject_code``: the shrunk mean ``known`` points of its normalised code."""
    subject_totals = checkpoint(
        grades.groupBy("subject_code").agg(
            zeroifnull(F.sum("known")).alias("total"), F.count("known").alias("count")
        )
    )
    global_mean = subject_totals.agg(
        coalesce(try_divide(F.sum("total"), F.sum("count")), lit(MAX_POINTS / 2))
    ).first()[0]
    subject_window = Window.partitionBy(normalize_subject_code("subject_code"))
    total = F.sum("total").over(subject_window) + global_mean * SUBJECT_SHRINKAGE
    count = F.sum("count").over(subject_window) + SUBJECT_SHRINKAGE
    return subject_totals.select("subject_code", (total / count).alias("estimate"))


def impute_absent_grades(scorecards: DataFrame, scale: GradeScale) -> DataFrame:
    """Return a grade point ``estimate`` for each absence (``score`` split) and held-out grade (``test`` split).

    The estimate is the global mean plus subject, student and student-semester effects. The last
    subject with grade points in each of a test student's records is held out.
    """
    attended_scale = {
        grade: points for grade, points in scale.items() if grade not in ABSENT_GRADES
    }
    holdout_subject = when(
        is_test_student(), array_max(marks_with_points(attended_scale)["subject_code"])
    )
    split = (
        when(col("grade").isin(*ABSENT_GRADES), SCORE)
        .when(col("subject_code") == col("held_back"), TEST)
        .when(col("label").isNotNull(), TRAIN)
    )
    grades = (
        explode_marks(
            checkpoint(
                scorecards.select(*KEY, "marks", holdout_subject.alias("held_back"))
            ),
            *KEY,
            "held_back"
        )
        .withColumn("label", grade_to_points(col("grade"), attended_scale))
        .withColumn("split", split)
        .withColumn("known", when(col("split") == TRAIN, col("label")))
    )

    def add_group_effect(group_cols: list[str], shrinkage: int) -> Column:
        window = Window.partitionBy(*group_cols)
        residual = col("known") - col("estimate")
        return col("estimate") + zeroifnull(F.sum(residual).over(window)) / (
            F.count(residual).over(window) + shrinkage
        )

    return (
        join_summary(grades, _estimate_shrunk_means(grades), ["subject_code"])
        .withColumn("estimate", add_group_effect(STUDENT, STUDENT_SHRINKAGE))
        .withColumn(
            "estimate", add_group_effect([*STUDENT, "semester"], SEMESTER_SHRINKAGE)
        )
        .filter(col("split").isin(SCORE, TEST))
        .select(
            *KEY,
            "subject_code",
            "split",
            "label",
            clamp(col("estimate"), 0.0, MAX_POINTS).alias("estimate")
        )
    )
