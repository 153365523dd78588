"""Queries that fit models to the exam results in a directory of input tables.

In outputs with a ``split`` column, ``train`` rows were used to fit the model, ``test`` rows can be
evaluated against ``label``, and ``score`` rows are the unlabelled rows to predict.
"""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.points import GradeScale
from scoreloom.models import difficulty, segments, students
from scoreloom.records.scorecards import read_scorecards
from scoreloom.sources.tables import Tables


def _load_scorecards_and_scale(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, GradeScale]:
    return read_scorecards(spark, data_dir), Tables(spark, data_dir).grade_points()


def subject_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subject's difficulty, controlling for the ability of the students who took it."""
    return difficulty.fit_subject_difficulty(
        *_load_scorecards_and_scale(spark, data_dir)
    )


def absent_grade_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute grade points for absences from the student's other grades and those of other students."""
    return difficulty.impute_absent_grades(*_load_scorecards_and_scale(spark, data_dir))


def backlog_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each student's probability of having a backlog next semester."""
    return students.predict_backlog_risk(*_load_scorecards_and_scale(spark, data_dir))


def next_sgpa_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each student's SGPA for the next semester."""
    return students.forecast_sgpa(*_load_scorecards_and_scale(spark, data_dir))


def sgpa_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate SGPAs from grades, so that students with an unparseable SGPA need not be ranked last."""
    return students.estimate_sgpa_from_grades(
        *_load_scorecards_and_scale(spark, data_dir)
    )


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into four segments for mentoring, by grade mean, variability and failure rate."""
    return segments.with_segment(
        segments.build_student_profiles(*_load_scorecards_and_scale(spark, data_dir))
    )
