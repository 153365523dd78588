"""The batch summary and the subject analysis.

Each is split into additive totals and the metrics derived from them. The streaming jobs
update the totals incrementally and derive the same metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from scoreloom.functions.numbers import (
    partial_mean_aggregates,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
)
from scoreloom.functions.points import GradeScale, grade_to_points
from scoreloom.functions.results import FAIL_GRADES, status_passes
from scoreloom.records.scorecards import explode_marks
from scoreloom.schemas import COHORT


def _sum_weight_where(condition: Column) -> Column:
    return F.sum(when(condition, col("weight")).otherwise(0))


def aggregate_summary_totals(
    weighted_records: DataFrame, by: Sequence[str] = COHORT
) -> DataFrame:
    """Aggregate records into counts and sums. ``weight`` is 1 for an insert and -1 for a retraction."""
    return weighted_records.groupBy(*by).agg(
        F.sum("weight").alias("total"),
        _sum_weight_where(status_passes()).alias("passed"),
        *partial_mean_aggregates(col("sgpa"), col("weight")),
    )


def compute_summary_metrics(totals: DataFrame, by: Sequence[str] = COHORT) -> DataFrame:
    """Derive the batch summary from the output of ``aggregate_summary_totals``."""
    total, passed = col("total"), col("passed")
    return totals.select(
        *by,
        total,
        passed,
        (total - passed).alias("failed"),
        rounded_percent(passed, total).alias("pass_pct"),
        rounded_mean().alias("avg_sgpa"),
    )


def summarise(records: DataFrame, by: Sequence[str] = COHORT) -> DataFrame:
    """Compute student, pass and fail counts, pass percentage and average SGPA. Any non-pass counts as a fail."""
    return compute_summary_metrics(
        aggregate_summary_totals(records.withColumn("weight", lit(1)), by), by
    )


def aggregate_subject_totals(
    weighted_cards: DataFrame,
    scale: GradeScale,
    by: Sequence[str] = COHORT,
    fail_grades: Sequence[str] = FAIL_GRADES,
) -> DataFrame:
    """Aggregate scorecards into counts and sums per subject. ``weight`` is 1 for an insert and -1 for a retraction."""
    return (
        explode_marks(weighted_cards, *by, "weight")
        .withColumn("points", grade_to_points(col("grade"), scale))
        .groupBy(*by, "subject_code")
        .agg(
            F.sum("weight").alias("appeared"),
            _sum_weight_where(col("grade").isin(*fail_grades)).alias("failed"),
            _sum_weight_where(col("points").isNotNull()).alias("rated"),
            F.sum(col("points") * col("weight")).alias("points"),
        )
    )


def compute_subject_metrics(totals: DataFrame, by: Sequence[str] = COHORT) -> DataFrame:
    """Derive the subject analysis from the output of ``aggregate_subject_totals``."""
    appeared = col("appeared")
    failed = col("failed")
    return totals.select(
        *by,
        "subject_code",
        appeared,
        (appeared - failed).alias("passed"),
        failed,
        rounded_percent(appeared - failed, appeared).alias("pass_pct"),
        rounded_ratio(col("points"), col("rated")).alias("avg_points"),
        (failed > 0).alias("alert"),
    )


def analyse_subjects(
    cards: DataFrame,
    scale: GradeScale,
    by: Sequence[str] = COHORT,
    fail_grades: Sequence[str] = FAIL_GRADES,
) -> DataFrame:
    """Compute per-subject appeared/passed/failed counts, pass percentage and mean points of grades that have points."""
    return compute_subject_metrics(
        aggregate_subject_totals(
            cards.withColumn("weight", lit(1)), scale, by, fail_grades
        ),
        by,
    )
