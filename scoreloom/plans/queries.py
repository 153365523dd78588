"""Entry points that run the batch jobs on an input directory.

Each job writes to the session's ``output_folder``, then reads its output back and returns it.
"""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from scoreloom.functions.names import class_code, cohort_folder
from scoreloom.functions.results import failed_subjects, format_grades, subject_count
from scoreloom.operators.joins import Measured
from scoreloom.pages.outcomes import (
    classify_pages,
    resolve_attempts,
    build_skip_entries,
)
from scoreloom.plans.work_list import WorkList, list_remaining_work
from scoreloom.records.scorecards import get_arrival_range, read_scorecards
from scoreloom.reports.results import with_rank
from scoreloom.reports.wide import with_subject_columns
from scoreloom.schemas import CLASS, COHORT, KEY, RESULT_FIELDS, RUN_KEY, SHEET_ROW
from scoreloom.session import checkpoint
from scoreloom.sinks.output import Output
from scoreloom.sinks.sheet_files import write_sheet_files
from scoreloom.sources.tables import Tables

RECENT_LOAD = timedelta(days=60)
UPSERT_LOADS = 3


def report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports for the queued records and return one summary row per cohort from the written output."""
    reports = Output.fresh(spark, "reports").reports()
    reports.publish(
        read_scorecards(spark, data_dir), Tables(spark, data_dir).grade_points()
    )

    def count_rows_by_cohort(report_name: str, count_col: str) -> DataFrame:
        return (
            reports.read(report_name).groupBy(*COHORT).agg(count("*").alias(count_col))
        )

    result_stats = (
        reports.read("results")
        .groupBy(*COHORT)
        .agg(
            count("*").alias("result_rows"),
            F.sum(subject_count()).alias("grade_cells"),
            min_by("roll_no", "rank").alias("top_roll_no"),
        )
    )
    count_cols = ["result_rows", "subject_rows", "backlog_rows", "grade_cells"]
    return (
        reports.read("summary")
        .join(result_stats, COHORT)
        .join(count_rows_by_cohort("subjects", "subject_rows"), COHORT, "left")
        .join(count_rows_by_cohort("backlog", "backlog_rows"), COHORT, "left")
        .fillna(0, count_cols)
        .select(
            *COHORT,
            "title",
            *count_cols,
            "passed",
            "pass_pct",
            "avg_sgpa",
            "top_roll_no"
        )
    )
