"""Standard report queries over the queued records in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size, substr

from scoreloom.functions.results import FAIL_GRADES, is_stub
from scoreloom.records.scorecards import read_deduplicated_records, read_scorecards
from scoreloom.reports.results import (
    backlog,
    classify_marks,
    leaders,
    with_cell_counts,
    with_global_rank,
    with_highlights,
    with_rank,
)
from scoreloom.reports.summary import analyse_subjects, summarise
from scoreloom.reports.wide import (
    column_widths,
    sheet_headers,
    subject_columns,
    with_grade_cells,
)
from scoreloom.schemas import COHORT, KEY, RESULT_FIELDS
from scoreloom.session import checkpoint, output_folder, run_concurrently
from scoreloom.sinks.sheet_files import write_sheet_files
from scoreloom.sources.tables import Tables


def results_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by SGPA within each cohort."""
    records = read_deduplicated_records(spark, data_dir).select(*KEY, *RESULT_FIELDS)
    return with_rank(records).select(*KEY, "rank", *RESULT_FIELDS)


def results_global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank records by SGPA across all cohorts."""
    return with_global_rank(
        read_deduplicated_records(spark, data_dir).select(*KEY, "sgpa")
    )


def cohort_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three students per cohort. Unregistered roll numbers are dropped after ranking, leaving gaps."""
    top_students = leaders(read_deduplicated_records(spark, data_dir)).filter(
        ~is_stub()
    )
    return top_students.select(*COHORT, "rank", "roll_no", "name", "sgpa")


def results_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cohort's results sheet, and return its rows with the subject cells joined by ``|``."""
    scorecards = checkpoint(
        read_scorecards(spark, data_dir).select(*KEY, *RESULT_FIELDS, "marks")
    )
    ranked, headers = run_concurrently(
        spark, lambda: with_rank(scorecards), lambda: sheet_headers(scorecards)
    )
    wide_results = headers.join_to(ranked, COHORT)
    write_sheet_files(wide_results, output_folder(spark, "sheets"))
    return with_grade_cells(wide_results, "|").select(
        *KEY,
        "rank",
        *RESULT_FIELDS,
        size("subject_codes").cast("long").alias("subject_columns"),
        substr("grade_cells", lit(2)).alias("grades"),
    )


def subject_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cohort's subject columns in sheet order and identify spelling variants of the same subject code."""
    return subject_columns(read_scorecards(spark, data_dir))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute student, pass and fail counts, pass percentage and average SGPA per cohort."""
    return summarise(read_deduplicated_records(spark, data_dir))


def subject_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass and fail counts, pass percentage and average grade points per cohort and subject."""
    return analyse_subjects(
        read_scorecards(spark, data_dir), Tables(spark, data_dir).grade_points()
    )


def backlog_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List students with a failing result or an F grade, including their rank and failed subjects."""
    scorecards = read_scorecards(spark, data_dir, only_grades=FAIL_GRADES)
    return backlog(with_rank(scorecards.select(*KEY, *RESULT_FIELDS, "marks")))


def result_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highlighting attributes for each row of the results sheet."""
    scorecards = with_cell_counts(read_scorecards(spark, data_dir))
    ranked = with_rank(
        scorecards.select(*KEY, "sgpa", "result_status", "fail_cells", "ok_cells")
    )
    return with_highlights(ranked).select(
        *KEY, "rank", "result_class", "top3", "banded", "fail_cells", "ok_cells"
    )


def grade_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results in long format: one row per grade, with its points and highlight class."""
    return classify_marks(
        read_scorecards(spark, data_dir), Tables(spark, data_dir).grade_points()
    )


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the column widths for each cohort's results sheet."""
    return column_widths(read_scorecards(spark, data_dir))
